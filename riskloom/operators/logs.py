"""Prediction-log messages: decode, classify, flatten and encode.

A message is a JSON array of entries ``{"timestamp", "inputs": {...},
"prediction_prob", "model_name"}``; the entries of one message share one
timestamp. The same functions serve batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import json as J
from riskloom.functions.time import parse_utc_text, utc_date, utc_text

ENTRY_KEYS = ("timestamp", "prediction_prob", "model_name")

STATUS_OK = "ok"
STATUS_UNPARSEABLE = "unparseable"
STATUS_NOT_ARRAY = "not_array"
STATUS_BAD_ENTRY = "bad_entry"


def _entry_ok(e: Column) -> Column:
    obj = J.as_object(e)
    inputs = J.get(e, ["inputs"], "map<string,variant>")
    return obj.isNotNull() & inputs.isNotNull() & J.has_keys(obj, ENTRY_KEYS)


def decode_messages(messages: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``__entries`` (array<variant>), ``status`` and ``entries`` to each message.

    status: 'unparseable' (not JSON, including cut-off text), 'not_array' (JSON but
    not an array), 'bad_entry' (an element is not an object, lacks an object
    ``inputs`` or lacks one of timestamp, prediction_prob, model_name), else 'ok'.
    An empty array is 'ok' with 0 entries; ``entries`` is NULL unless the body is
    an array.
    """
    v = J.parse(F.col(body_col))
    arr = J.as_array(v)
    parsed = messages.withColumn("__variant", v).withColumn("__entries", arr)
    status = (
        F.when(F.col("__variant").isNull(), F.lit(STATUS_UNPARSEABLE))
        .when(F.col("__entries").isNull(), F.lit(STATUS_NOT_ARRAY))
        .when(F.exists("__entries", lambda e: ~_entry_ok(e)), F.lit(STATUS_BAD_ENTRY))
        .otherwise(F.lit(STATUS_OK))
    )
    return parsed.withColumn("status", status).withColumn("entries", F.size("__entries")).withColumn(
        "entries", F.when(F.col("__entries").isNotNull(), F.col("entries")).cast("int")
    ).drop("__variant")


def flatten_entries(decoded: DataFrame, features: Sequence[str], keep: Sequence[str] = ("msg_id",)) -> DataFrame:
    """One row per entry of the 'ok' messages of :func:`decode_messages`.

    Columns: ``keep``, position (0-based), the features lifted from ``inputs`` by
    exact name (double; absent gives NULL), prediction_prob, timestamp (text as
    sent), model_name and event_time (the text read as UTC).
    """
    ok = decoded.where(F.col("status") == STATUS_OK)
    exploded = ok.select(*keep, F.posexplode("__entries").alias("position", "__e"))
    e = F.col("__e")
    return exploded.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        *[J.get(e, ["inputs", f], "double").alias(f) for f in features],
        J.get(e, ["prediction_prob"], "double").alias("prediction_prob"),
        J.get(e, ["timestamp"], "string").alias("timestamp"),
        J.get(e, ["model_name"], "string").alias("model_name"),
    ).withColumn("event_time", parse_utc_text(F.col("timestamp")))


def date_partitions(ts: Column) -> list[Column]:
    """Zero-padded UTC ``year``, ``month``, ``day`` texts of an instant."""
    d = utc_date(ts)
    return [
        F.date_format(d, "yyyy").alias("year"),
        F.date_format(d, "MM").alias("month"),
        F.date_format(d, "dd").alias("day"),
    ]


def partition_path(year: Column, month: Column, day: Column) -> Column:
    return F.format_string("year=%s/month=%s/day=%s", year, month, day)


def encode_message(
    items: DataFrame,
    *,
    group_col: str,
    position_col: str,
    features: Sequence[str],
    probability_col: str,
    model_name: Column,
    timestamp: Column,
) -> DataFrame:
    """One JSON log message per group: entries in position order sharing one timestamp.

    ``items`` holds one row per scored item. Entries are collected per group
    (bounded by the largest batch request) and sorted by position; the output has
    ``group_col``, ``entries`` and ``message``.
    """
    entry = F.struct(
        F.col(position_col).alias("pos"),
        F.struct(*[F.col(f).alias(f) for f in features]).alias("inputs"),
        F.col(probability_col).alias("prediction_prob"),
    )
    grouped = items.groupBy(group_col).agg(
        F.array_sort(F.collect_list(entry)).alias("__items"),
        F.min(timestamp).alias("__ts"),
    )
    ts_text = utc_text(F.col("__ts"))
    body = F.transform(
        "__items",
        lambda it: F.struct(
            ts_text.alias("timestamp"),
            it["inputs"].alias("inputs"),
            it["prediction_prob"].alias("prediction_prob"),
            model_name.alias("model_name"),
        ),
    )
    return grouped.select(
        group_col, F.size("__items").cast("int").alias("entries"), F.to_json(body).alias("message")
    )
