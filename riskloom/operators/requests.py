"""Validation of scoring-request bodies into typed feature vectors.

A ``/predict`` body is one JSON object; a ``/predict/batch`` body is an array of
such objects. Each item must carry every model feature as a JSON number or a
wholly numeric string; extra keys are ignored. One bad item rejects its whole
request.

Bodies are parsed once to VARIANT, items are exploded, and every field check is
a plain projection (whole-stage code generation and common-subexpression
elimination apply; higher-order lambdas would be interpreted). The request's
verdict is a window over ``request_id``: one shuffle of the item rows, balanced
because a request holds at most a bounded batch of items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import json as J

BATCH = "/predict/batch"

REASON_UNPARSEABLE = "unparseable"
REASON_WRONG_SHAPE = "wrong_shape"
REASON_BAD_FIELDS = "bad_fields"
REASON_NOT_OBJECT = "not_object"
REASON_BAD_ITEMS = "bad_items"



def parse_requests(requests: DataFrame, keep: Sequence[str] = ("request_id",)) -> DataFrame:
    """One row per request: ``keep``, ``body_reason`` (NULL when the body parses with the right shape),
    ``items`` (array<variant>) and ``n_items``."""
    v = J.parse(F.col("body"))
    items = F.when(F.col("endpoint") == F.lit(BATCH), J.as_array(v)).when(J.as_object(v).isNotNull(), F.array(v))
    parsed = requests.select(*keep, v.alias("__v"), items.alias("items"))
    body_reason = F.when(F.col("__v").isNull(), F.lit(REASON_UNPARSEABLE)).when(
        F.col("items").isNull(), F.lit(REASON_WRONG_SHAPE)
    )
    return parsed.select(
        *keep, body_reason.alias("body_reason"), "items",
        F.when(F.col("items").isNull(), F.lit(0)).otherwise(F.size("items")).cast("long").alias("n_items"),
    )


def _as_text_struct(item: Column, features: Sequence[str]) -> Column:
    """The item's features as text in one pass over the object; NULL unless the item is an object.

    A JSON number becomes its decimal text and a JSON string its content, so one
    pattern accepts both numbers and wholly numeric strings; null, absent keys,
    booleans and containers fail it.
    """
    schema = "struct<" + ",".join(f"`{f}`:string" for f in features) + ">"
    return F.try_variant_get(item, "$", schema)


def _field(fields: Column, name: str) -> tuple[Column, Column]:
    text = fields[name]
    good = F.coalesce(text.rlike(J.NUMERIC_TEXT), F.lit(False))
    value = F.when(good, F.trim(text).try_cast("double"))
    return good, value


def validate_items(parsed: DataFrame, features: Sequence[str], keep: Sequence[str] = ("request_id",),
                   request_key: str = "request_id") -> DataFrame:
    """One row per item, plus one row with NULL position for a body that fails as a whole.

    Columns: ``keep``, position, item_valid, bad_fields (sorted names, ``['*']`` for a
    non-object item), features (doubles in model order, NULL unless valid),
    request_valid, reason (NULL, 'bad_fields', 'not_object', 'unparseable' or
    'wrong_shape').

    One ``posexplode_outer`` yields both kinds of rows, so each body is parsed once
    and no filter on parsed values can be pushed below an earlier repartition.
    """
    exploded = parsed.select(
        *keep, "body_reason", F.posexplode_outer("items").alias("position", "__it")
    ).where(F.col("position").isNotNull() | F.col("body_reason").isNotNull())  # an empty batch has no items
    exploded = exploded.withColumn("__fields", _as_text_struct(F.col("__it"), features))
    is_item = F.col("position").isNotNull()
    is_obj = F.col("__fields").isNotNull()
    checks = [_field(F.col("__fields"), f) for f in features]
    all_good = is_obj
    for good, _ in checks:
        all_good = all_good & good
    bad = F.array_compact(F.array(*[F.when(~good, F.lit(f)) for f, (good, _) in zip(features, checks)]))
    rows = exploded.select(
        *keep,
        F.col("position").cast("int").alias("position"),
        (is_item & all_good).alias("item_valid"),
        F.when(is_item, F.when(is_obj, F.array_sort(bad)).otherwise(F.array(F.lit("*")))).alias("bad_fields"),
        F.when(is_item & all_good, F.array(*[v for _, v in checks])).alias("features"),
        F.when(~is_item, F.col("body_reason")).when(~is_obj, F.lit(REASON_NOT_OBJECT))
        .when(~all_good, F.lit(REASON_BAD_FIELDS)).alias("reason"),
    )
    verdict = F.min(F.col("item_valid").cast("int")).over(Window.partitionBy(request_key)) == 1
    return rows.withColumn("request_valid", verdict).select(
        *keep, "position", "item_valid", "bad_fields", "features", "request_valid", "reason"
    )


def validate_requests(requests: DataFrame, features: Sequence[str], keep: Sequence[str] = ("request_id",)) -> DataFrame:
    """Item-level validation rows (see :func:`validate_items`) for raw requests."""
    return validate_items(parse_requests(requests, keep), features, keep)


def request_outcomes(parsed: DataFrame, validated: DataFrame, keep: Sequence[str] = ("request_id",),
                     request_key: str = "request_id") -> DataFrame:
    """One row per request: outcome ('valid', 'unparseable', 'wrong_shape', 'bad_items') and item count.

    An empty batch is valid with 0 items.
    """
    bad = validated.where(F.col("position").isNotNull() & ~F.col("item_valid")).select(request_key).distinct()
    joined = parsed.join(bad.withColumn("__bad", F.lit(True)), request_key, "left")
    outcome = (
        F.when(F.col("body_reason").isNotNull(), F.col("body_reason"))
        .when(F.col("__bad"), F.lit(REASON_BAD_ITEMS))
        .otherwise(F.lit("valid"))
    )
    return joined.select(*keep, outcome.alias("outcome"), F.col("n_items").alias("items"))


def rejected_requests(validated: DataFrame, request_key: str = "request_id") -> DataFrame:
    """(request_id, reason) of every rejected request: the body reason, or 'bad_items'."""
    rejected = validated.where(~F.col("request_valid"))
    return rejected.groupBy(request_key).agg(
        F.coalesce(F.max(F.when(F.col("position").isNull(), F.col("reason"))), F.lit(REASON_BAD_ITEMS)).alias("reason")
    )
