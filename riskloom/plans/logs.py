"""Prediction-log jobs: decode, flatten, land in the date-partitioned table, report.

Redelivered messages are identical rows with the same ``msg_id``; every job
works on one row per message id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import json as J
from riskloom.functions.time import parse_utc_text, seconds_between, utc_date
from riskloom.operators import logs as L
from riskloom.plans.recipe import MODEL_FEATURES
from riskloom.sources import storage
from riskloom.sources.log_table import PARTITION_COLS, PredictionLogTable
from riskloom.sources.tables import read_table


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message id (redelivered copies are identical)."""
    return messages.dropDuplicates(["msg_id"])


def log_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The queued messages."""
    return read_table(spark, source_dir, "log_messages")


def decoded_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return L.decode_messages(distinct_messages(log_messages(spark, source_dir)))


def log_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each message classified as ok, unparseable, not_array or bad_entry, with its entry count."""
    return decoded_messages(spark, source_dir).select("msg_id", "status", "entries")


def log_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries of well-formed messages with inputs lifted to columns and the parsed event time."""
    flat = L.flatten_entries(decoded_messages(spark, source_dir), MODEL_FEATURES)
    return flat.select("msg_id", "position", *MODEL_FEATURES, "prediction_prob", "model_name", "event_time")


def log_rows(decoded: DataFrame) -> DataFrame:
    """Log-table rows of decoded messages: entries plus the UTC arrival date as partitions."""
    flat = L.flatten_entries(decoded, MODEL_FEATURES, keep=("msg_id", "queued_at"))
    return flat.select(
        "msg_id", "position", *MODEL_FEATURES, "prediction_prob", "timestamp", "model_name",
        *L.date_partitions(F.col("queued_at")),
    )


def rejected_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("status") != L.STATUS_OK).select(
        "msg_id", F.col("status").alias("reason"), "body", "queued_at"
    )


def message_partitions(messages: DataFrame) -> list:
    """Distinct (year, month, day) of the messages' arrival dates; bounded by the days spanned."""
    return messages.select(*L.date_partitions(F.col("queued_at"))).distinct().collect()


def ingest_messages(table: PredictionLogTable, messages: DataFrame) -> None:
    """Land messages: entries of well-formed ones into the log table, the rest into rejects.

    Idempotent: messages already in the table are skipped, so reruns and
    redeliveries add nothing.
    """
    decoded = storage.checkpointed(L.decode_messages(distinct_messages(messages)))  # parsed once for both tables
    table.append(log_rows(decoded), partitions=message_partitions(decoded))
    table.append_rejects(rejected_messages(decoded))


def log_table(spark: SparkSession, path: str) -> PredictionLogTable:
    """The prediction-log table at ``path``."""
    return PredictionLogTable(spark, path, MODEL_FEATURES)


def ingest_prediction_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turn the queued messages into the flat, date-partitioned log table and read it back."""
    table = log_table(spark, storage.fresh_dir(spark, source_dir, "prediction_logs"))
    ingest_messages(table, log_messages(spark, source_dir))
    return table.read()


def log_date_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zero-padded UTC year, month and day (and the partition path) of each accepted message."""
    ok = decoded_messages(spark, source_dir).where(F.col("status") == L.STATUS_OK)
    parts = ok.select("msg_id", "queued_at", *L.date_partitions(F.col("queued_at")))
    return parts.withColumn("path", L.partition_path(F.col("year"), F.col("month"), F.col("day")))


def prediction_log_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the log rows to a fresh folder, read it back and count rows per partition directory."""
    path = storage.fresh_dir(spark, source_dir, "prediction_log_sink")
    table = log_table(spark, path)
    ingest_messages(table, log_messages(spark, source_dir))
    if not table.exists():
        return spark.createDataFrame([], "year int, month int, day int, rows bigint")
    back = spark.read.parquet(path)  # partition values are read back as integers
    return back.groupBy(*PARTITION_COLS).agg(F.count(F.lit(1)).alias("rows")).select(
        *[F.col(p).cast("int").alias(p) for p in PARTITION_COLS], "rows"
    )


def compact_logs(table: PredictionLogTable) -> DataFrame:
    """Merge the small files of every day of a log table; returns each day's rows and files before and after."""
    merged = table.spark.createDataFrame(
        table.compact(), "year string, month string, day string, files_before bigint, files_after bigint")
    rows = table.read().groupBy(*PARTITION_COLS).agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(merged, list(PARTITION_COLS)).select(
        *[F.col(p).cast("int").alias(p) for p in PARTITION_COLS], "rows", "files_before", "files_after")


def log_redelivery_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages delivered more than once, with their copy count."""
    messages = read_table(spark, source_dir, "log_messages")
    return (
        messages.groupBy("msg_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("queued_at").alias("queued_at"))
        .where(F.col("copies") > 1)
    )


def late_log_arrivals(spark: SparkSession, source_dir: str, threshold_seconds: int = 600) -> DataFrame:
    """Accepted messages queued more than ``threshold_seconds`` after their prediction time."""
    ok = decoded_messages(spark, source_dir).where((F.col("status") == L.STATUS_OK) & (F.col("entries") > 0))
    first = F.col("__entries")[0]
    with_time = ok.select(
        "msg_id",
        parse_utc_text(J.get(first, ["timestamp"], "string")).alias("event_time"),
        "queued_at",
    )
    lag = seconds_between(F.col("queued_at"), F.col("event_time"))
    return with_time.withColumn("lag_seconds", lag).where(F.col("lag_seconds") > threshold_seconds).select(
        "msg_id", "event_time", "queued_at", "lag_seconds",
        (utc_date(F.col("event_time")) != utc_date(F.col("queued_at"))).alias("crosses_day"),
    )


def daily_prediction_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily volume and score profile of logged predictions per model, by prediction time."""
    flat = log_flatten(spark, source_dir)
    p = F.col("prediction_prob")
    return flat.groupBy(utc_date(F.col("event_time")).alias("day"), "model_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("msg_id").alias("messages"),
        F.count_if(p.isNull()).alias("null_probs"),
        F.avg(p).alias("mean_prob"),
        F.avg(F.when(p.isNotNull(), F.when(p >= 0.5, 1.0).otherwise(0.0))).alias("high_risk_share"),
    )


def prediction_quantiles_approx(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily 10th, 50th and 90th percentiles of logged probabilities.

    ``percentile_approx`` keeps a bounded sketch per day (rank error about
    entries/accuracy) and merges sketches across tasks.
    """
    flat = log_flatten(spark, source_dir).where(F.col("prediction_prob").isNotNull())
    q = F.percentile_approx("prediction_prob", [0.1, 0.5, 0.9], accuracy)
    return flat.groupBy(utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("entries"), q.alias("__q")
    ).select("day", "entries", F.col("__q")[0].alias("p10"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p90"))


# --- reference SQL (DuckDB, input tables as views; timestamps as naive UTC) --------------

_FEATURE_NAMES = ", ".join(f"'{f}'" for f in MODEL_FEATURES)

LOG_DECODE_SQL = """
WITH m AS (SELECT DISTINCT ON (msg_id) msg_id, queued_at, body FROM log_messages),
p AS (
  SELECT msg_id, queued_at, body, json_valid(body) AS ok_json,
         CASE WHEN json_valid(body) THEN json_type(body) END AS kind
  FROM m
)
SELECT msg_id,
  CASE WHEN NOT ok_json THEN 'unparseable'
       WHEN kind <> 'ARRAY' THEN 'not_array'
       WHEN json_array_length(body) > 0 AND NOT list_bool_and(list_transform(
              CAST(json_extract(body, '$[*]') AS JSON[]),
              lambda e: json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.inputs') = 'OBJECT', false)
                   AND json_exists(e, '$.timestamp') AND json_exists(e, '$.prediction_prob')
                   AND json_exists(e, '$.model_name')))
         THEN 'bad_entry'
       ELSE 'ok' END AS status,
  CAST(CASE WHEN ok_json AND kind = 'ARRAY' THEN json_array_length(body) END AS INTEGER) AS entries
FROM p
"""

_OK_ENTRIES = """
WITH d AS (""" + LOG_DECODE_SQL + """),
m AS (SELECT DISTINCT ON (msg_id) msg_id, queued_at, body FROM log_messages),
ok AS (SELECT m.* FROM m JOIN d USING (msg_id) WHERE d.status = 'ok' AND d.entries > 0),
e AS (
  SELECT msg_id, queued_at, CAST(i - 1 AS INTEGER) AS position,
         CAST(json_extract(body, '$[*]') AS JSON[])[i] AS e
  FROM ok, range(1, CAST(json_array_length(body) AS BIGINT) + 1) t(i)
)
"""


def _feature_cols(prefix: str = "e") -> str:
    return ", ".join(
        f"TRY_CAST(json_extract_string({prefix}, '$.inputs.\"{f}\"') AS DOUBLE) AS {f}" for f in MODEL_FEATURES
    )


LOG_FLATTEN_SQL = _OK_ENTRIES + f"""
SELECT msg_id, position, {_feature_cols()},
       TRY_CAST(json_extract_string(e, '$.prediction_prob') AS DOUBLE) AS prediction_prob,
       json_extract_string(e, '$.model_name') AS model_name,
       CAST(json_extract_string(e, '$.timestamp') AS TIMESTAMP) AS event_time
FROM e
"""

INGEST_PREDICTION_LOGS_SQL = _OK_ENTRIES + f"""
SELECT msg_id, position, {_feature_cols()},
       TRY_CAST(json_extract_string(e, '$.prediction_prob') AS DOUBLE) AS prediction_prob,
       json_extract_string(e, '$.timestamp') AS timestamp,
       json_extract_string(e, '$.model_name') AS model_name,
       strftime(queued_at AT TIME ZONE 'UTC', '%Y') AS year,
       strftime(queued_at AT TIME ZONE 'UTC', '%m') AS month,
       strftime(queued_at AT TIME ZONE 'UTC', '%d') AS day
FROM e
"""

LOG_DATE_PARTITIONS_SQL = """
WITH d AS (""" + LOG_DECODE_SQL + """),
m AS (SELECT DISTINCT ON (msg_id) msg_id, queued_at FROM log_messages)
SELECT m.msg_id, m.queued_at AT TIME ZONE 'UTC' AS queued_at,
       strftime(m.queued_at AT TIME ZONE 'UTC', '%Y') AS year,
       strftime(m.queued_at AT TIME ZONE 'UTC', '%m') AS month,
       strftime(m.queued_at AT TIME ZONE 'UTC', '%d') AS day,
       strftime(m.queued_at AT TIME ZONE 'UTC', 'year=%Y/month=%m/day=%d') AS path
FROM m JOIN d USING (msg_id) WHERE d.status = 'ok'
"""

PREDICTION_LOG_SINK_SQL = """
WITH r AS (""" + INGEST_PREDICTION_LOGS_SQL + """)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day,
       count(*) AS rows
FROM r GROUP BY ALL
"""

LOG_REDELIVERY_REPORT_SQL = """
SELECT msg_id, count(*) AS copies, max(queued_at) AT TIME ZONE 'UTC' AS queued_at
FROM log_messages GROUP BY msg_id HAVING count(*) > 1
"""

LATE_LOG_ARRIVALS_SQL = _OK_ENTRIES + """
, t AS (
  SELECT msg_id, any_value(queued_at) AS queued_at,
         CAST(any_value(json_extract_string(e, '$.timestamp')) AS TIMESTAMP) AS event_time
  FROM e WHERE position = 0 GROUP BY msg_id
)
SELECT msg_id, event_time, queued_at AT TIME ZONE 'UTC' AS queued_at,
       (epoch_us(queued_at AT TIME ZONE 'UTC') - epoch_us(event_time)) / 1e6 AS lag_seconds,
       CAST(event_time AS DATE) <> CAST(queued_at AT TIME ZONE 'UTC' AS DATE) AS crosses_day
FROM t WHERE (epoch_us(queued_at AT TIME ZONE 'UTC') - epoch_us(event_time)) / 1e6 > 600
"""

DAILY_PREDICTION_SUMMARY_SQL = """
WITH f AS (""" + LOG_FLATTEN_SQL + """)
SELECT CAST(event_time AS DATE) AS day, model_name, count(*) AS entries, count(DISTINCT msg_id) AS messages,
       count(*) FILTER (WHERE prediction_prob IS NULL) AS null_probs, avg(prediction_prob) AS mean_prob,
       avg(CASE WHEN prediction_prob IS NULL THEN NULL WHEN prediction_prob >= 0.5 THEN 1.0 ELSE 0.0 END)
         AS high_risk_share
FROM f GROUP BY 1, 2
"""
