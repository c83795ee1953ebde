"""Serving-metric jobs: the dashboard panels and counter health, over scraped samples.

Counters in ``metric_samples`` are cumulative: success and failure counts,
queue and compute time in microseconds, and a cumulative histogram of total over
compute time (``nv_inference_load_ratio_bucket``, one series per ``le``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.time import MICROS_PER_SECOND, ceil_to, floor_to
from riskloom.operators.counters import bucket_increase, dedup_samples, range_rate, with_deltas
from riskloom.sources.tables import read_table

SUCCESS = "nv_inference_request_success"
FAILURE = "nv_inference_request_failure"
QUEUE_US = "nv_inference_queue_duration_us"
COMPUTE_US = "nv_inference_compute_duration_us"
LOAD_RATIO = "nv_inference_load_ratio_bucket"

# Upper bounds (seconds) of the cumulative latency buckets counted per API window, by column name.
LATENCY_BUCKETS = {"le_0_1": 0.1, "le_0_5": 0.5, "le_1": 1.0}


def samples_of(spark: SparkSession, source_dir: str, *metrics: str) -> DataFrame:
    samples = read_table(spark, source_dir, "metric_samples")
    return samples.where(F.col("metric").isin(*metrics)) if metrics else samples


def counter_rate(samples: DataFrame, metric: str, range_seconds: int = 30) -> DataFrame:
    """Per-instance growth of one counter over a trailing range, in (unit / 1000) per second."""
    s = dedup_samples(samples.where(F.col("metric") == metric), ["instance"])
    rated = range_rate(with_deltas(s, ["instance"]), ["instance"], range_seconds)
    return rated.select("instance", "ts", (F.col("rate") / 1000.0).alias("rate_ms_per_s"))


def queue_time_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Milliseconds queued per second, per instance, over 30-second ranges."""
    return counter_rate(samples_of(spark, source_dir, QUEUE_US), QUEUE_US)


def compute_time_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Milliseconds computing per second, per instance, over 30-second ranges."""
    return counter_rate(samples_of(spark, source_dir, COMPUTE_US), COMPUTE_US)


def cumulative_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw cumulative success and failure counters per instance, the latest value in each minute."""
    s = dedup_samples(samples_of(spark, source_dir, SUCCESS, FAILURE), ["metric", "instance"])
    return s.groupBy("instance", floor_to(F.col("ts"), 60).alias("minute_start")).agg(
        F.expr(f"max_by(value, ts) FILTER (WHERE metric = '{SUCCESS}')").alias("success"),
        F.expr(f"max_by(value, ts) FILTER (WHERE metric = '{FAILURE}')").alias("failure"),
    )


def load_ratio_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-minute increase of each load-ratio bucket, summed across instances, at whole minutes."""
    series = ["instance", "le"]
    s = dedup_samples(samples_of(spark, source_dir, LOAD_RATIO), series)
    inc = bucket_increase(with_deltas(s, series), series, ceil_to(F.col("ts"), 60), 60)
    return inc.groupBy(F.col("frame_end").alias("minute_end"), "le").agg(F.sum("increase").alias("increase"))


def failure_ratio_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly success and failure increases over all instances, restarts corrected, and the failure ratio."""
    series = ["metric", "instance"]
    d = with_deltas(dedup_samples(samples_of(spark, source_dir, SUCCESS, FAILURE), series), series)
    d = d.where(F.col("delta").isNotNull())
    hourly = d.groupBy(floor_to(F.col("ts"), 3600).alias("hour_start")).agg(
        F.coalesce(F.sum(F.when(F.col("metric") == SUCCESS, F.col("delta"))), F.lit(0.0)).alias("successes"),
        F.coalesce(F.sum(F.when(F.col("metric") == FAILURE, F.col("delta"))), F.lit(0.0)).alias("failures"),
    )
    total = F.col("successes") + F.col("failures")
    return hourly.withColumn("failure_ratio", F.when(total != 0, F.col("failures") / total))


def counter_resets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per series (metric, instance, le): distinct sample times, restarts and time range."""
    series = ["metric", "instance", "le"]
    d = with_deltas(dedup_samples(samples_of(spark, source_dir), series), series)
    return d.groupBy(*series).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("value") < F.col("prev")).alias("resets"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def scrape_gaps(spark: SparkSession, source_dir: str, gap_seconds: float = 20.0) -> DataFrame:
    """Missed scrapes: gaps longer than ``gap_seconds`` between an instance's success samples."""
    times = samples_of(spark, source_dir, SUCCESS).select("instance", "ts").distinct()
    prev = F.lag(F.unix_micros("ts")).over(Window.partitionBy("instance").orderBy("ts"))
    gaps = times.withColumn("gap_s", (F.unix_micros("ts") - prev) / F.lit(float(MICROS_PER_SECOND)))
    return gaps.groupBy("instance").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("gap_s") > gap_seconds).alias("gaps_over_20s"),
        F.max("gap_s").alias("max_gap_s"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def request_window_metrics(access_log: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Requests, total latency and cumulative latency buckets per window, handler and status."""
    d = F.col("duration_s")
    return access_log.groupBy(F.window("ts", window).start.alias("window_start"), "handler", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(d).alias("duration_sum_s"),
        *[F.count_if(d <= bound).alias(name) for name, bound in LATENCY_BUCKETS.items()],
    )


def endpoint_request_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scoring-API request counts and latency buckets per five-minute window, handler and status."""
    return request_window_metrics(read_table(spark, source_dir, "api_access_log"))


def endpoint_latency_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per handler (bounded sketch per handler)."""
    log = read_table(spark, source_dir, "api_access_log")
    q = F.percentile_approx("duration_s", [0.5, 0.95, 0.99], accuracy)
    return log.groupBy("handler").agg(F.count(F.lit(1)).alias("requests"), q.alias("__q")).select(
        "handler", "requests", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"), F.col("__q")[2].alias("p99")
    )


# --- reference SQL (DuckDB, input tables as views; timestamps as naive UTC) --------------

def _dedup_sql(metrics: str, series: str) -> str:
    return (
        f"SELECT {series}, ts, max(value) AS value FROM metric_samples "
        f"WHERE metric IN ({metrics}) GROUP BY {series}, ts"
    )


def _rate_sql(metric: str) -> str:
    return f"""
WITH s AS ({_dedup_sql(f"'{metric}'", "instance")}),
d AS (
  SELECT instance, ts, epoch_us(ts) AS us,
         CASE WHEN lag(value) OVER w IS NULL THEN NULL
              WHEN value < lag(value) OVER w THEN value ELSE value - lag(value) OVER w END AS delta
  FROM s WINDOW w AS (PARTITION BY instance ORDER BY ts)
)
SELECT a.instance, a.ts AT TIME ZONE 'UTC' AS ts,
       CASE WHEN count(*) >= 2 THEN
         (coalesce(sum(b.delta), 0) - coalesce(arg_min_null(b.delta, b.us), 0)) / ((a.us - min(b.us)) / 1e6) / 1000.0
       END AS rate_ms_per_s
FROM d a JOIN d b ON b.instance = a.instance AND b.us > a.us - 30000000 AND b.us <= a.us
GROUP BY a.instance, a.ts, a.us
"""


QUEUE_TIME_RATE_SQL = _rate_sql(QUEUE_US)
COMPUTE_TIME_RATE_SQL = _rate_sql(COMPUTE_US)

CUMULATIVE_REQUESTS_SQL = f"""
WITH s AS ({_dedup_sql(f"'{SUCCESS}', '{FAILURE}'", "metric, instance")})
SELECT instance, time_bucket(INTERVAL 1 minute, ts AT TIME ZONE 'UTC') AS minute_start,
       arg_max_null(value, ts) FILTER (WHERE metric = '{SUCCESS}') AS success,
       arg_max_null(value, ts) FILTER (WHERE metric = '{FAILURE}') AS failure
FROM s GROUP BY 1, 2
"""

LOAD_RATIO_HISTOGRAM_SQL = f"""
WITH s AS ({_dedup_sql(f"'{LOAD_RATIO}'", "instance, le")}),
d AS (
  SELECT instance, le, ts, epoch_us(ts) AS us,
         CASE WHEN lag(value) OVER w IS NULL THEN NULL
              WHEN value < lag(value) OVER w THEN value ELSE value - lag(value) OVER w END AS delta
  FROM s WINDOW w AS (PARTITION BY instance, le ORDER BY ts)
),
f AS (
  SELECT instance, le, CAST(ceil(us / 60000000.0) AS BIGINT) * 60000000 AS end_us,
         count(*) AS n, sum(delta) AS sd, arg_min_null(delta, us) AS fd, min(us) AS t0, max(us) AS t1
  FROM d GROUP BY 1, 2, 3
)
SELECT make_timestamp(end_us) AS minute_end, le,
       sum((coalesce(sd, 0) - coalesce(fd, 0)) / ((t1 - t0) / 1e6) * 60) AS increase
FROM f WHERE n >= 2 GROUP BY end_us, le
"""

FAILURE_RATIO_HOURLY_SQL = f"""
WITH s AS ({_dedup_sql(f"'{SUCCESS}', '{FAILURE}'", "metric, instance")}),
d AS (
  SELECT metric, ts,
         CASE WHEN lag(value) OVER w IS NULL THEN NULL
              WHEN value < lag(value) OVER w THEN value ELSE value - lag(value) OVER w END AS delta
  FROM s WINDOW w AS (PARTITION BY metric, instance ORDER BY ts)
),
h AS (
  SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour_start,
         coalesce(sum(delta) FILTER (WHERE metric = '{SUCCESS}'), 0) AS successes,
         coalesce(sum(delta) FILTER (WHERE metric = '{FAILURE}'), 0) AS failures
  FROM d WHERE delta IS NOT NULL GROUP BY 1
)
SELECT hour_start, successes, failures,
       CASE WHEN successes + failures <> 0 THEN failures / (successes + failures) END AS failure_ratio
FROM h
"""

COUNTER_RESETS_SQL = """
WITH s AS (SELECT metric, instance, le, ts, max(value) AS value FROM metric_samples GROUP BY ALL),
d AS (SELECT *, lag(value) OVER (PARTITION BY metric, instance, le ORDER BY ts) AS prev FROM s)
SELECT metric, instance, le, count(*) AS samples, count(*) FILTER (WHERE value < prev) AS resets,
       min(ts) AT TIME ZONE 'UTC' AS first_ts, max(ts) AT TIME ZONE 'UTC' AS last_ts
FROM d GROUP BY metric, instance, le
"""

SCRAPE_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT instance, ts FROM metric_samples WHERE metric = '{SUCCESS}'),
g AS (SELECT instance, ts, (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY instance ORDER BY ts)) / 1e6 AS gap
      FROM t)
SELECT instance, count(*) AS samples, count(*) FILTER (WHERE gap > 20) AS gaps_over_20s, max(gap) AS max_gap_s,
       min(ts) AT TIME ZONE 'UTC' AS first_ts, max(ts) AT TIME ZONE 'UTC' AS last_ts
FROM g GROUP BY instance
"""

ENDPOINT_REQUEST_METRICS_SQL = """
SELECT time_bucket(INTERVAL 5 minute, ts AT TIME ZONE 'UTC') AS window_start, handler, status,
       count(*) AS requests, sum(duration_s) AS duration_sum_s,
       count(*) FILTER (WHERE duration_s <= 0.1) AS le_0_1,
       count(*) FILTER (WHERE duration_s <= 0.5) AS le_0_5,
       count(*) FILTER (WHERE duration_s <= 1.0) AS le_1
FROM api_access_log GROUP BY 1, 2, 3
"""
