"""Cumulative-counter arithmetic over scraped samples.

Per series (e.g. metric and instance) samples are ordered by time; samples with
equal times count once (the greater value). A counter that falls has restarted,
so the delta of a sample is ``v - previous`` or ``v`` after a fall. Rates and
increases are computed from these deltas without extrapolation at the ends of a
range. All windows are partitioned by series, whose length is bounded by the
scrape interval times the retention, never by the number of series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.time import MICROS_PER_SECOND


def dedup_samples(samples: DataFrame, series: Sequence[str], ts: str = "ts", value: str = "value") -> DataFrame:
    """One sample per series and time; repeated scrapes at one time keep the greater value."""
    return samples.groupBy(*series, ts).agg(F.max(value).alias(value))


def with_deltas(samples: DataFrame, series: Sequence[str], ts: str = "ts", value: str = "value") -> DataFrame:
    """Add ``prev`` and reset-aware ``delta`` (NULL for a series' first sample)."""
    w = Window.partitionBy(*series).orderBy(ts)
    prev = F.lag(value).over(w)
    return samples.withColumn("prev", prev).withColumn(
        "delta", F.when(F.col("prev").isNull(), F.lit(None)).when(F.col(value) < F.col("prev"), F.col(value))
        .otherwise(F.col(value) - F.col("prev"))
    )


def range_rate(deltas: DataFrame, series: Sequence[str], range_seconds: int, ts: str = "ts") -> DataFrame:
    """Per-second growth over the frame ``(t - range, t]`` at each sample time ``t``.

    rate = (sum of the deltas of the frame's samples after its first) / (last - first
    time in seconds); NULL with fewer than two samples in the frame.
    """
    span = range_seconds * MICROS_PER_SECOND
    w = Window.partitionBy(*series).orderBy(F.unix_micros(ts)).rangeBetween(-(span - 1), 0)
    n = F.count(F.lit(1)).over(w)
    growth = F.coalesce(F.sum("delta").over(w), F.lit(0.0)) - F.coalesce(F.first("delta").over(w), F.lit(0.0))
    seconds = (F.unix_micros(ts) - F.min(F.unix_micros(ts)).over(w)) / F.lit(float(MICROS_PER_SECOND))
    return deltas.withColumn("rate", F.when(n >= 2, growth / seconds))


def bucket_increase(deltas: DataFrame, series: Sequence[str], bucket_end, range_seconds: int, ts: str = "ts") -> DataFrame:
    """Increase over each frame ``(end - range, end]`` of a tiling of time, per series.

    Each sample falls into exactly one frame (``bucket_end`` gives its frame end).
    increase = (sum of deltas after the frame's first sample) / (last - first) * range;
    frames with fewer than two samples are dropped.
    """
    grouped = deltas.groupBy(*series, bucket_end.alias("frame_end")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("delta").alias("sum_delta"),
        F.min_by("delta", ts).alias("first_delta"),
        F.min(F.unix_micros(ts)).alias("t0"),
        F.max(F.unix_micros(ts)).alias("t1"),
    )
    growth = F.coalesce(F.col("sum_delta"), F.lit(0.0)) - F.coalesce(F.col("first_delta"), F.lit(0.0))
    seconds = (F.col("t1") - F.col("t0")) / F.lit(float(MICROS_PER_SECOND))
    return grouped.where(F.col("n") >= 2).select(
        *series, "frame_end", (growth / seconds * F.lit(float(range_seconds))).alias("increase")
    )
