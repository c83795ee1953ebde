"""Point-in-time operators: the left as-of join, the as-of running rollup and the next time per key.

Spark has no as-of join, so these are composed from unions and ordered windows.
A plain ``Window.partitionBy(key)`` would put every row of a hot key into one
task, so each operator cuts a key's timeline into fixed time buckets:

1. the work inside a bucket is a window over ``(key, bucket)``, and
2. what earlier buckets contribute is carried in from a small bucket-level
   table (one row per key and bucket), itself solved by a window over ``key``
   whose size is bounded by the number of buckets, not by the rows.

A key holding a third of all rows is then spread over as many tasks as it has
buckets. Nothing is emitted per pair of rows; every step is linear in the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3_600
"""An hour: a key with a tenth of 100 TB of events, spread over years, has below 1 GB in its busiest hours,
and the table of its hours has below 10,000 rows a year."""

_K, _T, _B, _SIDE = "__asof_key", "__asof_time", "__asof_bucket", "__asof_side"


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000))


def asof_join(
    spine: DataFrame,
    features: DataFrame,
    *,
    key: str,
    spine_time: str,
    feature_time: str,
    feature_cols: Sequence[str],
    tie_cols: Sequence[str] = (),
    matched_col: str | None = None,
    ttl_seconds: int | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Left as-of join: each spine row gets the newest feature row of its key at or before its time.

    * Feature rows at exactly the spine time match (the bound is inclusive).
    * The whole newest row is taken: a NULL inside it stays NULL, with no fall-back
      to an older row.
    * Rows with equal key and time are ordered by ``tie_cols`` and then by their
      values, so the pick is deterministic.
    * NULL keys and NULL times never match. ``ttl_seconds`` blanks matches older
      than that many seconds.
    * Spine rows are kept one for one (repeats stay repeated); the result has the
      spine's columns, then ``feature_cols``, then ``matched_col`` if given.
    """
    view = AsOfView(features, feature_time, list(feature_cols), list(tie_cols), matched_col, ttl_seconds)
    return asof_join_views(spine, [view], key=key, spine_time=spine_time, bucket_seconds=bucket_seconds)


class AsOfView:
    """One feature source of :func:`asof_join_views`: its rows, time column and wanted columns."""

    def __init__(self, rows: DataFrame, time_col: str, feature_cols: Sequence[str], tie_cols: Sequence[str] = (),
                 matched_col: str | None = None, ttl_seconds: int | None = None):
        self.rows, self.time_col = rows, time_col
        self.feature_cols, self.tie_cols = list(feature_cols), list(tie_cols)
        self.matched_col, self.ttl_seconds = matched_col, ttl_seconds


def asof_join_views(spine: DataFrame, views: Sequence[AsOfView], *, key: str, spine_time: str,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """As-of join of several feature sources at once: one union, one struct column per source.

    Each source is joined independently (its own newest row at or before the spine
    time, as in :func:`asof_join`), but all of them share the same shuffles and
    windows, so adding a source adds columns, not stages.
    """
    spine_cols = spine.columns
    matches = [f"__asof_m{i}" for i in range(len(views))]

    def match_struct(v: AsOfView) -> Column:
        return F.struct(
            F.col(v.time_col).alias("t"),
            *[F.col(c).alias(f"tie{i}") for i, c in enumerate(v.tie_cols)],
            F.struct(*[F.col(c) for c in v.feature_cols]).alias("f"),
        )

    feats = None
    for i, v in enumerate(views):
        part = v.rows.where(F.col(key).isNotNull() & F.col(v.time_col).isNotNull()).select(
            F.col(key).alias(_K), F.col(v.time_col).alias(_T), _bucket(F.col(v.time_col), bucket_seconds).alias(_B),
            match_struct(v).alias(matches[i]),
        )
        feats = part if feats is None else feats.unionByName(part, allowMissingColumns=True)

    spine_k = spine.select(
        F.col(key).alias(_K),
        F.col(spine_time).alias(_T),
        _bucket(F.col(spine_time), bucket_seconds).alias(_B),
        F.struct(*[F.col(c) for c in spine_cols]).alias("__asof_row"),
    )

    # Last row of each source in each (key, bucket): a partial and a final aggregate.
    carries = feats.groupBy(_K, _B).agg(*[F.max(m).alias(f"{m}_carry") for m in matches])

    # For every (key, bucket) the spine touches, each source's newest row of any earlier bucket.
    spine_buckets = (
        spine_k.where(F.col(_K).isNotNull() & F.col(_T).isNotNull()).select(_K, _B).distinct()
        .withColumn(_SIDE, F.lit(0))
    )
    bucket_window = (
        Window.partitionBy(_K).orderBy(_B, _SIDE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    previous = (
        spine_buckets.unionByName(carries.withColumn(_SIDE, F.lit(1)), allowMissingColumns=True)
        .select(_K, _B, _SIDE, *[F.last(f"{m}_carry", ignorenulls=True).over(bucket_window).alias(f"{m}_prev")
                                 for m in matches])
        .where(F.col(_SIDE) == 0)
        .drop(_SIDE)
    )

    # Inside each (key, bucket): feature rows sort before spine rows at equal times.
    spine_side = spine_k.join(previous, [_K, _B], "left").withColumn(_SIDE, F.lit(1))
    feat_side = feats.withColumn(_SIDE, F.lit(0))
    in_bucket = (
        Window.partitionBy(_K, _B).orderBy(_T, _SIDE, *matches)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = (
        spine_side.unionByName(feat_side, allowMissingColumns=True)
        .select("__asof_row", _K, _T, _SIDE, *[f"{m}_prev" for m in matches],
                *[F.last(m, ignorenulls=True).over(in_bucket).alias(f"{m}_last") for m in matches])
        .where(F.col(_SIDE) == 1)
    )
    valid = F.col(_K).isNotNull() & F.col(_T).isNotNull()
    out = [F.col(f"__asof_row.{c}").alias(c) for c in spine_cols]
    results = []
    for m, v in zip(matches, views):
        match = F.when(valid, F.coalesce(f"{m}_last", f"{m}_prev"))
        if v.ttl_seconds is not None:
            too_old = F.unix_micros(match["t"]) < F.unix_micros(F.col(_T)) - F.lit(v.ttl_seconds * 1_000_000)
            match = F.when(~too_old, match)
        results.append(match.alias(f"{m}_res"))
    joined = joined.select("*", *results)
    for m, v in zip(matches, views):
        out += [F.col(f"{m}_res.f.{c}").alias(c) for c in v.feature_cols]
        if v.matched_col:
            out.append(F.col(f"{m}_res").isNotNull().alias(v.matched_col))
    return joined.select(*out)


def asof_rollup(
    spine: DataFrame,
    events: DataFrame,
    *,
    key: str,
    spine_time: str,
    event_time: str,
    measures: dict[str, Column],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Running sums of event measures as of each spine row's time (inclusive).

    ``measures`` maps an output name to a numeric column expression over
    ``events``; each spine row gets, per measure, the sum over the events of its
    key with ``event_time <= spine_time``, or 0 when there are none. Callers derive
    counts, sums and means from these sums. Spine rows are kept one for one.
    """
    names = list(measures)
    spine_cols = spine.columns
    ev = events.where(F.col(key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(key).alias(_K),
        F.col(event_time).alias(_T),
        _bucket(F.col(event_time), bucket_seconds).alias(_B),
        *[measures[n].cast("double").alias(n) for n in names],
    )
    sp = spine.select(
        F.col(key).alias(_K),
        F.col(spine_time).alias(_T),
        _bucket(F.col(spine_time), bucket_seconds).alias(_B),
        F.struct(*[F.col(c) for c in spine_cols]).alias("__asof_row"),
    )

    totals = ev.groupBy(_K, _B).agg(*[F.sum(n).alias(n) for n in names]).withColumn(_SIDE, F.lit(1))
    spine_buckets = (
        sp.where(F.col(_K).isNotNull() & F.col(_T).isNotNull()).select(_K, _B).distinct().withColumn(_SIDE, F.lit(0))
    )
    bucket_window = (
        Window.partitionBy(_K).orderBy(_B, _SIDE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    previous = (
        spine_buckets.unionByName(totals, allowMissingColumns=True)
        .select(_K, _B, _SIDE, *[F.sum(n).over(bucket_window).alias(f"__prev_{n}") for n in names])
        .where(F.col(_SIDE) == 0)
        .drop(_SIDE)
    )

    in_bucket = (
        Window.partitionBy(_K, _B).orderBy(_T, _SIDE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    spine_side = sp.join(previous, [_K, _B], "left").withColumn(_SIDE, F.lit(1))
    rolled = (
        spine_side.unionByName(ev.withColumn(_SIDE, F.lit(0)), allowMissingColumns=True)
        .select(
            "__asof_row", _K, _T, _SIDE,
            *[F.col(f"__prev_{n}") for n in names],
            *[F.sum(n).over(in_bucket).alias(f"__cur_{n}") for n in names],
        )
        .where(F.col(_SIDE) == 1)
    )
    valid = F.col(_K).isNotNull() & F.col(_T).isNotNull()
    return rolled.select(
        *[F.col(f"__asof_row.{c}").alias(c) for c in spine_cols],
        *[
            F.when(valid, F.coalesce(F.col(f"__prev_{n}"), F.lit(0.0)) + F.coalesce(F.col(f"__cur_{n}"), F.lit(0.0)))
            .otherwise(F.lit(0.0))
            .alias(n)
            for n in names
        ],
    )


def next_time(
    times: DataFrame,
    *,
    key: str,
    time_col: str,
    out_col: str = "next_time",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """For each distinct (key, time), the least later time of the same key (NULL when none).

    The lookup runs inside time buckets (a window over ``(key, bucket)``); the
    last time of a bucket takes the first time of the key's next non-empty bucket
    from a bucket-level table, so a key with many rows is spread over its buckets.
    """
    distinct = (
        times.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
        .select(key, time_col).distinct()
        .withColumn(_B, _bucket(F.col(time_col), bucket_seconds))
    )
    in_bucket = distinct.withColumn("__next_in", F.lead(time_col).over(Window.partitionBy(key, _B).orderBy(time_col)))
    firsts = distinct.groupBy(key, _B).agg(F.min(time_col).alias("__first"))
    following = firsts.withColumn("__next_bucket", F.lead("__first").over(Window.partitionBy(key).orderBy(_B)))
    return (
        in_bucket.join(following.select(key, _B, "__next_bucket"), [key, _B], "left")
        .select(key, time_col, F.coalesce("__next_in", "__next_bucket").alias(out_col))
    )
