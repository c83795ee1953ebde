"""Newest row per key: the online-store snapshot and its incremental upsert.

"Newest" is found with the aggregate ``max(struct(time, ties..., payload))`` rather
than ``row_number()`` over a window: it combines on the map side, so a key with
millions of revisions costs one partial row per task instead of one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame,
    *,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    tie_cols: Sequence[str] = (),
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """One row per non-null key: the values of its newest row with ``start < time <= end``.

    Both bounds are optional. Rows sharing the newest time are ordered by
    ``tie_cols`` and then by value, so reruns pick the same row. NULLs inside the
    chosen row stay NULL. Output columns: key, ``value_cols``, ``time_col``.
    """
    value_cols = [c for c in value_cols if c not in (key, time_col)]
    cond = F.col(key).isNotNull() & F.col(time_col).isNotNull()
    if start is not None:
        cond = cond & (F.col(time_col) > start)
    if end is not None:
        cond = cond & (F.col(time_col) <= end)
    newest = F.max(
        F.struct(
            F.col(time_col).alias("t"),
            *[F.col(c).alias(f"tie{i}") for i, c in enumerate(tie_cols)],
            F.struct(*[F.col(c) for c in value_cols]).alias("v"),
        )
    )
    return (
        rows.where(cond)
        .groupBy(key)
        .agg(newest.alias("__newest"))
        .select(key, *[F.col(f"__newest.v.{c}").alias(c) for c in value_cols], F.col("__newest.t").alias(time_col))
    )


def upsert_latest(
    snapshot: DataFrame,
    new_rows: DataFrame,
    *,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    tie_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge new rows into a one-row-per-key snapshot; per key the later row wins.

    Keys the new rows do not touch keep their row. Applying the same rows twice
    gives the same snapshot, so a replayed batch is harmless.
    """
    cols = [key, *[c for c in value_cols if c not in (key, time_col)], time_col, *tie_cols]
    cols = list(dict.fromkeys(cols))
    both = snapshot.select(*cols).unionByName(new_rows.select(*cols))
    return latest_per_key(both, key=key, time_col=time_col, value_cols=value_cols, tie_cols=tie_cols)
