"""A left as-of join of two streams whose rows come in any order.

The rows that have arrived are kept in two tables, one folder per micro-batch. A
new spine row is answered at once with what is known; feature rows that come later
answer anew the earlier spine rows of their keys from their time on. Nothing is
dropped for being late, so the tables grow with the input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.asof import asof_join

ROW_KEYS = ["_arrived_in", "_number"]
"""Columns that name a spine row in the answers: its micro-batch, and its number there."""


def both_streams(spine: DataFrame, features: DataFrame) -> DataFrame:
    """The rows of two streams as one, each in a column of its own: ``_spine`` and ``_feature``."""
    return spine.select(F.struct("*").alias("_spine")).unionByName(
        features.select(F.struct("*").alias("_feature")), allowMissingColumns=True)


def asof_answers(
    path: str, *, key: str, spine_time: str, feature_time: str, feature_cols: Sequence[str], matched_col: str = "matched",
) -> Callable[[DataFrame, int], DataFrame]:
    """A function of a micro-batch of :func:`both_streams` and its id: the features as known at each spine row's time.

    Columns: ``ROW_KEYS``, the spine's columns, ``feature_cols`` and
    ``matched_col``. A later answer with the same ``ROW_KEYS`` replaces the
    earlier one. Null keys and times match nothing. Of feature rows with equal
    times the greatest values count, nulls lowest.

    Rows are kept under ``path``; a replayed batch replaces its own. A batch reads the stored
    feature rows of its keys, and stored spine rows only if it brings feature rows.
    """

    def answers(batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        arrived = batch.where(F.col("_spine").isNotNull()).select(F.monotonically_increasing_id().alias("_number"), "_spine.*")
        arrived.write.mode("overwrite").parquet(f"{path}/spine/_arrived_in={int(batch_id)}")
        usable = batch.select("_feature.*").where(F.col(key).isNotNull() & F.col(feature_time).isNotNull())
        usable.select(key, feature_time, *feature_cols).write.mode("overwrite").parquet(
            f"{path}/features/_arrived_in={int(batch_id)}")

        spine, known = (spark.read.parquet(f"{path}/{name}").where(F.col("_arrived_in") <= int(batch_id))
                        for name in ("spine", "features"))
        is_new = F.col("_arrived_in") == int(batch_id)
        due = spine.where(is_new)
        since = known.where(is_new).groupBy(key).agg(F.min(feature_time).alias("_since"))
        if not since.isEmpty():
            corrected = spine.where(~is_new).join(since, key).where(F.col(spine_time) >= F.col("_since"))
            due = due.unionByName(corrected.drop("_since"))
        known = known.drop("_arrived_in").join(due.select(key).distinct(), key, "left_semi")
        columns = [*ROW_KEYS, *(c for c in spine.columns if c not in ROW_KEYS)]
        return asof_join(due.select(*columns), known, key=key, spine_time=spine_time, feature_time=feature_time,
                         feature_cols=feature_cols, matched_col=matched_col)

    return answers
