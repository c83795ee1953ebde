"""A keyed table kept as numbered snapshots that store only the rows changed since the one before.

Every stored row carries the id of the snapshot that last changed it, so any
snapshot reads back as the newest row per key, and two snapshots are compared by
the rows changed between them. Once the changes outgrow the last full copy, the
next snapshot is a full copy again: reading stays within about twice the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources import snapshots

CHANGED_IN = "_changed_in"
_REMOVED = "_removed"


class ChangeTable:
    """One row per value of ``key`` (a null key counts as a value)."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark, self.path, self.key = spark, path, key

    def latest(self) -> int | None:
        return snapshots.latest_snapshot_id(self.spark, self.path)

    def meta(self, snapshot_id: int) -> dict:
        return snapshots.snapshot_meta(self.spark, self.path, snapshot_id)

    def _parts(self, snapshot_id: int) -> list[DataFrame]:
        """The last full copy up to a snapshot, and every later change up to it."""
        base = self.meta(snapshot_id)["base"]
        ids = snapshots.committed_snapshots(self.spark, self.path)
        return [snapshots.read_snapshot(self.spark, self.path, i) for i in ids if base <= i <= snapshot_id]

    def _newest(self, parts: list[DataFrame]) -> DataFrame:
        """All keys as the last of ``parts`` leaves them, removed ones included."""
        if len(parts) == 1:
            return parts[0]
        rows = reduce(DataFrame.unionByName, parts)
        others = [c for c in rows.columns if c != self.key]
        newest = F.max_by(F.struct(*others), F.col(CHANGED_IN))
        return rows.groupBy(self.key).agg(newest.alias("_row")).select(self.key, *[f"_row.{c}" for c in others])

    def read(self, as_of: int | None = None) -> DataFrame:
        """The table as of the newest snapshot not above ``as_of``; ``_changed_in`` tells each row's last change."""
        snapshot_id = snapshots.latest_snapshot_id(self.spark, self.path, as_of)
        if snapshot_id is None:
            raise FileNotFoundError(f"no complete snapshot at or below {as_of} under {self.path}")
        return self._newest(self._parts(snapshot_id)).where(~F.col(_REMOVED)).drop(_REMOVED)

    def write(self, table: DataFrame, snapshot_id: int | None = None, meta: dict | None = None) -> int:
        """Store the whole of ``table`` as the next snapshot; rows equal to the stored ones cost nothing."""
        previous = self.latest()
        if previous is None:
            return self._commit(table.withColumn(_REMOVED, F.lit(False)), snapshot_id, meta)
        values = [c for c in table.columns if c != self.key]
        new = table.select(F.col(self.key).alias("_new_key"), F.struct(*values).alias("_new"))
        old = self.read().select(F.col(self.key).alias("_old_key"), F.struct(*values).alias("_old"))
        both = new.join(old, F.col("_new_key").eqNullSafe(F.col("_old_key")), "full_outer")
        changed = both.where(~F.col("_new").eqNullSafe(F.col("_old"))).select(
            F.coalesce("_new_key", "_old_key").alias(self.key), *[f"_new.{c}" for c in values],
            F.col("_new").isNull().alias(_REMOVED))
        return self._commit(changed, snapshot_id, meta)

    def upsert(self, rows: DataFrame, snapshot_id: int | None = None, meta: dict | None = None) -> int:
        """Replace or add the given rows, one per key, and keep all others."""
        return self._commit(rows.withColumn(_REMOVED, F.lit(False)), snapshot_id, meta)

    def _commit(self, changed: DataFrame, snapshot_id: int | None, meta: dict | None) -> int:
        previous = self.latest()
        if snapshot_id is None:
            snapshot_id = (previous or 0) + 1
        if previous is not None and snapshot_id <= previous:
            raise ValueError(f"snapshot {snapshot_id} does not follow {previous}")
        changed = changed.withColumn(CHANGED_IN, F.lit(snapshot_id).cast("long"))
        base = snapshot_id
        if previous is not None:
            parts = self._parts(previous)
            if sum(p.count() for p in parts[1:]) > parts[0].count():
                changed = self._newest([*parts, changed])
            else:
                base = self.meta(previous)["base"]
        return snapshots.write_snapshot(changed, self.path, snapshot_id, meta={**(meta or {}), "base": base})

    def changes(self, old: int, new: int, tolerance: float = 1e-9) -> DataFrame:
        """Numeric values that differ between two snapshots, one row per key and column.

        Columns: the key, ``feature``, ``old_value``, ``new_value`` (doubles) and
        ``added``, true where the old snapshot lacks the key. Null equals null only;
        values within a share of ``tolerance`` differ by rounding and count as equal.
        """
        after = self._newest(self._parts(new)).where(F.col(CHANGED_IN) > old)
        features = [c for c in after.columns if c not in (self.key, CHANGED_IN, _REMOVED)]

        def values(name: str) -> F.Column:
            return F.array(*[F.col(c).cast("double") for c in features]).alias(name)

        before = self.read(old).select(F.col(self.key).alias("_old_key"), values("_old"))
        pairs = after.select(self.key, values("_new")).join(before, F.col(self.key).eqNullSafe(F.col("_old_key")), "left")
        each = pairs.select(
            self.key, F.col("_old").isNull().alias("added"), F.explode(F.array(*[
                F.struct(F.lit(f).alias("feature"), F.col("_old")[i].alias("old_value"), F.col("_new")[i].alias("new_value"))
                for i, f in enumerate(features)])).alias("_value")).select(self.key, "_value.*", "added")
        a, b = F.col("old_value"), F.col("new_value")
        rounding = F.coalesce(F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b)), F.lit(False))
        return each.where(~a.eqNullSafe(b) & ~rounding)
