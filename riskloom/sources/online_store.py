"""An online feature store kept as numbered Parquet snapshots.

Each load writes a new complete snapshot holding the newest row per key, and
records its end time in the snapshot's commit marker. The next load reads only
rows after that end time and upserts them, so it never overwrites its input, and
a rerun with an end already reached writes nothing.

Streaming updates do not rewrite the snapshot per micro-batch: each batch writes
its newest row per key to its own delta folder (a replay rewrites the same
folder), reads merge the base snapshot with the deltas it has not folded in yet,
and :meth:`OnlineStore.compact` folds them into a new snapshot now and then.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.latest import latest_per_key, upsert_latest
from riskloom.sources import snapshots, storage


def _as_utc(value: str | _dt.datetime) -> _dt.datetime:
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


class OnlineStore:
    """Newest feature row per entity, materialized incrementally."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        key: str,
        time_col: str,
        value_cols: Sequence[str],
        tie_cols: Sequence[str] = (),
    ):
        self.spark, self.path = spark, path
        self.key, self.time_col = key, time_col
        self.value_cols, self.tie_cols = list(value_cols), list(tie_cols)

    def _latest(self, rows: DataFrame, start=None, end=None) -> DataFrame:
        return latest_per_key(
            rows, key=self.key, time_col=self.time_col, value_cols=self.value_cols, tie_cols=self.tie_cols,
            start=None if start is None else F.lit(start).cast("timestamp"),
            end=None if end is None else F.lit(end).cast("timestamp"),
        )

    def last_end(self) -> _dt.datetime | None:
        sid = snapshots.latest_snapshot_id(self.spark, self.path)
        if sid is None:
            return None
        end = snapshots.snapshot_meta(self.spark, self.path, sid).get("end")
        return _as_utc(end) if end else None

    def materialize(self, rows: DataFrame, end: str | _dt.datetime, start: str | _dt.datetime | None = None) -> int:
        """Load rows with ``start < time <= end`` (``start`` defaults to the stored end).

        Returns the id of the snapshot that is current afterwards.
        """
        end = _as_utc(end)
        current = snapshots.latest_snapshot_id(self.spark, self.path)
        if current is None and not self._delta_ids():
            newest = self._latest(rows, start=None if start is None else _as_utc(start), end=end)
            return snapshots.write_snapshot(newest, self.path, meta={"end": end.isoformat()})
        previous_end = self.last_end()
        if previous_end is not None and previous_end >= end:
            return current  # already loaded up to this end: a rerun is a no-op
        lower = _as_utc(start) if start is not None else previous_end
        new_rows = rows.where(F.col(self.time_col) <= F.lit(end).cast("timestamp"))
        if lower is not None:
            new_rows = new_rows.where(F.col(self.time_col) > F.lit(lower).cast("timestamp"))
        merged = upsert_latest(
            self.current(), new_rows, key=self.key, time_col=self.time_col,
            value_cols=self.value_cols, tie_cols=self.tie_cols,
        )
        return snapshots.write_snapshot(merged, self.path,
                                        meta={"end": end.isoformat(), "deltas_through": self._last_delta()})

    def upsert(self, rows: DataFrame) -> int:
        """Merge rows of any time into a new snapshot (newest row per key wins)."""
        base = self._latest(rows) if not self._has_data() else upsert_latest(
            self.current(), rows, key=self.key, time_col=self.time_col,
            value_cols=self.value_cols, tie_cols=self.tie_cols,
        )
        return snapshots.write_snapshot(base, self.path, meta=self._meta_with(deltas_through=self._last_delta()))

    # -- deltas written by streaming micro-batches ------------------------------------
    def _delta_root(self) -> str:
        return f"{self.path}/_deltas"

    def _delta_ids(self) -> list[int]:
        names = storage.list_children(self.spark, self._delta_root())
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))

    def _last_delta(self) -> int:
        ids = self._delta_ids()
        return ids[-1] if ids else -1

    def _folded_through(self) -> int:
        sid = snapshots.latest_snapshot_id(self.spark, self.path)
        if sid is None:
            return -1
        return int(snapshots.snapshot_meta(self.spark, self.path, sid).get("deltas_through", -1))

    def _meta_with(self, **extra) -> dict:
        sid = snapshots.latest_snapshot_id(self.spark, self.path)
        meta = snapshots.snapshot_meta(self.spark, self.path, sid) if sid is not None else {}
        meta.update(extra)
        return meta

    def _has_data(self) -> bool:
        return snapshots.latest_snapshot_id(self.spark, self.path) is not None or bool(self._delta_ids())

    def write_delta(self, rows: DataFrame, batch_id: int) -> None:
        """Record one micro-batch: its newest row per key, in the batch's own folder."""
        self._latest(rows).write.mode("overwrite").parquet(f"{self._delta_root()}/batch_id={int(batch_id)}")

    def compact(self) -> int | None:
        """Fold the pending deltas into a new snapshot; returns its id (None when nothing is pending)."""
        last = self._last_delta()
        if last <= self._folded_through():
            return None
        return snapshots.write_snapshot(self.current(), self.path, meta=self._meta_with(deltas_through=last))

    def current(self) -> DataFrame:
        """The newest row per key: the latest snapshot merged with deltas not yet folded into it."""
        sid = snapshots.latest_snapshot_id(self.spark, self.path)
        folded = self._folded_through()
        pending = [i for i in self._delta_ids() if i > folded]
        cols = [self.key, *self.value_cols, self.time_col]
        if not pending:
            if sid is None:
                raise FileNotFoundError(f"the online store at {self.path} holds no data yet")
            return snapshots.read_snapshot(self.spark, self.path, sid)
        deltas = self.spark.read.parquet(*[f"{self._delta_root()}/batch_id={i}" for i in pending]).select(*cols)
        if sid is None:
            return self._latest(deltas).select(*cols)
        return upsert_latest(
            snapshots.read_snapshot(self.spark, self.path, sid), deltas, key=self.key, time_col=self.time_col,
            value_cols=self.value_cols, tie_cols=self.tie_cols,
        ).select(*cols)

    def lookup(self, requests: DataFrame, key_col: str | None = None, found_col: str = "found") -> DataFrame:
        """Left-join the current features onto requests; unknown or NULL keys give NULLs.

        The snapshot has one row per key, so the join never multiplies requests;
        Spark broadcasts it only when its measured size is under the session's
        broadcast threshold, and adaptive execution splits a hot request key.
        """
        key_col = key_col or self.key
        snap = self.current().withColumn("__found", F.lit(True))
        joined = requests.join(snap, requests[key_col] == snap[self.key], "left")
        return joined.drop(snap[self.key]).withColumn(found_col, F.coalesce(F.col("__found"), F.lit(False))).drop(
            "__found"
        )
