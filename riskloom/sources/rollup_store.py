"""Per-key aggregates refreshed from new rows alone.

The store holds sums and counts that can be added to, not the finished features:
a refresh aggregates the rows since the last one, adds them to the stored sums
of the keys it met, and writes only those keys. Features such as means are worked
out on reading.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.change_table import CHANGED_IN, ChangeTable


class RollupStore:
    """``sums`` maps a name to an aggregate whose results over parts of the rows can be added up.

    A sum is null while all its values are. Rows without a time are never read.
    """

    def __init__(self, spark: SparkSession, path: str, *, key: str, time_col: str, sums: Mapping[str, Column]):
        self.table = ChangeTable(spark, path, key)
        self.key, self.time_col, self.sums = key, time_col, dict(sums)

    def last_end(self) -> dt.datetime | None:
        latest = self.table.latest()
        return None if latest is None else dt.datetime.fromisoformat(self.table.meta(latest)["end"])

    def refresh(self, rows: DataFrame, end: dt.datetime | None = None) -> int | None:
        """Add the rows after the last refresh up to ``end`` (all later ones without it); returns the current snapshot.

        The end is stored with the complete snapshot, so a refresh that fails is
        simply run again, and one that finds nothing new writes nothing.
        """
        last, time = self.last_end(), F.col(self.time_col)
        if last is not None:
            rows = rows.where(time > F.lit(last).cast("timestamp"))
        if end is None:
            newest = rows.agg(F.max(F.unix_micros(time))).first()[0]
            if newest is None:
                return self.table.latest()
            end = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=newest)
        if last is not None and end <= last:
            return self.table.latest()
        new = rows.where(time <= F.lit(end).cast("timestamp")).groupBy(self.key).agg(
            *[c.alias(n) for n, c in self.sums.items()])
        if last is not None:
            stored = self.table.read().select(F.col(self.key).alias("_key"), *[F.col(n).alias(f"_{n}") for n in self.sums])
            new = new.join(stored, F.col(self.key).eqNullSafe(F.col("_key")), "left").select(
                self.key, *[F.coalesce(F.col(n) + F.col(f"_{n}"), n, f"_{n}").alias(n) for n in self.sums])
        return self.table.upsert(new, meta={"end": end.isoformat()})

    def read(self) -> DataFrame:
        """Key, current sums, and whether the last refresh read rows of the key (``refreshed``)."""
        return self.table.read().select(
            self.key, *self.sums, (F.col(CHANGED_IN) == self.table.latest()).alias("refreshed"))
