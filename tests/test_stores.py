"""Stored tables that are refreshed and compared: change-only snapshots and mergeable rollups."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from riskloom.sources import snapshots
from riskloom.sources.change_table import CHANGED_IN, ChangeTable
from riskloom.sources.rollup_store import RollupStore

UTC = dt.timezone.utc


def _values(df):
    return {r["k"]: (r["a"], r["b"]) for r in df.collect()}


def test_snapshots_of_changes_read_back_exactly(spark, tmp_path):
    builds = [
        {1: (1.0, None), 2: (0.1, 5), None: (7.0, 7)},
        {1: (1.0, None), 2: (0.1, 5), None: (7.0, 7)},
        {1: (None, None), 3: (3.0, 3), None: (7.0, 8)},
        {1: (None, None), 2: (0.2, 5), 3: (3.0, 3), None: (7.0, 8)},
        {1: (4.0, 4), 2: (0.2 + 1e-12, 5), 3: (3.0, 3)},
        {1: (4.0, 4)},
    ]
    table = ChangeTable(spark, str(tmp_path / "t"), "k")
    stored = []
    for build in builds:
        df = spark.createDataFrame([(k, *v) for k, v in build.items()], "k long, a double, b long")
        sid = table.write(df)
        stored.append(snapshots.read_snapshot(spark, table.path, sid).count())
    assert stored[0] == 3 and stored[1] == 0  # a build without changes stores no rows
    assert [_values(table.read(i + 1)) for i in range(len(builds))] == builds
    for old in range(len(builds)):
        for new in range(old, len(builds)):
            got = {(r["k"], r["feature"]): (r["old_value"], r["new_value"], r["added"])
                   for r in table.changes(old + 1, new + 1).collect()}
            want = {}
            for k in {*builds[old], *builds[new]}:
                before, after = builds[old].get(k, (None, None)), builds[new].get(k, (None, None))
                for name, x, y in zip("ab", before, after):
                    if x != y and (None in (x, y) or abs(x - y) > 1e-9):
                        want[k, name] = (x, y, k not in builds[old])
            assert got == want, (old, new)
    with pytest.raises(ValueError):
        table.write(df, snapshot_id=2)


def test_refreshes_equal_one_rollup(spark, tmp_path):
    start = dt.datetime(2020, 1, 1, tzinfo=UTC)
    rows = [(k, v, start + dt.timedelta(hours=h)) for k, v, h in [
        (1, 1.5, 0), (1, None, 1), (2, None, 1), (None, 2.0, 2), (1, 4.0, 5), (2, None, 5), (3, 1.0, 6), (None, 1.0, 9)]]
    df = spark.createDataFrame([*rows, (4, 1.0, None)], "k long, v double, t timestamp")
    store = RollupStore(spark, str(tmp_path / "r"), key="k", time_col="t", sums={"total": F.sum("v"), "n": F.count("*")})
    store.refresh(df, start + dt.timedelta(hours=2))
    store.refresh(df, start + dt.timedelta(hours=5))
    assert {r["k"] for r in store.read().where("refreshed").collect()} == {1, 2}
    last = store.refresh(df)
    assert store.refresh(df) == last and store.refresh(df, start) == last  # nothing new: no snapshot
    got = {r["k"]: (r["total"], r["n"], r["refreshed"]) for r in store.read().collect()}
    assert got == {1: (5.5, 3, False), 2: (None, 2, False), 3: (1.0, 1, True), None: (3.0, 2, True)}
    assert snapshots.read_snapshot(spark, store.table.path, last).where(F.col(CHANGED_IN) < last).isEmpty()
