"""Table writes: full replacement, numbered snapshots and schema-checked writes.

A plain Parquet overwrite is not atomic and must never target its own input, so
versioned tables are written as numbered snapshot folders. A snapshot counts only
once its commit marker exists; the marker is written after Spark's job commit,
so readers never see a half-written snapshot and earlier snapshots stay readable.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskloom.sources import storage

COMMIT_MARKER = "_COMMITTED"


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace a table in full (``'delta'`` passes through where its jar is present)."""
    df.write.format(fmt).mode("overwrite").save(path)


def replace_versioned(df: DataFrame, path: str, meta: dict | None = None) -> DataFrame:
    """Replace a table by committing a new snapshot, and return that snapshot as read back.

    The new snapshot becomes current only once complete; readers of an earlier
    build keep reading it, so a rebuild never pulls files from under a running job.
    Ids follow build time, so the newest build is current.
    """
    spark = df.sparkSession
    taken = committed_snapshots(spark, path)
    sid = max(time.time_ns() // 1_000, (taken[-1] + 1) if taken else 0)
    write_snapshot(df, path, snapshot_id=sid, meta=meta)
    return read_snapshot(spark, path, sid)


def _snapshot_dir(path: str, snapshot_id: int) -> str:
    return f"{path}/snapshot_id={int(snapshot_id)}"


def committed_snapshots(spark: SparkSession, path: str) -> list[int]:
    """Ids of the complete snapshots of a table, ascending."""
    ids = []
    for name in storage.list_children(spark, path):
        if name.startswith("snapshot_id="):
            sid = int(name.split("=", 1)[1])
            if storage.exists(spark, f"{_snapshot_dir(path, sid)}/{COMMIT_MARKER}"):
                ids.append(sid)
    return sorted(ids)


def write_snapshot(df: DataFrame, path: str, snapshot_id: int | None = None, meta: dict | None = None) -> int:
    """Write ``df`` as a new complete snapshot and return its id.

    Without an id the next free one is used. ``meta`` (for example the end time of
    an incremental load) is stored in the commit marker, so it advances only with
    a complete write.
    """
    spark = df.sparkSession
    if snapshot_id is None:
        taken = [int(n.split("=", 1)[1]) for n in storage.list_children(spark, path) if n.startswith("snapshot_id=")]
        snapshot_id = max(taken, default=0) + 1
    target = _snapshot_dir(path, snapshot_id)
    df.write.mode("overwrite").parquet(f"{target}/data")
    storage.write_text(spark, f"{target}/{COMMIT_MARKER}", json.dumps(meta or {}, default=str))
    return int(snapshot_id)


def snapshot_meta(spark: SparkSession, path: str, snapshot_id: int) -> dict:
    return json.loads(storage.read_text(spark, f"{_snapshot_dir(path, snapshot_id)}/{COMMIT_MARKER}") or "{}")


def read_snapshot(spark: SparkSession, path: str, snapshot_id: int, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{_snapshot_dir(path, snapshot_id)}/data")


def latest_snapshot_id(spark: SparkSession, path: str, as_of: int | None = None) -> int | None:
    """Greatest complete snapshot id not above ``as_of`` (any, when ``as_of`` is None)."""
    ids = [i for i in committed_snapshots(spark, path) if as_of is None or i <= as_of]
    return ids[-1] if ids else None


def read_as_of(spark: SparkSession, path: str, as_of: int | None = None) -> tuple[int, DataFrame]:
    """Time travel: the complete snapshot with the greatest id not above ``as_of``."""
    sid = latest_snapshot_id(spark, path, as_of)
    if sid is None:
        raise FileNotFoundError(f"no complete snapshot at or below {as_of} under {path}")
    return sid, read_snapshot(spark, path, sid)


# --- schema-checked writes -----------------------------------------------------

@dataclass(frozen=True)
class SchemaCheck:
    accepted: bool
    problems: tuple[str, ...]


def check_schema(actual: T.StructType, declared: T.StructType) -> SchemaCheck:
    """Compare names and types exactly (case-sensitive, order ignored).

    Problems are sorted texts ``missing:NAME``, ``extra:NAME`` and ``type:NAME``.
    """
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    problems = [f"missing:{n}" for n in want if n not in have]
    problems += [f"extra:{n}" for n in have if n not in want]
    problems += [f"type:{n}" for n in want if n in have and have[n] != want[n]]
    return SchemaCheck(not problems, tuple(sorted(problems)))


class SchemaMismatch(ValueError):
    def __init__(self, problems: tuple[str, ...]):
        super().__init__("schema mismatch: " + ", ".join(problems))
        self.problems = problems


def schema_checked_replace(df: DataFrame, path: str, declared: T.StructType) -> SchemaCheck:
    """Replace the table only when ``df`` matches the declared schema; otherwise raise.

    A refused write leaves the table unchanged.
    """
    check = check_schema(df.schema, declared)
    if not check.accepted:
        raise SchemaMismatch(check.problems)
    replace_versioned(df.select(*[f.name for f in declared.fields]), path)
    return check
