"""Model versions and aliases as plain tables.

A registry table holds one row per (model_name, version) with the scaler and the
flat weights; an alias table holds assignments ``(model_name, alias, version,
assigned_at)`` of which the latest per alias holds (equal times: the greater
version). Our own registry is an append-only pair of Parquet folders.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.model.network import Network
from riskloom.sources import storage
from riskloom.sources.tables import MODEL_ALIASES, MODEL_REGISTRY


def distinct_versions(registry: DataFrame) -> DataFrame:
    """One row per (model_name, version); repeated rows of a version are copies."""
    return registry.dropDuplicates(["model_name", "version"])


def latest_assignments(aliases: DataFrame) -> DataFrame:
    """The holding assignment per (model_name, alias): greatest assigned_at, then version."""
    newest = F.max(F.struct("assigned_at", "version"))
    return aliases.groupBy("model_name", "alias").agg(newest.alias("__a")).select(
        "model_name", "alias", F.col("__a.version").alias("version"), F.col("__a.assigned_at").alias("assigned_at")
    )


def resolve_aliases(aliases: DataFrame, registry: DataFrame) -> DataFrame:
    """Each alias with its version and the registry entry it points to (NULL when unregistered)."""
    entries = distinct_versions(registry).select(
        "model_name", "version", "created_at", "run_id", F.lit(True).alias("__registered")
    )
    return latest_assignments(aliases).join(entries, ["model_name", "version"], "left").select(
        "model_name", "alias", "version", "assigned_at", "created_at", "run_id",
        F.coalesce("__registered", F.lit(False)).alias("registered"),
    )


def resolve_version(aliases: DataFrame, model_name: str, alias: str) -> int:
    """The version an alias names now (one row reaches the driver)."""
    row = latest_assignments(aliases.where((F.col("model_name") == model_name) & (F.col("alias") == alias))).first()
    if row is None:
        raise LookupError(f"alias {alias!r} of {model_name!r} is not assigned")
    return int(row["version"])


def load_network(registry: DataFrame, model_name: str, version: int) -> Network:
    """Fetch one version's parameters (bounded by the network size) to build the scoring UDF."""
    row = (
        distinct_versions(registry)
        .where((F.col("model_name") == model_name) & (F.col("version") == version))
        .first()
    )
    if row is None:
        raise LookupError(f"{model_name!r} version {version} is not registered")
    return Network.from_row(row.asDict())


def versions(registry: DataFrame, model_name: str) -> list[int]:
    """Registered version numbers of a model (a handful of rows)."""
    rows = distinct_versions(registry).where(F.col("model_name") == model_name).select("version").collect()
    return sorted(int(r["version"]) for r in rows)


class ModelRegistry:
    """An append-only registry and alias table under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.versions_path, self.aliases_path = f"{path}/versions", f"{path}/aliases"

    def registry(self) -> DataFrame:
        if not storage.exists(self.spark, self.versions_path):
            return self.spark.createDataFrame([], MODEL_REGISTRY)
        return self.spark.read.schema(MODEL_REGISTRY).parquet(self.versions_path)

    def aliases(self) -> DataFrame:
        if not storage.exists(self.spark, self.aliases_path):
            return self.spark.createDataFrame([], MODEL_ALIASES)
        return self.spark.read.schema(MODEL_ALIASES).parquet(self.aliases_path)

    def copy_from(self, registry: DataFrame, aliases: DataFrame) -> None:
        """Start with the versions and alias assignments of other tables."""
        registry.write.mode("append").parquet(self.versions_path)
        aliases.write.mode("append").parquet(self.aliases_path)

    def register(self, model_name: str, net: Network, run_id: str | None = None) -> int:
        """Add the network as the model's next version and return that version."""
        taken = versions(self.registry(), model_name)
        version = (taken[-1] if taken else 0) + 1
        record = {
            "model_name": model_name, "version": version,
            "created_at": _dt.datetime.now(_dt.timezone.utc), "run_id": run_id or uuid.uuid4().hex,
            **net.to_record(),
        }
        self.spark.createDataFrame([record], MODEL_REGISTRY).write.mode("append").parquet(self.versions_path)
        return version

    def set_alias(self, model_name: str, alias: str, version: int) -> None:
        row = {"model_name": model_name, "alias": alias, "version": int(version),
               "assigned_at": _dt.datetime.now(_dt.timezone.utc)}
        self.spark.createDataFrame([row], MODEL_ALIASES).write.mode("append").parquet(self.aliases_path)
