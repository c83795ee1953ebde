"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

A projection of two unit vectors at distance d differs by about d, so close
vectors collide (lie within a window around each other) on most projections and
others on few. Vectors meet where a few projections, cut into cells, agree;
there, collisions are counted over all projections, and pairs that reach a count
a linked pair misses at most once in ``1 / (1 - recall)`` times are verified in
double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.graph import compare_in_blocks, connected_components, shared_keys
from riskloom.sources.storage import checkpointed

PROJECTIONS = 24
RECALL = 0.9999
BLOCK_ROWS = 512
_CELL = 8.0
"""Cell width in distances of a pair at the threshold."""


_CELL_WEIGHTS = np.random.default_rng(4).integers(1, 2**62, 64)


@lru_cache(maxsize=16)
def _axes(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((size, count))


def _unit(vector: np.ndarray) -> np.ndarray:
    scaled = vector / np.abs(vector).max()
    return scaled / np.linalg.norm(scaled)


def needed_collisions(p: float, recall: float) -> int:
    """The largest count that a pair colliding with chance ``p`` on each projection reaches with ``recall``."""
    tail, count = 0.0, PROJECTIONS + 1
    while tail < recall:
        count -= 1
        tail += math.comb(PROJECTIONS, count) * p**count * (1 - p) ** (PROJECTIONS - count)
    return count


def cell_plan(rows: int, distance: float, recall: float) -> tuple[int, int]:
    """Projections per cell, so that an unrelated vector rarely meets many others, and tables for ``recall``."""
    width = _CELL * distance
    apart = min(0.9, width / math.sqrt(4 * math.pi))  # chance that unrelated unit vectors share a cell
    close = 1 - math.sqrt(2 / math.pi) / _CELL
    depth = max(1, math.ceil(math.log(max(rows, 2)) / -math.log(apart)))
    return depth, math.ceil(math.log(1 - recall) / math.log(1 - close**depth))


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, recall: float = RECALL,
    vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    Vectors of equal, non-null label are linked when their cosine is at least
    ``threshold``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable, ``kept`` marks it. A vector
    that is null, zero, or holds a null or non-finite component links with
    nothing. Repeated rows are vectors like any other. Only vectors of
    equal length are compared. Other columns are ignored.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("v"),
                          F.col(label).alias("label"))
    usable = (F.col("label").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("v", lambda x: x != 0))
    classes = checkpointed(
        rows.where(usable).groupBy("label", "v").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id()))
    distance = math.sqrt(2 - 2 * threshold)
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    depth, tables = cell_plan(largest, distance, recall)
    window = 2 * distance
    enough = needed_collisions(2 * NormalDist().cdf(2) - 1, recall)

    @F.pandas_udf("array<long>")
    def cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """One number per table: the cells of ``depth`` shifted projections of the unit vector."""
        width = _CELL * distance
        for column in batches:
            numbers = []
            for unit in map(_unit, column):
                shift = np.random.default_rng(3).uniform(0, width, tables * depth)
                cut = np.floor((unit @ _axes(len(unit), tables * depth, 2) + shift) / width).astype(np.int64)
                numbers.append(cut.reshape(tables, depth) @ _CELL_WEIGHTS[:depth])
            yield pd.Series(numbers)

    placed = classes.select("node", "label", F.size("v").alias("size"), F.posexplode(cells("v")).alias("table", "cell"))
    met = shared_keys(placed.select("node", F.xxhash64("label", "size", "table", "cell").alias("key")))
    members = classes.select("node", "copies", "v")

    def cosines(left: pd.DataFrame, right: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return np.stack([_unit(v) for v in left["v"]]), np.stack([_unit(v) for v in right["v"]])

    def colliding(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
        a, b = cosines(left, right)
        axes = _axes(a.shape[1], PROJECTIONS, 1)
        on_a, on_b = (a @ axes).astype(np.float32), (b @ axes).astype(np.float32)
        count = np.zeros((len(a), len(b)), dtype=np.int8)
        for i in range(PROJECTIONS):
            count += np.abs(on_a[:, i, None] - on_b[None, :, i]) <= window
        linked = count >= enough
        i, j = np.nonzero(linked)
        linked[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
        return linked

    def close(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
        a, b = cosines(left, right)
        return a @ b.T >= threshold

    components = checkpointed(
        connected_components(compare_in_blocks(met.join(members, "node"), colliding, BLOCK_ROWS)))
    together = components.withColumnRenamed("component", "key").join(members, "node")
    n_links = compare_in_blocks(together, close, BLOCK_ROWS).groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = classes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(first, "component").join(n_links, "node", "left").select(
        "label", "v", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    found = rows.where(usable).join(linked, ["label", "v"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
