"""Centroid clustering in exact integers, with most distances ruled out by Ptolemy's inequality.

For any four points, ``d(x,c) * d(p,q) >= |d(x,p) * d(c,q) - d(x,q) * d(c,p)|``.
With a fixed pair of pivots p, q, the distances of every vector to them are
computed once and stored; a round then needs only the centroids' distances to
the pivots for a lower bound on every ``d(x,c)``. Bounds are rounded down, and
whatever they leave is measured in 64-bit integers, so the clusters are those of
a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.storage import checkpointed

LARGEST = 1 << 27
"""Scaled components stay below this, so that a squared distance fits 64 bits at up to 128 components."""

_ROUNDING = 16 * np.finfo(np.float64).eps


def _squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return ((vectors - point) ** 2).sum(axis=1)


def _distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([_squared(vectors, p) for p in points], axis=1).astype(np.float64))


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Squared distances that no vector (row) undercuts for a centroid (column), by neighbouring pivots as pairs."""
    apart, near = _distances(pivots, pivots), _distances(centroids, pivots)
    bounds = np.zeros((len(to_pivots), len(centroids)))
    for p in range(len(pivots)):
        q = (p + 1) % len(pivots)
        if apart[p, q] > 0:
            one, two = np.outer(to_pivots[:, p], near[:, q]), np.outer(to_pivots[:, q], near[:, p])
            np.maximum(bounds, (np.abs(one - two) - _ROUNDING * (one + two)) / apart[p, q], out=bounds)
    return bounds**2 * (1 - _ROUNDING)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (ties: the smaller) and squared distance to it, per vector."""
    bounds = lower_bounds(to_pivots, centroids, pivots)
    best = bounds.argmin(axis=1)
    distance = ((vectors - centroids[best]) ** 2).sum(axis=1)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, number] <= distance) & (best != number))
        found = _squared(vectors[rows], centroid)
        closer = (found < distance[rows]) | ((found == distance[rows]) & (number < best[rows]))
        best[rows[closer]], distance[rows[closer]] = number, found[closer]
    return best, distance


def cluster_vectors(
    vectors: DataFrame, size: int, k: int = 8, rounds: int = 10, scale: int = 1024, seed: str = "3",
    vec_id: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid`` of every usable vector.

    Components x count as ``floor(scale * x)``. The first centroids are the k
    vectors whose ids have the smallest SHA-256 of ``seed:id``; each round assigns
    every vector to its nearest centroid (squared Euclidean distance, ties to the
    smaller number) and moves a centroid to the floor of its vectors' mean; a
    centroid without vectors stays. Distances are squared, an inertia is their sum
    over the cluster or over all.

    Left out: vectors that are null, of another size, or hold a component that is
    null, not finite or beyond ``LARGEST`` once scaled. Repeated rows count each
    time. Fewer than k vectors give as many centroids, an empty table gives no rows.

    Every task returns one sum per centroid, so the driver sees k rows a round.
    """
    scaled = F.transform(F.col(vector).cast("array<double>"), lambda x: x * scale)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), scaled.alias("v")).where(
        (F.size("v") == size) & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    ).select("vec_id", F.transform("v", lambda x: F.floor(x).cast("int")).alias("v"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "v").limit(k).collect()
    pivots = np.array([r["v"] for r in first], dtype=np.int64).reshape(-1, size)

    @F.pandas_udf("array<double>")
    def pivot_distances(column: pd.Series) -> pd.Series:
        return pd.Series(list(_distances(np.stack(column).astype(np.int64), pivots))) if len(column) else column

    rows = checkpointed(rows.withColumn("to_pivots", pivot_distances("v")))
    if not first:
        return rows.select("vec_id", F.lit(0).alias("cluster"), *[F.lit(0).cast("long").alias(c) for c in (
            "distance", "cluster_inertia", "inertia")], F.col("v").cast("array<long>").alias("centroid"))

    def assign(pdf: pd.DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        batch = np.stack(pdf["v"]).astype(np.int64)
        return batch, *nearest(batch, np.stack(pdf["to_pivots"]), centroids, pivots)

    names = ["vectors", "distance", *(f"c{i}" for i in range(size))]

    def totals(centroids: np.ndarray) -> dict[int, list[int]]:
        """Per centroid its vectors' number, distances and components, each summed exactly."""

        def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((len(centroids), len(names)), dtype=np.int64)
            for pdf in batches:
                if len(pdf):
                    batch, best, distance = assign(pdf, centroids)
                    np.add.at(total, best, np.column_stack([np.ones_like(distance), distance, batch]))
            yield pd.DataFrame(total, columns=names).rename_axis("cluster").reset_index()

        schema = ", ".join(f"{c} long" for c in ("cluster", *names))
        sums = rows.select("v", "to_pivots").mapInPandas(per_task, schema).groupBy("cluster").agg(
            *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in names])
        return {r["cluster"]: [int(r[c]) for c in names] for r in sums.collect()}

    def moved(centroids: np.ndarray) -> np.ndarray:
        new = centroids.copy()
        for number, (count, _, *components) in totals(centroids).items():
            if count:
                new[number] = [c // count for c in components]
        return new

    centroids = reduce(lambda c, _: moved(c), range(rounds), pivots)
    spread = {number: sums[1] for number, sums in totals(centroids).items()}

    @F.pandas_udf("cluster int, distance long")
    def assigned(v: pd.Series, to_pivots: pd.Series) -> pd.DataFrame:
        if not len(v):
            return pd.DataFrame({"cluster": [], "distance": []})
        _, best, distance = assign(pd.DataFrame({"v": v, "to_pivots": to_pivots}), centroids)
        return pd.DataFrame({"cluster": best, "distance": distance})

    clusters = rows.sparkSession.createDataFrame(
        [(n, spread[n], sum(spread.values()), c.tolist()) for n, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return rows.select("vec_id", assigned("v", "to_pivots").alias("a")).select("vec_id", "a.*").join(
        F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
