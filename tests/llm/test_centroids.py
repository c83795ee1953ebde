"""Centroid clustering against a full comparison in Python integers."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from riskloom.llm import centroids


def full_comparison(rows, k: int, rounds: int):
    """Clusters and squared distances by comparing every vector with every centroid."""
    vectors = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    order = sorted(vectors, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    means = [v for _, v in order[:k]]
    for last in range(rounds + 1):
        best = [min((sum((a - b) ** 2 for a, b in zip(v, m)), n) for n, m in enumerate(means)) for _, v in vectors]
        if last == rounds:
            return sorted((i, n, d) for (i, _), (d, n) in zip(vectors, best)), means
        for n in range(len(means)):
            own = [v for (_, v), (_, b) in zip(vectors, best) if b == n]
            means[n] = [sum(c) // len(own) for c in zip(*own)] if own else means[n]


@pytest.mark.parametrize("n", [3, 200])
def test_clusters_equal_full_comparison(spark, n):
    rng = np.random.default_rng(n)
    rows = [(i, (rng.standard_normal(6) + 3 * (i % 5)).astype("float32").tolist()) for i in range(n)]
    rows += [(n, rows[0][1]), (n, rows[0][1]), (n + 1, [0.5] * 6)]
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [None] + [1.0] * 5), (904, [float("nan")] * 6),
           (905, [float("inf")] * 6), (906, [1e30] * 6)]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, cluster int")
    got = centroids.cluster_vectors(df, 6, k=8, rounds=4).collect()
    want, means = full_comparison(rows, 8, 4)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    assert all(r.centroid == means[r.cluster] for r in got)
    assert {r.inertia for r in got} == {sum(d for _, _, d in want)}
    assert all(r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster) for r in got)


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(2)
    vectors, points = rng.integers(-5000, 5000, (500, 4)), rng.integers(-5000, 5000, (6, 4))
    points[1], vectors[:6] = points[0], points
    bounds = centroids.lower_bounds(centroids._distances(vectors, points), points, points)
    exact = np.stack([((vectors - p) ** 2).sum(axis=1) for p in points], axis=1)
    assert (bounds <= exact).all() and (bounds > 0.5 * exact).mean() > 0.1


def test_no_usable_vectors(spark):
    df = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert centroids.cluster_vectors(df, 64).collect() == []
