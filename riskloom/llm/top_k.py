"""Exact top-k search by inner product, with whole blocks of vectors pruned by their bounds.

Each task holds a bounded shard of the vectors, cut into blocks of neighbours.
A block's forward index is its dense matrix, with every term's largest and
smallest value. The sum of a query's best possible terms bounds what a block can
score, so each query visits its blocks from the highest bound down and stops
when the next bound is below its k-th score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_ROWS = 4096
BLOCK_ROWS = 64
_EXACT = 2.0**53


def block_max_search(vectors: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and scores of each query's ``k`` best vectors; of equal scores the smaller row number wins.

    Missing results have row number -1. Scores are exact: values that doubles
    can't hold are computed as Python integers.
    """
    n, terms = vectors.shape
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * terms * (n + 1)
    kind = np.float64 if largest < _EXACT else object
    order = np.lexsort((vectors.argmin(axis=1), vectors.argmax(axis=1)))
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    nothing = -(abs(int(largest)) + 1) * 2 * (n + 1)
    blocks = [order[i : i + BLOCK_ROWS] for i in range(0, n, BLOCK_ROWS)]
    high = np.stack([vectors[b].max(axis=0) for b in blocks])
    low = np.stack([vectors[b].min(axis=0) for b in blocks])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), nothing, dtype=kind)  # score * n + (n - 1 - row), so ties sort by row
    active = np.arange(len(queries))
    for step in range(len(blocks)):
        block_of = visits[active, step]
        possible = bounds[active, block_of] * n + (n - 1) >= best[active, -1]
        active, block_of = active[possible], block_of[possible]
        if not len(active):
            break
        by_block = np.argsort(block_of, kind="stable")
        for members in np.split(by_block, np.flatnonzero(np.diff(block_of[by_block])) + 1):
            rows, at = blocks[block_of[members[0]]], active[members]
            scores = queries[at] @ vectors[rows].T * n + (n - 1 - rows)
            best[at] = -np.sort(-np.concatenate([best[at], scores], axis=1), axis=1)[:, :k]
    score = best // n
    row = np.where(best > nothing, n - 1 - (best - score * n), -1)
    return row.astype(np.int64), score


def search_top_k(
    vectors: DataFrame, queries: DataFrame, k: int, vec_id: str = "vec_id", vector: str = "vector"
) -> DataFrame:
    """Each query's ``k`` vectors of highest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both sides have a ``vec_id`` and an array of long without nulls; only arrays
    of equal length are compared, null and empty ones with nothing. Queries are rows of ``vectors`` too: a query's
    own row is left out, once, but other rows with its id are not. Ties go to the
    smaller id, null last. A query row that occurs twice gives its results twice.
    With fewer than ``k`` other vectors, all are returned.

    Queries and vectors meet shard by shard, so a task holds at most
    ``QUERY_ROWS`` queries and ``SHARD_ROWS`` vectors, on average.
    """
    vectors, queries = (side.where(F.size(vector) > 0) for side in (vectors, queries))
    docs = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), F.size(vector).alias("terms"))
    asked = queries.select(F.col(vec_id).alias("query_id"), F.col(vector).alias("vector"))
    asked = asked.groupBy("query_id", "vector").agg(F.count(F.lit(1)).alias("times"), F.size("vector").alias("terms"))
    shards = 1 + docs.count() // SHARD_ROWS
    query_shards = 1 + asked.count() // QUERY_ROWS
    docs = docs.withColumn("shard", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards))).withColumn(
        "query_shard", F.explode(F.sequence(F.lit(0), F.lit(query_shards - 1))))
    asked = asked.withColumn("query_shard", F.pmod(F.xxhash64("query_id", "vector"), F.lit(query_shards)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def search(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        names = ["query", "query_id", "times", "own", "vec_id", "score"]
        if found.empty or wanted.empty:
            return pd.DataFrame(columns=names)
        found = found.sort_values("vec_id", na_position="last", ignore_index=True)
        q = np.stack(wanted["vector"])
        rows, scores = block_max_search(np.stack(found["vector"]), q, k + 1)
        i, j = np.nonzero(rows >= 0)
        return pd.DataFrame({
            "query": wanted["query"].to_numpy()[i], "query_id": wanted["query_id"].astype("Int64").array[i],
            "times": wanted["times"].to_numpy()[i], "own": [int(x) for x in (q.astype(object) ** 2).sum(axis=1)[i]],
            "vec_id": found["vec_id"].astype("Int64").array[rows[i, j]], "score": [int(x) for x in scores[i, j]],
        })

    asked = asked.withColumn("query", F.xxhash64("query_id", "vector"))
    hits = asked.groupBy("shard", "query_shard", "terms")
    hits = docs.groupBy("shard", "query_shard", "terms").cogroup(hits).applyInPandas(
        search, "query long, query_id long, times long, own long, vec_id long, score long")
    by_rank = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    is_self = F.col("vec_id").eqNullSafe(F.col("query_id")) & (F.col("score") == F.col("own"))
    ranked = hits.withColumn("place", F.row_number().over(by_rank)).where(F.col("place") <= k + 1)
    ranked = ranked.withColumn("selves", F.sum(is_self.cast("int")).over(by_rank.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = ranked.where(~(is_self & (F.col("selves") == 1)))
    ranked = ranked.withColumn("rank", F.col("place") - F.least("selves", F.lit(1))).where(F.col("rank") <= k)
    return ranked.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
