"""Links between rows that share a key: bounded blocks to compare, and connected components.

A key may hold any share of the rows. Its rows are hashed into blocks of bounded
size and every two blocks meet in one task, so no task holds more than two blocks
and no pair of rows is written out: tasks return at most one link per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import groups
from riskloom.sources.storage import checkpointed

Similar = Callable[[pd.DataFrame, pd.DataFrame], np.ndarray]


def shared_keys(rows: DataFrame, key: str = "key", node: str = "node") -> DataFrame:
    """The rows whose key occurs with at least two different nodes, each once."""
    ends = rows.groupBy(key).agg(F.min(node).alias("__low"), F.max(node).alias("__high")).where("__low < __high")
    return rows.join(ends.select(key), key, "left_semi").distinct()


def deal_in_blocks(rows: DataFrame, key: str, node: str, block_rows: int) -> DataFrame:
    """Add ``lo``, ``hi`` and ``block`` and bring the rows of each (key, lo, hi) together, sorted.

    Blocks ``lo`` and ``hi`` of a key meet in one group; a row's own block is
    ``block``. With one block, ``lo`` = ``hi``.
    """
    sizes = rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / block_rows).alias("__blocks"))
    dealt = rows.join(sizes, key).withColumn("block", F.pmod(F.xxhash64(node), F.col("__blocks")))
    dealt = dealt.withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1)))
    dealt = dealt.withColumns({"lo": F.least("block", "__other"), "hi": F.greatest("block", "__other")})
    return dealt.drop("__blocks", "__other").repartition(key, "lo", "hi").sortWithinPartitions(key, "lo", "hi", "block")


def smallest_linked(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each left and right node, the smallest node it reaches through the links of this matrix."""
    none = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(linked, right[None, :], none).min(axis=1, initial=none))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], none).min(axis=0, initial=none))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def _link_rows(linked: np.ndarray, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """One row per linked node: the smallest node it reaches here and the documents it is linked to."""
    a, b = left["node"].to_numpy(), right["node"].to_numpy()
    low_a, low_b = smallest_linked(linked, a, b)
    out = pd.DataFrame({"node": a, "root": low_a, "n_links": linked @ right["copies"].to_numpy()})
    if right is not left:
        out = pd.concat([out, pd.DataFrame(
            {"node": b, "root": low_b, "n_links": linked.T @ left["copies"].to_numpy()})])
    return out[out["n_links"] > 0]


def _compare(frames: Iterator[pd.DataFrame], similar: Similar) -> Iterator[pd.DataFrame]:
    """Apply ``similar(left, right)``, a matrix of links, to the two blocks of every group."""
    held: list[pd.DataFrame] = []
    for group in groups(frames, ["key", "lo", "hi"]):
        if len(group) < 2:
            continue
        lo, hi = group["lo"].iloc[0], group["hi"].iloc[0]
        left = group if lo == hi else group[group["block"] == lo]
        right = left if lo == hi else group[group["block"] == hi]
        if left.empty or right.empty:
            continue
        linked = similar(left, right)
        if lo == hi:
            np.fill_diagonal(linked, False)
        if linked.any():
            held.append(_link_rows(linked, left, right))
        if len(held) > 500:
            yield pd.concat(held)
            held = []
    if held:
        yield pd.concat(held)


def compare_in_blocks(rows: DataFrame, similar: Similar, block_rows: int) -> DataFrame:
    """Compare all rows that share ``key``: ``node``, ``root`` and ``n_links`` of every linked row.

    ``rows`` has ``key``, ``node``, ``copies`` (rows it stands for) and what
    ``similar(left, right)`` needs to return the matrix of links between two
    blocks. Sum ``n_links`` by node; node and root are links for components.
    """
    return deal_in_blocks(rows, "key", "node", block_rows).mapInPandas(
        lambda frames: _compare(frames, similar), "node long, root long, n_links long")


def connected_components(links: DataFrame, a: str = "node", b: str = "root") -> DataFrame:
    """(node, component) for every node with a link: the smallest node it is connected to.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are tied to its smallest neighbour. Minima are
    aggregated before they are shuffled, so a node with very many links is no
    hot spot. Each round is written to the checkpoint folder.
    """
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    pairs, before = checkpointed(pairs), None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("long"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        larger = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(low, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        pairs = checkpointed(smaller.where("u > v").distinct())
    roots = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return roots.union(pairs.select("v", "v")).distinct()
