"""Near-duplicate documents: an n-gram Jaccard join through a MinHash LSH forest.

1. Every text gets a MinHash signature of its word n-grams. Texts equal but for
   case and white space form one class and are compared once.
2. The signature is cut into trees. In each, classes that share a prefix meet,
   as below one node of a sorted trie. Prefixes start at full depth and are
   shortened until pairs at the threshold meet in some tree with the target
   recall. Signatures then drop pairs that are clearly too different.
3. What is left falls into small candidate clusters. Inside them all pairs are
   verified exactly on their n-gram sets, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import RollingHash, mix, word_bounds
from riskloom.llm.graph import compare_in_blocks, connected_components, shared_keys
from riskloom.sources.storage import checkpointed

TREES, DEPTH = 16, 8
RECALL = 0.999
BLOCK_ROWS = 512
_NO_ID = -(1 << 63)
_MARGIN = 0.15
"""A signature of 128 hashes puts a pair this far below its similarity about once in 100,000 times."""

_SEEDS = np.random.default_rng(20).integers(1, 2**32, size=(2, TREES * DEPTH), dtype=np.uint32) | np.uint32(1)


def prefix_length(threshold: float, recall: float) -> int:
    """The longest prefix at which a pair of similarity ``threshold`` shares one in some tree with ``recall``."""
    length = DEPTH
    while length > 1 and 1 - (1 - threshold**length) ** TREES < recall:
        length -= 1
    return length


def normalized(text: str | None) -> str:
    """Lower-case words joined by single spaces."""
    return " ".join((text or "").lower().split())


def ngram_hashes(text: str, n: int) -> np.ndarray:
    """Distinct hashes of the runs of ``n`` words in a normalized text; of all words, if it has fewer."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    hashes = RollingHash(text)
    starts, ends = word_bounds(hashes.codes, hashes.codes != ord(" "))
    n = min(n, len(starts))
    return np.unique(hashes.of(starts[: len(starts) - n + 1], ends[n - 1 :]))


def minhash(hashes: np.ndarray) -> bytes:
    """One byte per hash function: the low end of the smallest value."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(TREES * DEPTH, np.iinfo(np.uint32).max, dtype=np.uint32)
    for i in range(0, len(low), 2048):
        smallest = np.minimum(smallest, ((low[i : i + 2048, None] ^ _SEEDS[0]) * _SEEDS[1]).min(axis=0))
    return (mix(smallest.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8).tobytes()


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left with every right set."""
    values = np.concatenate([*left, *right])
    rows = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times[column] > 1  # others are in no intersection
    rows, column = rows[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    total = np.zeros((len(left), len(right)), dtype=np.float32)
    width = 4096
    for at in range(0, column[-1] + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [at, at + width])
        has = np.zeros((len(left) + len(right), width), dtype=np.float32)
        has[rows[a:b], column[a:b] - at] = 1
        total += has[: len(left)] @ has[len(left) :].T
    return total


def near_duplicate_documents(
    documents: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = RECALL,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links``, ``kept`` and ``text_hash`` of every document.

    Documents are linked when the Jaccard similarity of their sets of ``n``-word
    runs is at least ``threshold``; ``n_links`` counts the other documents linked
    directly, copies included, and ``class_id`` is the smallest id reachable by
    links, and ``kept`` marks that document. A text with fewer than ``n`` words is one run. A null text, or one
    without words, links with nothing.

    Every input row gives one row; repeated rows are copies of each other. Null
    ids are allowed, count as documents and are never a class id unless a whole
    class lacks ids. Other columns are ignored.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    length = prefix_length(threshold, recall)

    @F.pandas_udf("key binary, signature binary")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            keys, signatures = [], []
            for t in texts:
                t = normalized(t)
                keys.append(blake2b(t.encode("utf-8", "replace"), digest_size=16).digest() if t else None)
                signatures.append(minhash(ngram_hashes(t, n)) if t else None)
            yield pd.DataFrame({"key": keys, "signature": signatures})

    described = checkpointed(rows.select("doc_id", "text_hash", describe("text").alias("d"))
                             .select("doc_id", "text_hash", "d.*"))
    classes = checkpointed(
        described.where("key IS NOT NULL").groupBy("key")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("r"),
             F.first("signature").alias("signature"))
        .select(F.monotonically_increasing_id().alias("node"), F.col("key").alias("class_key"), "copies", "signature", "r")
    )

    def prefixes(tree: int):
        return F.xxhash64(F.lit(tree), F.substring("signature", tree * DEPTH + 1, length))

    cells = classes.select("node", F.explode(F.array(*map(prefixes, range(TREES)))).alias("key"))
    met = shared_keys(cells).join(classes.select("node", "copies", "signature"), "node")

    def similar_signatures(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
        a, b = (np.frombuffer(b"".join(x["signature"]), dtype=np.uint8).reshape(len(x), -1) for x in (left, right))
        equal = np.zeros((len(a), len(b)), dtype=np.int16)
        for i in range(a.shape[1]):
            equal += a[:, i, None] == b[None, :, i]
        return equal >= (threshold - _MARGIN) * a.shape[1]

    clusters = connected_components(compare_in_blocks(met, similar_signatures, BLOCK_ROWS))

    @F.pandas_udf("key binary, ngrams binary")
    def ngrams(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts = texts.map(normalized)
            yield pd.DataFrame({
                "key": [blake2b(t.encode("utf-8", "replace"), digest_size=16).digest() for t in texts],
                "ngrams": [ngram_hashes(t, n).tobytes() for t in texts],
            })

    members = clusters.join(classes.select("node", "copies", "class_key", F.col("r.doc_id").alias("id"),
                                           F.col("r.text_hash").alias("hash")), "node")
    found = rows.join(members, (F.col("text_hash") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("id")))
    found = (found.select("node", F.col("component").alias("cluster"), "copies", "class_key", ngrams("text").alias("g"))
             .where("g.key = class_key").dropDuplicates(["node"])
             .select("node", F.col("cluster").alias("key"), "copies", "g.ngrams"))

    def similar_sets(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
        a, b = ([np.frombuffer(s, dtype=np.uint64) for s in x["ngrams"]] for x in (left, right))
        common = _common(a, b).astype(np.float64)
        sizes = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in b])[None, :]
        return common / (sizes - common) >= threshold

    links = checkpointed(compare_in_blocks(found, similar_sets, BLOCK_ROWS))
    components = connected_components(links)
    linked = (classes.join(components, "node", "left").join(
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left")
        .select("class_key", "copies", "r", F.coalesce("component", "node").alias("component"),
                F.coalesce("n_links", F.lit(0)).alias("n_links")))
    result = linked.join(linked.groupBy("component").agg(F.min("r").alias("first")), "component").select(
        "class_key", "first", (F.col("n_links") + F.col("copies") - 1).alias("n_links"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    return described.join(result, F.col("key") == F.col("class_key"), "left").select(
        "doc_id", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), (F.col("key").isNull() | is_first).alias("kept"), "text_hash")


def drop_near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id; all columns stay.

    Rows alike in id and text become one row.
    """
    kept = near_duplicate_documents(documents, doc_id=doc_id, text=text, **options).where("kept").select(
        F.coalesce("doc_id", F.lit(_NO_ID)).alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    keyed = documents.withColumns({"__id": F.coalesce(doc_id, F.lit(_NO_ID)), "__hash": F.xxhash64(text)})
    return keyed.join(kept, ["__id", "__hash"]).dropDuplicates(["__id", "__hash"]).select(*documents.columns)
