"""Scoring texts with a bigram model smoothed by deleted interpolation.

The probability of a token mixes its share after the previous token, its share
in the corpus and an even share of the vocabulary. How much each counts depends
on how often the previous token was seen. The weights are learned by expectation
maximisation on held-out counts: each training document is scored with its own
tokens taken out of the counts.

Counting and looking up go over the same path. Documents are dealt into chunks of
bounded size, each chunk lists its distinct tokens and pairs as 64-bit hashes,
every hash of the corpus is summed once, and the sums return to the chunks that
asked for them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from riskloom.llm.batches import RollingHash, mix, word_bounds
from riskloom.sources.storage import checkpointed

CHUNK_BYTES = 8 << 20
MIN_PARTS = 16
ADDED = 0.1
"""Count added to every token by the unigram baseline."""

STEPS = 100
_PAIR = np.uint64(1)
"""Lowest bit of a hash: set for pairs, clear for single tokens."""

_RUN_BYTES = 1 << 20
_WHITE = re.compile(rb"[\x20\x09-\x0D]")
_HUGE_WORD = re.compile(rb"[^\x20\x09-\x0D]{%d,}" % (2 * _RUN_BYTES))
_END = b"\xff"
"""Stands for the end of a text; no UTF-8 text holds this byte."""


def _word_hashes(raw: bytes) -> np.ndarray:
    """Hashes of all words, found in runs of bounded size; a word too long for one counts by its digest."""
    found, start = [], 0
    while start < len(raw):
        space = _WHITE.search(raw, start + _RUN_BYTES)
        end = space.start() if space else len(raw)
        run = raw[start:end]
        if len(run) >= 2 * _RUN_BYTES:
            run = _HUGE_WORD.sub(lambda m: b"\xfe" + xxh3_64_hexdigest(m[0]).encode(), run)
        hashes = RollingHash(run.decode("latin-1"))
        white = (hashes.codes == 0x20) | ((hashes.codes >= 0x09) & (hashes.codes <= 0x0D))
        found.append(hashes.of(*word_bounds(hashes.codes, ~white)) & ~_PAIR)
        start = end
    return np.concatenate(found)


_END_HASH = _word_hashes(_END)


def _hashed(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens (A to Z in lower case), each text closed by an end token, and the tokens of each text."""
    tokens = _word_hashes(b"".join(part for t in texts for part in ((t or "").encode().lower(), b" ", _END, b" ")))
    return tokens, np.diff(np.flatnonzero(tokens == _END_HASH), prepend=-1)


def _distinct(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of the tokens and their pairs in ascending order, and the place of each token, then pair, there."""
    codes, hashes = pd.factorize(np.concatenate([tokens, _pairs(tokens)]))
    order = np.argsort(hashes)
    places = np.empty(len(order), dtype=np.int64)
    places[order] = np.arange(len(order))
    return hashes[order], places[codes]


def _pairs(tokens: np.ndarray) -> np.ndarray:
    """Hashes of every token with the one before it; a text's first follows an end token."""
    before = np.concatenate([_END_HASH, tokens[:-1]])
    return mix(mix(before + _PAIR) + tokens) | _PAIR


def _pack(values: np.ndarray) -> bytes:
    """Integers as compressed bytes, those of equal rank together: mostly zeros."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _chunk_rows(chunk: int, texts: list[str | None], training: list[bool], n_parts: int) -> pa.RecordBatch:
    """A chunk's distinct hashes in ascending order with their training counts, in parts by range of hashes."""
    tokens, sizes = _hashed(texts)
    used = np.repeat(np.array(training, dtype=bool), sizes)
    hashes, inverse = _distinct(tokens)
    counts = np.bincount(inverse, weights=np.tile(used, 2), minlength=len(hashes)).astype(np.uint64)
    part = ((hashes >> np.uint64(32)) * np.uint64(n_parts)) >> np.uint64(32)
    numbers, starts = np.unique(part, return_index=True)
    split = [np.split(a, starts[1:]) for a in (hashes, counts)]
    return pa.RecordBatch.from_pydict({
        "chunk": pa.array([chunk] * len(numbers), pa.int64()), "part": pa.array(numbers.astype(np.int64)),
        "hashes": [_pack(np.diff(h, prepend=np.uint64(0))) for h in split[0]], "counts": [_pack(c) for c in split[1]]})


def _sum_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Corpus counts for each chunk's hashes, from a partition sorted by part and chunk."""

    def summed(rows: list) -> pd.DataFrame:
        hashes = [np.cumsum(_unpack(r.hashes), dtype=np.uint64) for r in rows]
        ends = np.cumsum([len(h) for h in hashes])[:-1]
        distinct, first, inverse = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        counts = np.concatenate([_unpack(r.counts) for r in rows]).astype(np.int64)
        totals = np.zeros(len(distinct), dtype=np.int64)
        np.add.at(totals, inverse, counts)
        new = first[(totals > 0) & (distinct & _PAIR == 0)]
        return pd.DataFrame({
            "chunk": [r.chunk for r in rows], "part": rows[0].part, "totals": [_pack(t) for t in np.split(totals[inverse], ends)],
            "new_words": np.bincount(np.searchsorted(ends, new, side="right"), minlength=len(rows))})

    held: list = []
    for pdf in batches:
        for row in pdf.itertuples():
            if held and row.part != held[0].part:
                yield summed(held)
                held = []
            held.append(row)
    if held:
        yield summed(held)


def _octave_steps(values: np.ndarray) -> np.ndarray:
    """Half octaves above 2**-64, 0 for 0."""
    return np.where(values > 0, np.rint(2 * np.log2(np.maximum(values, 2.0**-63))) + 128, 0).astype(np.int64)


def context_bucket(counts: np.ndarray) -> np.ndarray:
    """Contexts by how often they were seen: never, once, 2 to 3 times, 4 to 7 times, and so on."""
    return np.where(counts > 0, np.floor(np.log2(np.maximum(counts, 1))) + 1, 0).astype(np.int64)


def _contexts(totals: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count of the token before each one; the end token's for the first of a text."""
    ends = np.cumsum(sizes)
    before = np.concatenate([[0], totals[:-1]])
    before[ends - sizes] = totals[ends - 1]
    return before


def _held_out_cells(inverse: np.ndarray, totals: np.ndarray, sizes: np.ndarray, training: np.ndarray) -> dict[str, np.ndarray]:
    """Training tokens by context bucket, share after the context and count, their own document left out of each."""
    n = len(inverse) // 2
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, same, own = np.unique(np.tile(owner, 2) * len(totals) + inverse, return_inverse=True, return_counts=True)
    left = totals[inverse] - own[same]
    context = _contexts(totals[inverse[:n]], sizes) - _contexts(own[same[:n]], sizes)
    used = training[owner]
    share = np.divide(left[n:], context, out=np.zeros(n), where=context > 0)
    key = ((context_bucket(context) << 20) + (_octave_steps(share) << 10) + _octave_steps(left[:n]))[used]
    cells, tokens = np.unique(key, return_counts=True)
    return {"bucket": cells >> 20, "pair": cells >> 10 & 1023, "single": cells & 1023, "tokens": tokens}


_CELLS = "array<struct<bucket:long, pair:long, single:long, tokens:long>>"


def learn_weights(cells: pd.DataFrame, n_tokens: int, n_words: int) -> np.ndarray:
    """Weights of pair, single token and even share per context bucket, by expectation maximisation.

    ``cells`` holds numbers of held-out tokens by ``bucket``, ``pair`` and
    ``single``. Each weight starts from one made-up token, so none is ever 0;
    buckets without tokens take the next lower one's weights.
    """
    weights = np.zeros((65, 3))
    own = np.array([0.0, 0.0, 1.0])
    for bucket in range(65):
        rows = cells[cells["bucket"] == bucket]
        if len(rows):
            steps = rows[["pair", "single"]].to_numpy(dtype=float)
            shares = np.column_stack([np.where(steps > 0, 2 ** ((steps - 128) / 2), 0) / [1, max(n_tokens, 1)],
                                      np.full(len(rows), 1 / (n_words + 1))])
            tokens, own = rows["tokens"].to_numpy(dtype=float), np.full(3, 1 / 3)
            for _ in range(STEPS):
                mixed = shares * own
                own = (tokens / mixed.sum(axis=1)) @ mixed + 1
                own /= own.sum()
        weights[bucket] = own
    weights[0, 1:] += weights[0, 0] / 2  # no context was seen: nothing can follow it
    weights[0, 0] = 0
    return weights


def score_texts(
    documents: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Log10 probability of every document under a model of those where ``training`` holds.

    Columns: ``doc_id``; ``training``; ``n_tokens``, words and one end token;
    ``n_known``, those found in training; ``train_tokens``, all training tokens;
    ``base_score`` by single tokens alone, each counted 0.1 more often than seen;
    and ``score`` by the interpolated model.

    Null texts are empty; a null ``training`` does not hold. Every input row gives
    one row, repeated rows and null ids too; other columns are ignored. Without
    training documents every score is 0.

    One task holds a chunk (about ``chunk_bytes`` of text, or one longer document),
    or one part of the counts, whose number follows the size of the texts. Only
    sums over at most 65 buckets reach the driver.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"),
                            F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_chunks = 1 + int(size) // chunk_bytes
    n_parts = max(MIN_PARTS, n_chunks)
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([zstandard.compress((t.as_py() or "").encode()) for t in batch.column("text")], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    # Repeated rows of one file would all share a chunk without the partition they come from.
    chunk = F.pmod(F.xxhash64("doc_id", "text", F.spark_partition_id()), F.lit(n_chunks))
    dealt = rows.select(chunk.alias("chunk"), "text", "training", "doc_id").mapInArrow(
        compress, f"chunk long, text binary, training boolean, doc_id {id_type}").repartition("chunk")

    def texts_of(column: Iterable[pa.Scalar]) -> list[str]:
        return [zstandard.decompress(t.as_py()).decode() for t in column]

    def distinct_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, texts, training = None, [], []
        for batch in batches:  # sorted: the documents of a chunk are neighbours
            for key, text, used in zip(batch.column("chunk").to_pylist(), batch.column("text"), batch.column("training").to_pylist()):
                if key != number:
                    if texts:
                        yield _chunk_rows(number, texts_of(texts), training, n_parts)
                    number, texts, training = key, [], []
                texts.append(text)
                training.append(used)
        if texts:
            yield _chunk_rows(number, texts_of(texts), training, n_parts)

    def look_up(documents: pa.Table, counts: pa.Table) -> pa.Table:
        tokens, sizes = _hashed(texts_of(documents["text"]))
        _, inverse = _distinct(tokens)
        counts = counts.sort_by("part")
        totals = np.concatenate([_unpack(t.as_py()) for t in counts["totals"]]).astype(np.int64)
        training = documents["training"].to_numpy()
        cells = _held_out_cells(inverse, totals, sizes, training)
        found = totals[inverse]
        single, pair = np.split(found, 2)
        starts = np.cumsum(sizes) - sizes
        per_chunk = [None] * (len(sizes) - 1)
        return pa.table({
            "doc_id": documents["doc_id"], "training": documents["training"], "n_tokens": pa.array(sizes),
            "n_known": pa.array(np.add.reduceat((single > 0).astype(np.int64), starts)),
            "log_counts": pa.array(np.add.reduceat(np.log10(single + ADDED), starts)),
            "single": pa.array([_pack(s) for s in np.split(single, starts[1:])], pa.binary()),
            "pair": pa.array([_pack(s) for s in np.split(pair, starts[1:])], pa.binary()),
            "new_words": pa.array([sum(counts["new_words"].to_pylist()), *per_chunk], pa.int64()),
            "cells": pa.array([pd.DataFrame(cells).to_dict("records"), *per_chunk], pa.list_(pa.struct(
                [(name, pa.int64()) for name in cells])))})

    # Both uses read all columns of the dealt documents, so that Spark shuffles them once.
    hashes = dealt.sortWithinPartitions("chunk").mapInArrow(
        distinct_hashes, "chunk long, part long, hashes binary, counts binary")
    counts = hashes.repartition("part").sortWithinPartitions("part", "chunk").mapInPandas(
        _sum_parts, "chunk long, part long, totals binary, new_words long")
    counted = checkpointed(dealt.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(
        look_up, f"doc_id {id_type}, training boolean, n_tokens long, n_known long, log_counts double, "
        f"single binary, pair binary, new_words long, cells {_CELLS}"))

    sums = counted.agg(F.sum(F.when(F.col("training"), F.col("n_tokens"))), F.sum("new_words")).first()
    n_tokens, n_words = sums[0] or 0, sums[1] or 0
    held_out = counted.select(F.explode("cells").alias("c")).groupBy("c.bucket", "c.pair", "c.single").agg(
        F.sum("c.tokens").alias("tokens")).toPandas()
    weights = learn_weights(held_out, n_tokens, n_words)

    @F.pandas_udf("double")
    def log_probability(singles: pd.Series, pairs: pd.Series) -> pd.Series:
        scores = []
        for single, pair in zip(map(_unpack, singles), map(_unpack, pairs)):
            context = _contexts(single, np.array([len(single)]))
            w = weights[context_bucket(context)]
            share = np.divide(pair, context, out=np.zeros(len(pair)), where=context > 0)
            scores.append(np.log10(w[:, 0] * share + w[:, 1] * single / max(n_tokens, 1) + w[:, 2] / (n_words + 1)).sum())
        return pd.Series(scores, dtype=float)

    return counted.select(
        "doc_id", "training", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * float(np.log10(n_tokens + ADDED * (n_words + 1)))).alias("base_score"),
        log_probability("single", "pair").alias("score"))
