"""Byte-level BPE encoding through a table of distinct words, and decoding through the pieces' table.

BPE never merges across words, and a corpus repeats most of its words. So the
documents are dealt into chunks of bounded size, each chunk lists its distinct
words, every distinct word of the corpus is encoded once, and the ids return to
the chunks that asked for them, where each document's words are replaced by
their ids in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tokenizers import END_OF_TEXT, WORD_PATTERN, byte_encoding, byte_ranks, read_file

CHUNK_BYTES = 8 << 20
MIN_LISTS = 64
"""Tasks that can encode words at least; one more for each chunk."""

_SPECIAL = re.compile(f"({re.escape(END_OF_TEXT)})")
_WORDS = regex.compile(WORD_PATTERN)


def split_words(text: str) -> list[str]:
    """The words BPE encodes one by one; joined they give the text back."""
    if END_OF_TEXT not in text:
        return _WORDS.findall(text)
    return [w for part in _SPECIAL.split(text) for w in ([part] if part == END_OF_TEXT else _WORDS.findall(part))]


def _pack(words: Iterable[str]) -> bytes:
    """Words as compressed UTF-8, parted by a byte that UTF-8 never uses."""
    return zstandard.compress(b"\xff".join(w.encode() for w in words))


def _unpack(packed: bytes) -> list[str]:
    return [w.decode() for w in zstandard.decompress(packed).split(b"\xff")]


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([_pack([t.as_py() or ""]) for t in batch.column("text")], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("chunk"), texts, batch.column("doc_id")], ["chunk", "text", "doc_id"])


def _word_lists(chunk: int, words: set[str], n_lists: int) -> pa.RecordBatch:
    """A chunk's distinct words in lists; a word is in the list of the same number in every chunk."""
    listed = np.array(sorted(words), dtype=object)
    number = pd.util.hash_array(listed, categorize=False) % np.uint64(n_lists)
    order = np.argsort(number, kind="stable")
    numbers, starts = np.unique(number[order], return_index=True)
    packed = [_pack(part) for part in np.split(listed[order], starts[1:])]
    return pa.RecordBatch.from_arrays(
        [pa.array([chunk] * len(packed), pa.int64()), pa.array(numbers.astype(np.int64)), pa.array(packed, pa.binary())],
        ["chunk", "list", "words"])


def encode_documents(
    documents: DataFrame, ranks_file: str, doc_id: str = "doc_id", text: str = "text", chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``ids`` (array of int).

    The end-of-text string inside a text becomes its own id. Null and empty texts
    give no ids. Every input row gives one row, repeated rows and null ids too;
    other columns are ignored.

    One task holds one chunk (about ``chunk_bytes`` of text, or one longer
    document) and its distinct words. Texts and words are shuffled compressed, a
    word once per chunk that has it.
    """
    ranks = read_file(ranks_file)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_chunks = 1 + int(size) // chunk_bytes
    n_lists = MIN_LISTS + n_chunks
    id_kind = rows.schema["doc_id"].dataType.simpleString()
    dealt = rows.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks)).alias("chunk"), "text", "doc_id")
    dealt = dealt.mapInArrow(_compress_texts, f"chunk long, text binary, doc_id {id_kind}").repartition("chunk")

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, words = None, set()
        for batch in batches:  # sorted: the documents of a chunk are neighbours
            for key, text in zip(batch.column("chunk").to_pylist(), batch.column("text")):
                if key != chunk:
                    if words:
                        yield _word_lists(chunk, words, n_lists)
                    chunk, words = key, set()
                words.update(split_words(_unpack(text.as_py())[0]))
        if words:
            yield _word_lists(chunk, words, n_lists)

    def encode_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, id_type, number, known = byte_encoding(ranks), _id_type(ranks), None, {}
        for pdf in batches:
            ids, sizes = [], []
            for at, packed in zip(pdf["list"], pdf["words"]):
                if at != number:
                    number, known = at, {}
                words = _unpack(packed)
                for word in words:
                    if word not in known:
                        known[word] = np.asarray(encoding.encode(word, allowed_special="all"), dtype=id_type).tobytes()
                found = [known[word] for word in words]
                ids.append(zstandard.compress(b"".join(found)))
                sizes.append(zstandard.compress(np.array([len(i) for i in found], dtype="<u4").tobytes()))
            yield pdf[["chunk", "words"]].assign(ids=ids, sizes=sizes)

    def replace_words(documents: pa.Table, words: pa.Table) -> pa.Table:
        ids_of = {}
        for row in words.to_pylist():
            ids = zstandard.decompress(row["ids"])
            ends = np.cumsum(np.frombuffer(zstandard.decompress(row["sizes"]), dtype="<u4"), dtype=np.int64).tolist()
            ids_of.update(zip(_unpack(row["words"]), (ids[a:b] for a, b in zip([0, *ends], ends))))
        id_type = _id_type(ranks)
        found = [np.frombuffer(b"".join(map(ids_of.__getitem__, split_words(_unpack(t.as_py())[0]))), dtype=id_type)
                 for t in documents["text"]]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        values = np.concatenate(found).astype(np.int32) if found else np.empty(0, np.int32)
        return pa.table({"doc_id": documents["doc_id"],
                         "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(values))})

    # Both uses read all columns of the dealt documents, so that Spark shuffles them once.
    words = dealt.sortWithinPartitions("chunk").mapInArrow(distinct_words, "chunk long, list long, words binary")
    encoded = words.repartition("list").sortWithinPartitions("list").mapInPandas(
        encode_words, "chunk long, words binary, ids binary, sizes binary")
    return dealt.groupBy("chunk").cogroup(encoded.groupBy("chunk")).applyInArrow(
        replace_words, f"doc_id {id_kind}, ids array<int>")


def _id_type(ranks: bytes) -> str:
    return "<u2" if len(byte_ranks(ranks)) < 1 << 16 else "<u4"


@lru_cache(maxsize=2)
def _pieces(ranks: bytes) -> np.ndarray:
    """Token bytes by id, the end-of-text string last."""
    table = byte_ranks(ranks)
    pieces = np.empty(len(table) + 1, dtype=object)
    for token, i in table.items():
        pieces[i] = token
    pieces[len(table)] = END_OF_TEXT.encode()
    return pieces


def decode(df: DataFrame, ranks_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: the bytes of the ids' pieces, joined in order and read as UTF-8 (null ids: null).

    The pieces' table is as large as the vocabulary, whatever the input, so each
    task holds it and looks ids up by position.
    """
    ranks = read_file(ranks_file)

    @F.pandas_udf("string")
    def join_pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = _pieces(ranks)
        for column in batches:
            yield column.map(lambda i: None if i is None else b"".join(pieces[i]).decode("utf-8", "replace"))

    return df.withColumn(text, join_pieces(F.col(ids)))
