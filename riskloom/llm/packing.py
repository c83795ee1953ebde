"""Packing tokenized documents into fixed-length training sequences.

Each partition keeps a fixed number of open windows. A document fills whole
sequences first; its rest goes into the window it fits best. When it fits
nowhere, the fullest window is topped up with the head of the rest and emitted
full. The windows still open at the end of a partition carry their ids to a
second, much smaller pass that merges those of many partitions; what remains
there is cut into powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tokenizers import byte_encoding, read_file
from riskloom.sources.storage import checkpointed

OPEN_WINDOWS = 16
_PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
_MERGED = 1 << 62  # sequence ids of the second pass start here
_FLUSH_ROWS = 10_000


@dataclass
class Piece:
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:at]),
                Piece(self.doc_id, self.start + at, self.doc_tokens, self.ids[at:]))


@dataclass
class Window:
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.free -= len(piece.ids)


class Packer:
    """Online packing in bounded space: at most ``n_open`` windows hold tokens at any time."""

    def __init__(self, capacity: int, n_open: int, first_sequence: int, id_type: pa.DataType):
        self.capacity, self.n_open, self.next_sequence, self.id_type = capacity, n_open, first_sequence, id_type
        self.open: list[Window] = []
        self.rows: list[tuple] = []

    def emit(self, pieces: list[Piece], carry: bool = False) -> None:
        """Write a sequence's pieces; with ``carry`` they keep their ids for the next pass."""
        offset = 0
        for p in pieces:
            raw = np.ascontiguousarray(p.ids, dtype="<u4").tobytes()
            self.rows.append((p.doc_id, p.start, len(p.ids), zlib.crc32(raw), p.doc_tokens, self.next_sequence, offset,
                              raw if carry else None))
            offset += len(p.ids)
        self.next_sequence += 1

    def place(self, piece: Piece) -> None:
        while len(piece.ids) >= self.capacity:
            whole, piece = piece.cut(self.capacity)
            self.emit([whole])
        while len(piece.ids):
            fits = [w for w in self.open if w.free >= len(piece.ids)]
            if fits:
                best = min(fits, key=lambda w: w.free)
                best.add(piece)
                if not best.free:
                    self.close(best)
                return
            if len(self.open) < self.n_open:
                self.open.append(Window(self.capacity))
                continue
            fullest = min(self.open, key=lambda w: w.free)
            head, piece = piece.cut(fullest.free)
            fullest.add(head)
            self.close(fullest)

    def close(self, window: Window) -> None:
        self.open.remove(window)
        self.emit(window.pieces)

    def finish(self) -> None:
        """Merge the open windows into full sequences and cut the remainder into powers of two."""
        rest = [p for w in self.open for p in w.pieces]
        self.open = []
        left = sum(len(p.ids) for p in rest)
        while left:
            size = min(self.capacity, 1 << (left.bit_length() - 1))
            left -= size
            sequence = []
            while size:
                piece = rest.pop(0)
                if len(piece.ids) > size:
                    piece, after = piece.cut(size)
                    rest.insert(0, after)
                sequence.append(piece)
                size -= len(piece.ids)
            self.emit(sequence)

    def take(self) -> pa.RecordBatch:
        """The rows written since the last call."""
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
        types = [self.id_type, *[pa.int64()] * 6, pa.binary()]
        columns = list(zip(*self.rows)) or [()] * len(names)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def pack_documents(
    documents: DataFrame,
    ranks_file: str,
    capacity: int = 2048,
    end_id: int = 1,
    doc_id: str = "doc_id",
    text: str = "text",
    n_open: int = OPEN_WINDOWS,
) -> DataFrame:
    """Pack every document's token ids, each followed by ``end_id``, into sequences of ``capacity``.

    ``capacity`` is a power of two, so no sequence needs padding. Result: one row
    per piece with ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of its little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.

    A null or empty text is the single id ``end_id``. Repeated rows and null
    document ids are packed like any other; other columns are ignored. An empty
    table gives no rows. Memory: the open windows and one document's ids.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    ranks = read_file(ranks_file)
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {_PIECE}, ids binary"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(ranks)
        packer = None
        for batch in batches:
            packer = packer or Packer(capacity, n_open, TaskContext.get().partitionId() << 36, batch.schema.field(0).type)
            for key, value in zip(batch.column(0), batch.column(1)):
                ids = np.append(encoding.encode_to_numpy(value.as_py() or "", allowed_special="all"), np.uint32(end_id))
                packer.place(Piece(key.as_py(), 0, len(ids), ids))
                if len(packer.rows) >= _FLUSH_ROWS:
                    yield packer.take()
        if packer:
            for window in packer.open:
                packer.emit(window.pieces, carry=True)
            yield packer.take()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = None
        for batch in batches:
            packer = packer or Packer(capacity, n_open, _MERGED + (TaskContext.get().partitionId() << 36),
                                      batch.schema.field(0).type)
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], dtype="<u4")
                packer.place(Piece(row["doc_id"], row["start"], row["doc_tokens"], ids))
            yield packer.take()
        if packer:
            packer.finish()
            yield packer.take()

    packed = checkpointed(rows.mapInArrow(pack, schema))
    left_over = packed.where("ids IS NOT NULL").repartition("sequence_id").mapInArrow(merge, schema)
    return packed.where("ids IS NULL").union(left_over).drop("ids")
