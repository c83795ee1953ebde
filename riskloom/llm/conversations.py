"""Cheapest repair of broken conversations: an edit string per conversation, and the turns it leaves.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. Turns are kept (K), given another role (R) or deleted
(D), and empty ones inserted (I); dynamic programming over the four states of
that pattern finds the cheapest edits. Each state holds its edits as the last of
a chain of linked nodes, so all states share their common beginnings. Equally
cheap edits are compared by searching for their longest common beginning: every
node knows its ancestors at distances of powers of two and a hash of the way to
it.

Long conversations are solved in blocks of turns, each for every state it may
start in, and the blocks are joined by the same program.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TURNS = 1024

EMPTY, SYSTEM, USER, COMPLETE = range(4)
"""What has been said: nothing, a system turn, an open user turn, pairs of turns."""

NEXT = {("s", EMPTY): SYSTEM, ("u", EMPTY): USER, ("u", SYSTEM): USER, ("u", COMPLETE): USER, ("a", USER): COMPLETE}
OTHER_ROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
FAULTS = ("blank", "duplicate", "truncated")


def _answer(state: int) -> int:
    """The state after the user or assistant turn that fits."""
    return COMPLETE if state == USER else USER


def _moves(initial: str, fault: str | None) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, edits) for one turn; an insertion comes right before the turn it serves."""
    moves = [(state, state, DELETE, "D") for state in range(4)]
    if fault in ("blank", "duplicate"):
        return moves
    extra = TRUNCATED if fault else 0
    for state in range(4):
        for before, cost, edits in ((state, extra, ""), (_answer(state), extra + INSERT, "I")):
            if (initial, before) in NEXT:
                moves.append((state, NEXT[initial, before], cost, edits + "K"))
            moves.append((state, _answer(before), cost + OTHER_ROLE, edits + "R"))
    return moves


MOVES = {(i, f): _moves(i, f) for i in ("s", "u", "a", "") for f in (None, *FAULTS)}


class Edits:
    """Edit strings as linked nodes. No step of a string is the beginning of another, so the first that differs decides."""

    _BASE, _PRIME = 1_000_003, (1 << 61) - 1

    def __init__(self) -> None:
        self.steps, self.hashes, self.ancestors = [""], [0], [[]]

    def add(self, node: int, step: str) -> int:
        """The node reached from ``node`` by ``step``."""
        above = [node]
        while len(self.ancestors[above[-1]]) >= len(above):
            above.append(self.ancestors[above[-1]][len(above) - 1])
        self.steps.append(step)
        self.hashes.append((self.hashes[node] * self._BASE + hash(step)) % self._PRIME)
        self.ancestors.append(above)
        return len(self.steps) - 1

    def less(self, a: int, b: int) -> bool:
        """Whether the string of ``a`` comes before that of ``b``, both of equally many steps."""
        for level in reversed(range(len(self.ancestors[a]))):
            if level < len(self.ancestors[a]):
                x, y = self.ancestors[a][level], self.ancestors[b][level]
                if self.hashes[x] != self.hashes[y]:
                    a, b = x, y
        while self.ancestors[a] and self.ancestors[a][0] != self.ancestors[b][0]:  # equal hashes of different strings
            a, b = self.ancestors[a][0], self.ancestors[b][0]
        return self.steps[a] < self.steps[b]

    def text(self, node: int) -> str:
        steps = []
        while self.ancestors[node]:
            steps.append(self.steps[node])
            node = self.ancestors[node][0]
        return "".join(reversed(steps))

    def advance(self, best: dict[int, tuple[int, int]], moves) -> dict[int, tuple[int, int]]:
        """From (cost, node) per state to the same one step later: the cheapest, then the least string."""
        found: dict[int, tuple[int, int, str]] = {}
        for before, after, cost, step in moves:
            if before in best:
                cost, node = cost + best[before][0], best[before][1]
                if after in found:
                    other = found[after]
                    if cost > other[0] or cost == other[0] and not (
                            step < other[2] if node == other[1] else self.less(node, other[1])):
                        continue
                found[after] = cost, node, step
        return {state: (cost, self.add(node, step)) for state, (cost, node, step) in found.items()}


def solve(turns: list[tuple[str, str | None]], starts) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, edits) of the best way through a block of (initial, fault)."""
    ways = []
    for start in starts:
        edits, best = Edits(), {start: (0, 0)}
        for turn in turns:
            best = edits.advance(best, MOVES[turn])
        ways += [(start, state, cost, edits.text(node)) for state, (cost, node) in best.items()]
    return ways


END = [(EMPTY, EMPTY, 0, ""), (COMPLETE, COMPLETE, 0, ""), (USER, COMPLETE, INSERT, "I"),
       (SYSTEM, COMPLETE, 2 * INSERT, "II")]


def join_blocks(blocks: list[list[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """Cost and edits of a whole conversation from the ways through its blocks."""
    edits, best = Edits(), {EMPTY: (0, 0)}
    for moves in [*blocks, END]:
        best = edits.advance(best, moves)
    cost, node = best.pop(COMPLETE, (None, 0))
    if EMPTY in best and (cost is None or best[EMPTY][0] < cost or best[EMPTY][0] == cost and edits.less(best[EMPTY][1], node)):
        cost, node = best[EMPTY]
    return cost, edits.text(node)


_BATCH_ROWS, _BATCH_CHARS = 10_000, 1 << 23


def _record_batches(rows: Iterable[tuple], types: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded length and text."""
    held, chars = [], 0
    for row in rows:
        held.append(dict(zip(types, row)))
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == _BATCH_ROWS or chars > _BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(held, pa.schema(types))
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, pa.schema(types))


def _rows(batches: Iterable[pa.RecordBatch], columns: list[str]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(c).to_pylist() for c in columns))


def _id_type(batches: Iterator[pa.RecordBatch]) -> tuple[pa.DataType, Iterator[pa.RecordBatch]]:
    """The type of ``conv_id``, and the batches as they were."""
    first = list(islice(batches, 1))
    return first[0].schema.field("conv_id").type if first else pa.null(), chain(first, batches)


def _solve_blocks(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    """Ways through blocks of turns; in a sorted partition, only the first conversation can have begun elsewhere."""
    part = TaskContext.get().partitionId()
    id_type, batches = _id_type(batches)

    def turns() -> Iterator[tuple[object, str, str | None]]:
        for conv, initial, fault, copies in _rows(batches, ["conv_id", "initial", "fault", "copies"]):
            yield conv, initial, fault
            for _ in range(copies - 1):
                yield conv, initial, "blank" if fault == "blank" else "duplicate"

    def blocks() -> Iterator[tuple]:
        number = 0
        for conv, rows in groupby(turns(), key=lambda t: t[0]):
            starts = (EMPTY,) if number else range(4)
            while block := [t[1:] for t in islice(rows, block_turns)]:
                counts = [sum(f == fault for _, f in block) for fault in FAULTS]
                yield conv, part, number, *map(list, zip(*solve(block, starts))), counts
                number, starts = number + 1, range(4)

    longs = pa.list_(pa.int64())
    yield from _record_batches(blocks(), {
        "conv_id": id_type, "part": pa.int64(), "number": pa.int64(), "before": longs, "after": longs, "cost": longs,
        "edits": pa.list_(pa.string()), "counts": longs})


def _edited(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of the turns that ``edits`` leave."""
    last = ""
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit != "D":
            if edit != "K":
                role = "assistant" if last == "u" else "user"
            last = role[0]
            yield edit, role, text


def _solved(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, fault counts, cost, edits, turns in order) per conversation; the turns can be read once."""
    columns = ["conv_id", "is_turn", "before", "after", "cost", "edits", "counts", "turn", "role", "text"]
    for conv, rows in groupby(_rows(batches, columns), key=lambda r: r[0]):
        halves = groupby(rows, key=lambda r: r[1])
        blocks = [r[2:7] for r in next(halves)[1]]
        cost, edits = join_blocks([list(zip(*b[:4])) for b in blocks])
        yield conv, [sum(c) for c in zip(*(b[4] for b in blocks))], cost, edits, (r[7:] for r in next(halves)[1])


def _with_solutions(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Every conversation's blocks, then its turns, in one partition and in order."""
    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    keyed = rows.withColumn("digest", F.unhex(F.md5("text")))
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cut = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    # Repeated rows count once from here on, and no later step but the last carries texts.
    distinct = keyed.groupBy("conv_id", "turn", "role", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.first(F.when(blank, "blank").when(cut, "truncated")).alias("fault"))
    when = F.struct(F.col("turn").isNotNull(), "turn")
    said = distinct.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d")).agg(
        F.min(when).alias("first"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("digest") == F.col("d"))
    initial = F.substring("role", 1, 1)
    judged = distinct.join(said, same).select(
        "conv_id", "turn", "role", "digest", "copies", F.when(initial.isin("s", "u", "a"), initial).otherwise("").alias("initial"),
        F.when((F.col("fault") == "blank") | (when == F.col("first")), F.col("fault")).otherwise("duplicate").alias("fault"))
    order = ["conv_id", "turn", "role", "digest"]
    id_type = rows.schema["conv_id"].dataType.simpleString()
    blocks = judged.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        partial(_solve_blocks, block_turns=BLOCK_TURNS), f"conv_id {id_type}, part long, number long, before array<long>, after array<long>, "
        "cost array<long>, edits array<string>, counts array<long>")
    both = blocks.withColumn("is_turn", F.lit(False)).unionByName(
        keyed.withColumn("is_turn", F.lit(True)), allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "part", "number", *order[1:])


def repair_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns that the cheapest repair leaves: ``conv_id``, ``position`` (from 0), ``edit``, ``role``, ``text``.

    Costs and rules are those of :func:`audit_conversations`.
    """
    rows = _with_solutions(turns, conv_id, turn, role, text)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type, batches = _id_type(batches)
        left = ((conv, position, *turn) for conv, _, _, edits, turns in _solved(batches)
                for position, turn in enumerate(_edited(edits, (t[1:] for t in turns))))
        yield from _record_batches(left, {"conv_id": id_type, "position": pa.int64(), "edit": pa.string(),
                                          "role": pa.string(), "text": pa.string()})

    return rows.mapInArrow(repaired, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, position long, "
                                     "edit string, role string, text string")


def audit_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Faults and cheapest repair of every conversation, its turns taken in order of ``turn`` (nulls first).

    Columns: ``conv_id``; ``gaps``, turn numbers missing between the first and the
    last; ``blank``, ``duplicate`` and ``truncated`` turns by their first fault (no
    visible character; role and text said before; last visible character not one
    of ``.!?``); ``illegal``, neighbours that are not system-user, user-assistant
    or assistant-user; ``cost`` and ``audit``, the cheapest edits; and
    ``repaired_sha256`` over the remaining ``role:text`` lines.

    Keeping a turn costs 0, another role 1, deletion 2 (a must for blank and
    duplicate turns), an inserted empty turn 5, and a truncated turn that stays 5.
    Of equally cheap edits the least string counts. Null roles and texts are one
    space. Turns of one number are ordered by role and a digest of the text, so
    repeated rows are neighbours. Null ids form one conversation; an empty table
    gives no rows; other columns are ignored.

    A conversation of any length is solved in blocks spread over tasks. Only its
    digest needs its texts in one task; they pass through, and the task holds a few
    bytes a turn.
    """
    rows = _with_solutions(turns, conv_id, turn, role, text)
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type, batches = _id_type(batches)

        def conversations() -> Iterator[tuple]:
            for conv, counts, cost, edits, turns in _solved(batches):
                numbers = illegal = 0
                first = last = initial = None

                def watched() -> Iterator[tuple[str, str]]:
                    nonlocal numbers, illegal, first, last, initial
                    for number, role, text in turns:
                        if number is not None and number != last:
                            numbers, first, last = numbers + 1, number if first is None else first, number
                        illegal += initial is not None and initial + role[:1] not in ("su", "ua", "au")
                        initial = role[:1]
                        yield role, text

                digest, line_break = hashlib.sha256(), b""
                for _, role, text in _edited(edits, watched()):
                    digest.update(line_break + f"{role}:{text}".encode())
                    line_break = b"\n"
                gaps = last - first + 1 - numbers if numbers else 0
                yield conv, gaps, *counts, illegal, cost, edits, digest.hexdigest()

        yield from _record_batches(conversations(), {
            "conv_id": id_type, **dict.fromkeys(names, pa.int64()), "audit": pa.string(), "repaired_sha256": pa.string()})

    return rows.mapInArrow(audited, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, "
                           + ", ".join(f"{n} long" for n in names) + ", audit string, repaired_sha256 string")
