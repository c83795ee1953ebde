"""Repeated lines across a corpus, found by an edit join over shared passages.

``k`` edits cut a line into ``k + 1`` untouched stretches, one of which is at least
as long as their average and stands in the other line too, at nearly the same
place. Every line is indexed by anchors: in each window of that length, the short
passage of smallest hash. Equal windows have equal anchors, so two lines within
``k`` edits always meet. With every key travels a sketch of the line's characters,
so lines that share a passage but not their characters part at once. The others
are verified by a banded edit distance, one machine word for each of many pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import RollingHash, by_size, mix, word_bounds
from riskloom.llm.graph import connected_components, deal_in_blocks
from riskloom.sources.storage import checkpointed

MIN_CHARS = 20
BLOCK_ROWS = 256
_ROWS_AT_ONCE = 20_000
_PAIRS_AT_ONCE = 1000
_PART_CHARS = 4_000_000
_BROADCAST_ROWS = 1_000_000
_ANCHOR_CHARS = 16
_WORD_EDITS = 31
"""Most edits whose band fits a machine word."""


def allowed_edits(length: np.ndarray) -> np.ndarray:
    """Edits that leave a line of this length the same: one per 20 characters, from 100 on half the length's root.

    That is a changed number in a short line, a word in a usual one and some words in a long one.
    """
    return np.minimum(length // 20, (np.sqrt(length) / 2).astype(np.int64))


def _edits_of(length: np.ndarray, edits: int | None) -> np.ndarray:
    return allowed_edits(length) if edits is None else np.full(len(length), edits)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def anchor_keys(
    hashes: RollingHash, starts: np.ndarray, ends: np.ndarray, edits: int | None, min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, allowed edits, line number) of every anchor of the lines.

    The shorter line of a pair decides on its edits, so a line takes part for every
    number of edits that a line as long or slightly shorter allows. Keys hold that
    number and the anchor's rough place; near a border, an anchor has both places.
    """
    size = ends - starts
    lengths = np.arange(min_chars, max(size.max(initial=0), min_chars) + 1)
    allowed, first = np.unique(_edits_of(lengths, edits), return_index=True)
    last = np.append(lengths[first[1:]] - 1, lengths[-1])
    keys, edits_of_keys, owners = [], [], []
    for k, low, high in zip(allowed.tolist(), lengths[first].tolist(), last.tolist()):
        number = np.flatnonzero((size >= low) & (size <= high + k))
        stretch = -(-(low - k) // (k + 1))
        if not len(number) or stretch < 1:
            continue
        passage = min(stretch // 2 + 1, _ANCHOR_CHARS)
        width = stretch - passage + 1
        count = size[number] - passage + 1
        line = np.repeat(np.arange(len(number)), count)
        place = np.arange(len(line)) - np.repeat(np.cumsum(count) - count, count)
        begin = starts[number][line] + place
        found = hashes.of(begin, begin + passage)
        order = (found >> np.uint64(32) << np.uint64(32)) | np.arange(len(line), dtype=np.uint64)
        inside = place[: len(line) - width + 1] + width <= count[line[: len(line) - width + 1]]
        anchor = np.unique(_window_minima(order, width)[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        span = 8 * (k + 1)
        area = place[anchor] // span
        other = (place[anchor] + k) // span
        for at, new in ((area, anchor), (other[other != area], anchor[other != area])):
            keys.append(mix(found[new] + (at * 4096 + k + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
            edits_of_keys.append(np.full(len(new), k))
            owners.append(number[line[new]])
    if not keys:
        return np.array([], dtype=np.uint64), np.array([], dtype=np.int64), np.array([], dtype=np.int64)
    return np.concatenate(keys), np.concatenate(edits_of_keys), np.concatenate(owners)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _within_band(left: list[str], right: list[str], edits: np.ndarray) -> np.ndarray:
    """Whether pairs whose lengths differ by at most 31 are at most ``edits`` (up to 31) apart.

    One machine word per pair holds the differences between neighbouring cells of the band
    around the diagonal, and a column of all pairs is solved by a few operations on words.
    ``near`` and ``far`` keep for every pair and character where in the left line it stands, 64
    places each. Distances never fall along a diagonal, so after every 64 columns the pairs
    that are already too far apart on the one they end on are left out.
    """
    one, band = np.uint64(1), _WORD_EDITS
    la, lb = np.array([len(x) for x in left]), np.array([len(x) for x in right])
    order = np.argsort(-lb, kind="stable")
    la, lb, edits = la[order], lb[order], edits[order]
    codes = _code_points("".join(left[i] + right[i] for i in order))
    begin = np.cumsum(la + lb) - la - lb
    alphabet = np.cumsum(np.bincount(codes, minlength=1) > 0)
    codes = np.append(alphabet[codes], 0)
    size = int(alphabet[-1]) + 1
    bits = np.arange(64, dtype=np.uint64)[:, None]

    def places(first: int) -> np.ndarray:
        """The 64 places of the left lines from ``first`` on, as a word for every pair and character."""
        place = np.arange(first, first + 64)[:, None]
        inside = (place >= 0) & (place < la)
        cell = (np.arange(len(la)) * size + codes[np.where(inside, begin + place, -1)])[inside]
        table = np.zeros(len(la) * size, dtype=np.uint64)
        np.add.at(table, cell, np.broadcast_to(one << bits, inside.shape)[inside])
        return table.reshape(len(la), size)

    answer = np.zeros(len(la), dtype=bool)
    up = np.full(len(la), ~np.uint64(0) << np.uint64(63 - band))
    down = np.zeros(len(la), dtype=np.uint64)
    distance = np.full(len(la), band)
    below = (one << np.uint64(63)) - (one << (63 - band + la - lb).astype(np.uint64))
    far, column = places(-band - 1), 0
    while True:
        reached = distance + np.bitwise_count(down & below).astype(np.int64) - np.bitwise_count(up & below)
        answer[order[(reached <= edits) & (lb <= column)]] = True
        open_ = (reached <= edits) & (lb > column)
        if not open_.any():
            return answer
        order, la, lb, edits, begin, up, down, distance, below, near = (
            x[open_] for x in (order, la, lb, edits, begin, up, down, distance, below, far))
        far = places(column + 64 - band - 1)
        longer = np.searchsorted(-lb, -np.arange(column, column + 64), side="left")  # longest first
        at = np.minimum(begin + la + np.arange(column, column + 64)[:, None], len(codes) - 1)
        at = np.arange(len(la)) * size + codes[at]
        same_places = near.ravel()[at] >> bits | far.ravel()[at] << one << (np.uint64(63) - bits)
        for n, same in zip(longer.tolist(), same_places):
            if not n:
                break
            same, vp, vn = same[:n], up[:n], down[:n]
            free = (((same & vp) + vp) ^ vp) | same | vn
            right_up, right_down = vn | ~(free | vp), free & vp
            distance[:n] += (free >> np.uint64(63)) == 0
            free >>= one
            up[:n], down[:n] = right_down | ~(free | right_up), free & right_up
        column += 64


def _wide_distance(left: str, right: str, band: int) -> int:
    """The same for one pair and a band of any width, in one long integer."""
    width = 2 * band + 2
    full, top = (1 << width) - 1, 1 << (width - 1)
    seen: dict[str, tuple[int, int]] = {}
    up, down, distance = full >> (width - 1 - band) << (width - 1 - band), 0, band
    for column in range(-band, len(right)):
        if column + band < len(left):
            char = left[column + band]
            bits, since = seen.get(char, (0, column))
            seen[char] = bits >> (column - since) | top, column
        if column < 0:
            continue
        bits, since = seen.get(right[column], (0, column))
        same = bits >> (column - since)
        free = ((((same & up) + up) ^ up) | same | down) & full
        right_up, right_down = down | full & ~(free | up), free & up
        distance += not free & top
        free >>= 1
        up, down = right_down | full & ~(free | right_up), free & right_up
    below = top - (1 << (width - 1 - band + len(left) - len(right)))
    return distance + (down & below).bit_count() - (up & below).bit_count()


def within_edits(left: list[str], right: list[str], edits: int | np.ndarray) -> np.ndarray:
    """Whether each pair of lines is at most ``edits`` (one number, or one per pair) insertions, deletions and replacements apart."""
    edits = np.broadcast_to(edits, len(left))
    la, lb = np.array([len(x) for x in left]), np.array([len(x) for x in right])
    answer = np.zeros(len(left), dtype=bool)
    near = np.abs(la - lb) <= edits if len(left) else answer
    narrow = np.flatnonzero(near & (edits <= _WORD_EDITS))
    narrow = narrow[np.argsort(lb[narrow], kind="stable")]
    for some in np.array_split(narrow, 1 + len(narrow) // _PAIRS_AT_ONCE):
        if len(some):
            answer[some] = _within_band([left[i] for i in some], [right[i] for i in some], edits[some])
    for i in np.flatnonzero(near & (edits > _WORD_EDITS)):
        answer[i] = _wide_distance(left[i], right[i], int(edits[i])) <= edits[i]
    return answer


def _sketches(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How often characters of each of eight kinds occur in each line, modulo 16, as 32 bits."""
    kind = mix(codes.astype(np.uint64)) % np.uint64(8)
    sketch = np.zeros(len(starts), dtype=np.uint32)
    for k in range(8):
        before = np.concatenate(([0], np.cumsum(kind == k)))
        sketch |= ((before[ends] - before[starts]) % 16 << 4 * k).astype(np.uint32)
    return sketch


def _sketch_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """At most the summed difference of the counts behind two sketches. One edit changes that by two or less."""
    total = np.zeros(len(a), dtype=np.int64)
    for k in range(0, 32, 4):
        apart = ((a >> np.uint32(k)) - (b >> np.uint32(k))) & np.uint32(15)
        total += np.minimum(apart, np.uint32(16) - apart)
    return total


def _character_counts(codes: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How often characters of each of 32 kinds occur in each line."""
    owner = np.repeat(np.arange(len(size)), size)
    return np.bincount(owner * 32 + codes % 32, minlength=len(size) * 32).reshape(-1, 32).astype(np.int32)


def _profiles(line: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Sketch and character counts of every line, worked out for a bounded number of characters at a time."""
    sketches, counts = [np.array([], dtype=np.uint32)], [np.empty((0, 32), dtype=np.int32)]
    for some in by_size([line.to_frame("line")], "line"):
        codes, size = _code_points("".join(some["line"])), some["line"].str.len().to_numpy(dtype=np.int64)
        ends = np.cumsum(size)
        sketches.append(_sketches(codes, ends - size, ends))
        counts.append(_character_counts(codes, size))
    return np.concatenate(sketches), np.concatenate(counts)


def _neighbours(group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of equal ``group`` (rows are sorted by it), a distance between rows at a time."""
    i = np.arange(len(group))
    for apart in range(1, len(group)):
        i = i[: np.searchsorted(i, len(group) - apart)]
        i = i[group[i] == group[i + apart]]
        if not len(i):
            return
        yield i, i + apart


def _packed(keys: np.ndarray, allowed: np.ndarray, halves: np.ndarray, sketches: np.ndarray, parts: int) -> pd.DataFrame:
    """Keys with their edits, halves of line hashes and sketches, as one row of bytes for each part of the key space."""
    part = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    present, first = np.unique(part[order], return_index=True)
    ends = np.append(first[1:], len(part))
    short = (keys >> np.uint64(32)).astype(np.uint32) & ~np.uint32(63) | np.minimum(allowed, 63).astype(np.uint32)
    columns = {"keys": short, "halves": halves, "sketches": sketches}
    return pd.DataFrame({"part": present} | {
        name: [v[a:b].tobytes() for a, b in zip(first, ends)] for name, v in ((n, c[order]) for n, c in columns.items())})


def _shared(part: pd.DataFrame, parts: int) -> pd.DataFrame:
    """(key, line) of the lines of a part that share a key with another line of nearly the same characters, each once.

    Keys of more than ``BLOCK_ROWS`` lines are passed on whole.
    """
    key = np.frombuffer(b"".join(part["keys"]), np.uint32)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    order = order[np.append(same, False) | np.append(False, same)]
    half = np.frombuffer(b"".join(part["halves"]), np.int32)[order].astype(np.int64)
    sketch = np.frombuffer(b"".join(part["sketches"]), np.uint32)[order]
    key, line = key[order], half << 32 | sketch
    order = np.lexsort((line, key))
    key, line = key[order], line[order]
    new = np.append(True, (key[1:] != key[:-1]) | (line[1:] != line[:-1]))[: len(key)]
    key, line = key[new], line[new]
    _, number, count = np.unique(key, return_inverse=True, return_counts=True)
    met = count[number] > BLOCK_ROWS
    few = np.flatnonzero(~met)
    sketch = (line[few] & 0xFFFFFFFF).astype(np.uint32)
    for i, j in _neighbours(key[few]):
        near = _sketch_distance(sketch[i], sketch[j]) <= 2 * (key[few[i]] & np.uint32(63)).astype(np.int64)
        near |= (key[few[i]] & np.uint32(63)) == 63
        met[few[i[near]]] = met[few[j[near]]] = True
    key, line = key[met].astype(np.int64), line[met]
    length = sum(line >> k & 15 for k in range(0, 32, 4)) % 16
    return pd.DataFrame({"key": key * parts + part["part"].iloc[0], "line_ref": (line >> 32) * 16 + length}).drop_duplicates()


def _one_key_per_group(met: DataFrame) -> DataFrame:
    """Of all keys that bring the same lines together, the rows of one."""
    group = met.groupBy("key").agg(F.count(F.lit(1)).alias("lines"), F.bit_xor(F.xxhash64("line_ref")).alias("all"),
                                   F.min("line_ref").alias("low"))
    return met.join(group.groupBy("lines", "all", "low").agg(F.min("key").alias("key")).select("key"), "key", "left_semi")


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the ends of every link, and all that share their roots, one root."""
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root != root[root]).any():
            root[:] = root[root]


def _linked(frames: Iterator[pd.DataFrame], edits: int | None) -> Iterator[pd.DataFrame]:
    """Verified links between lines that share a key. Lines already joined through others are not compared again."""
    held: list[pd.DataFrame] = []

    def verify() -> pd.DataFrame:
        rows = pd.concat(held)
        group = rows.groupby(["key", "lo", "hi"], sort=False).ngroup().to_numpy()
        number, node = pd.factorize(rows["node"])
        line = rows["line"].to_numpy()[np.unique(number, return_index=True)[1]]
        size = np.array([len(x) for x in line])
        (sketch, counts), allowed = _profiles(pd.Series(line)), _edits_of(size, edits)
        block, split = rows["block"].to_numpy(), (rows["lo"] != rows["hi"]).to_numpy()
        pairs = [np.array([], dtype=np.int64)]
        for i, j in _neighbours(group):
            new = ~split[i] | (block[i] != block[j])
            a, b = number[i[new]], number[j[new]]
            most = np.minimum(allowed[a], allowed[b])
            near = (np.abs(size[a] - size[b]) <= most) & (_sketch_distance(sketch[a], sketch[b]) <= 2 * most) & (a != b)
            a, b, most = a[near], b[near], most[near]
            near = np.abs(counts[a] - counts[b]).sum(axis=1) <= 2 * most
            pairs.append(np.minimum(a, b)[near] * len(node) + np.maximum(a, b)[near])
        a, b = np.divmod(np.unique(np.concatenate(pairs)), len(node))
        root, most = np.arange(len(node)), 1
        while len(a):
            now = np.arange(len(a)) - np.searchsorted(a, a) < most  # a few partners of every line first
            near = within_edits(list(line[a[now]]), list(line[b[now]]), np.minimum(allowed[a[now]], allowed[b[now]]))
            _join(root, a[now][near], b[now][near])
            left = ~now & (root[a] != root[b])
            a, b, most = a[left], b[left], most * 4
        joined = np.flatnonzero(root != np.arange(len(node)))
        return pd.DataFrame({"node": node[joined], "root": node[root[joined]]}, dtype="int64")

    count = 0
    for group in _whole_groups(frames, ["key", "lo", "hi"]):
        held.append(group)
        count += len(group)
        if count >= _ROWS_AT_ONCE:
            yield verify()
            held, count = [], 0
    if held:
        yield verify()


def _whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Sorted batches cut anew, so that no group of equal ``keys`` is spread over two."""
    rest: pd.DataFrame | None = None
    for pdf in frames:
        pdf = pdf if rest is None else pd.concat([rest, pdf])
        if pdf.empty:
            continue
        last = (pdf[keys] == pdf[keys].iloc[-1]).all(axis=1).to_numpy()
        rest = pdf[last]
        if not last.all():
            yield pdf[~last]
    if rest is not None:
        yield rest


def _with_text_hash(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    return documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))


def repeated_lines(
    documents: DataFrame, edits: int | None = None, min_chars: int = MIN_CHARS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Lines that repeat an earlier line of the corpus: ``doc_id``, ``text_hash`` and their ``positions``.

    Two lines are the same if at most ``edits`` characters differ, by default as many
    as :func:`allowed_edits` gives for the shorter one; sameness is carried on from
    line to line. Of all occurrences, the one in the document with
    the smallest id (null last) and there the first is kept, and all others are
    repeated. Lines under ``min_chars`` characters are the same only if they are equal;
    blank lines never count. Positions count from 0 over the text split at newlines. ``text_hash``
    is ``xxhash64`` of the text; rows alike in id and text share one result.
    Documents without repeated lines, and null texts, have no row.

    Lines are told apart by a 64-bit hash. The index has as many parts as the text asks for. No task holds more
    than one part, or two blocks of the lines that share a key.
    """
    rows = _with_text_hash(documents, doc_id, text)
    lines = (rows.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n")).alias("position", "line"))
             .where(F.rlike("line", F.lit(r"\S"))).withColumn("node", F.xxhash64("line")))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash", "position")
    distinct = checkpointed(lines.groupBy("node").agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("times"), F.max(F.length("line")).alias("chars")))
    parts = 1 + (distinct.agg(F.sum("chars")).first()[0] or 0) // _PART_CHARS

    def keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in by_size(frames, "line"):
            pdf = pdf.drop_duplicates("node")
            hashes = RollingHash("\n".join(pdf["line"]))
            starts, ends = word_bounds(hashes.codes, hashes.codes != ord("\n"))
            key, allowed, owner = anchor_keys(hashes, starts, ends, edits, min_chars)
            halves = (pdf["node"].to_numpy() >> 32).astype(np.int32)
            yield _packed(key, allowed, halves[owner], _sketches(hashes.codes, starts, ends)[owner], parts)

    long_lines = lines.where(F.length("line") >= min_chars).select("node", "line")
    packed = long_lines.mapInPandas(keys, "part long, keys binary, halves binary, sketches binary")
    met = checkpointed(packed.groupBy("part").applyInPandas(lambda part: _shared(part, parts), "key long, line_ref long"))
    met = checkpointed(_one_key_per_group(met))
    wanted = checkpointed(met.select("line_ref").distinct())
    if wanted.count() <= _BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    line_ref = (F.shiftright("node", 32) * 16 + F.length("line") % 16).alias("line_ref")
    texts = (long_lines.select("node", "line", line_ref).join(wanted, "line_ref", "left_semi")
             .groupBy("line_ref", "node").agg(F.min("line").alias("line")))
    dealt = deal_in_blocks(met, "key", "line_ref", BLOCK_ROWS)  # texts follow later, to be shuffled once
    pairs = dealt.join(texts, "line_ref").drop("line_ref").repartition("key", "lo", "hi").sortWithinPartitions("key", "lo", "hi")
    same = connected_components(pairs.mapInPandas(lambda f: _linked(f, edits), "node long, root long"))

    classes = distinct.join(same, "node", "left").withColumn("line_class", F.coalesce("component", "node"))
    kept = classes.groupBy("line_class").agg(F.min("first").alias("kept"), F.sum("times").alias("times")).where("times > 1")
    kept = classes.join(kept.drop("times"), "line_class").select("node", "kept")
    return (lines.join(kept, "node").where(place != F.col("kept"))
            .groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("position")).alias("positions")))


_WORD = regex.compile(r"\p{L}{2,}")


def _without_lines(text: str | None, positions: np.ndarray | None, min_words: int) -> str | None:
    """The text without the lines at ``positions``, where neighbouring ones (across blank lines) have enough words together."""
    if text is None or positions is None:
        return text
    lines, repeated = text.split("\n"), set(positions)
    dropped: set[int] = set()
    run, words = [], 0
    for i in range(len(lines) + 1):
        if i in repeated:
            run.append(i)
            words += len(_WORD.findall(lines[i]))
        elif i == len(lines) or lines[i].strip():
            if words >= min_words:
                dropped.update(run)
            run, words = [], 0
    return "\n".join(line for i, line in enumerate(lines) if i not in dropped)


def drop_repeated_lines(
    documents: DataFrame, min_words: int = 0, doc_id: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """The documents without the lines that :func:`repeated_lines` finds; all columns and rows stay.

    With ``min_words``, repeated lines go only where they follow each other and hold that many words (of two
    letters or more) together. So closing braces, short answers and rows of numbers stay in their place, while
    repeated passages go. A document whose every line is dropped keeps an empty text.
    """
    repeated = repeated_lines(documents, doc_id=doc_id, text=text, **options).select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("positions").alias("__repeated"))
    joined = documents.join(
        repeated, F.col(doc_id).eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__hash")), "left")

    @F.pandas_udf("string")
    def without_lines(texts: pd.Series, positions: pd.Series) -> pd.Series:
        return pd.Series([_without_lines(t, p, min_words) for t, p in zip(texts, positions)], dtype=object)

    return joined.withColumn(text, without_lines(text, "__repeated")).select(*documents.columns)
