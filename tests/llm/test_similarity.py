"""Similarity joins and searches against brute force on small hand-built rows."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from riskloom.llm import graph, lines, near_documents, near_vectors, top_k


def components(n: int, links) -> list[int]:
    """The smallest row number each row is connected to."""
    root = list(range(n))
    for _ in range(n):
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    return root


def random_texts(seed: int) -> list[str | None]:
    """Invented word sequences: groups of edited copies around the threshold, copies, short and empty texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(500)]
    texts: list[str | None] = [None, "", "  \n ", "one", "One ", "one two", "one two three four five"]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(20, 120))
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return texts + [texts[-1], texts[-1].upper()]


@pytest.mark.parametrize("block_rows", [512, 3])
def test_document_join_equals_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_documents, "BLOCK_ROWS", block_rows)
    texts = random_texts(block_rows)
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        n = min(5, len(w))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set())
    links = [(i, j) for i in range(len(texts)) for j in range(i)
             if sets[i] and sets[j] and len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8]
    root = components(len(texts), links)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, class_id string")
    got = {r.doc_id: (r.class_id, r.n_links, r.kept) for r in near_documents.near_duplicate_documents(df).collect()}
    assert got == {i: (root[i], sum(i in pair for pair in links), root[i] == i) for i in range(len(texts))}


def test_one_document_of_each_group_stays(spark):
    rows = [(2, "a b c d e f", 1), (1, "A b c d e  f", 2), (None, "a b c d e f", 3), (1, "A b c d e  f", 2), (3, None, 4), (4, "z", 5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, extra int")
    kept = near_documents.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id, r.extra) for r in kept.collect()) == [(1, 2), (3, 4), (4, 5)]


def test_vector_join_equals_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((6, 16))
    vectors = [c / np.linalg.norm(c) + rng.standard_normal(16) * 0.02 for c in centres for _ in range(12)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 0), (101, [0.0] * 16, 0), (102, [float("nan")] * 16, 0), (103, [None] + [1.0] * 15, 0),
           (104, rows[0][1], None), (105, rows[0][1], 0), (105, rows[0][1], 0), (106, [1.0, 0.0], 0), (107, [2.0, 0.0], 0)]
    rows += odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")

    def linked(a, b):
        usable = all(v is not None and label is not None and None not in v and np.isfinite(v).all() and np.any(v)
                     for _, v, label in (a, b))
        return usable and a[2] == b[2] and len(a[1]) == len(b[1]) and np.dot(a[1], b[1]) >= (
            0.98 * np.linalg.norm(a[1]) * np.linalg.norm(b[1]))

    links = [(i, j) for i in range(len(rows)) for j in range(i) if linked(rows[i], rows[j])]
    root = components(len(rows), links)
    want = sorted((r[0], sum(i in pair for pair in links), rows[root[i]][0]) for i, r in enumerate(rows))
    got = near_vectors.near_duplicate_vectors(df).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_edit_distance_within_a_band():
    rng = random.Random(3)
    words = ["".join(rng.choices("abé", k=rng.randint(0, 8))) for _ in range(3000)]

    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    for edits in (1, 2, 31):
        got = lines.within_edits(words[:-1], words[1:], edits)
        assert got.tolist() == [distance(a, b) <= edits for a, b in zip(words, words[1:])]


@pytest.mark.parametrize("edits", [1, 2])
def test_repeated_lines_equal_all_pairs(spark, edits):
    rng = random.Random(edits)
    pool = ["".join(rng.choices("abcdef ", k=rng.randint(20, 40))) for _ in range(30)]
    documents = []
    for i in range(40):
        text = []
        for line in rng.choices(pool, k=4):
            at = rng.randrange(len(line))
            text.append(rng.choice([line, line, line[:at] + rng.choice(["", "x", "xy"]) + line[at + rng.randint(0, 1):]]))
        documents.append((i, "\n".join([*text, "short", ""])))
    found = [(i, p, line) for i, t in documents for p, line in enumerate(t.split("\n")) if line]
    near = lines.within_edits([a[2] for a in found for _ in found], [b[2] for _ in found for b in found], edits)
    near &= np.array([a[2] == b[2] or min(len(a[2]), len(b[2])) >= 20 for a in found for b in found])
    links = [(k // len(found), k % len(found)) for k in np.flatnonzero(near)]
    root = components(len(found), links)
    want = {found[i][:2] for i, r in enumerate(root) if r != i}
    df = spark.createDataFrame(documents + [(99, None), (None, "")], "doc_id long, text string")
    got = lines.repeated_lines(df, edits=edits).collect()
    assert {(r.doc_id, p) for r in got for p in r.positions} == want
    left = {r.doc_id: r.text for r in lines.drop_repeated_lines(df, edits=edits).collect()}
    assert left == {i: t and "\n".join(x for p, x in enumerate(t.split("\n")) if (i, p) not in want)
                    for i, t in documents + [(99, None), (None, "")]}


def test_distances_are_exact_at_the_borders_of_machine_words():
    """Invented lines with changes at either end, where the answer is settled early or late."""
    rng = random.Random(4)
    left, right, edits, want = [], [], [], []
    for length in [0, 1, 31, 32, 63, 64, 65, 127, 128, 129, 300] * 4:
        base = "".join(rng.choices("abc é汉🙂", k=length))
        for changed in range(0, min(length, 31) + 1, 5):
            for copy in ("#" * changed + base[changed:], base[: length - changed] + "#" * changed, base + "#" * changed):
                for most in {max(changed - 1, 0), changed}:
                    left.append(base)
                    right.append(copy)
                    edits.append(most)
                    want.append(changed <= most)
    assert lines.within_edits(left, right, np.array(edits)).tolist() == want


def test_comparing_long_lines_takes_little_memory():
    """Invented lines, two to a group, whose characters together would fill large arrays."""
    rng = random.Random(6)
    base = ["".join(rng.choices("abcdefgh ", k=2000)) for _ in range(1500)]
    text = [x for line in base for x in (line, line[:-1] + "#")]
    rows = pd.DataFrame({"key": np.arange(len(text)) // 2, "lo": 0, "hi": 0, "block": 0, "node": np.arange(len(text)), "line": text})
    tracemalloc.start()
    links = pd.concat(lines._linked(iter([rows]), None))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert links["root"].tolist() == list(range(0, len(text), 2))
    assert peak < 150e6


def test_allowed_edits_grow_with_the_line(spark):
    """Invented lines of 20 to 900 characters with up to a few more edits than they may have."""
    rng = random.Random(9)
    found = []
    for length in [20, 39, 40, 59, 60, 80, 99, 100, 130, 144, 250, 256, 400, 900] * 3:
        base = "".join(rng.choices("abcdefgh ", k=length))
        found.append(base)
        most = int(lines.allowed_edits(np.array([length]))[0])
        for edits in (most - 1, most, most + 1, most + 3):
            copy = list(base)
            for at in rng.sample(range(length), edits):
                copy[at] = rng.choice(["", "x", copy[at] + "y"])
            found.append("".join(copy))
    found = [x for x in found if len(x) >= 20]
    pairs = [(i, j) for i in range(len(found)) for j in range(i) if abs(len(found[i]) - len(found[j])) < 40]
    allowed = lines.allowed_edits(np.array([min(len(found[i]), len(found[j])) for i, j in pairs]))
    links = []
    for k in np.unique(allowed):
        some = [p for p, a in zip(pairs, allowed) if a == k]
        near = lines.within_edits([found[i] for i, _ in some], [found[j] for _, j in some], int(k))
        links += [p for p, n in zip(some, near) if n]
    want = {i for i, r in enumerate(components(len(found), links)) if r != i}
    df = spark.createDataFrame(list(enumerate(found)), "doc_id long, text string")
    assert {r.doc_id for r in lines.repeated_lines(df).collect()} == want
    assert len(want) > 60


def test_short_lines_repeat_by_exact_text(spark):
    df = spark.createDataFrame([(1, "Yes.\n \n\nRead more"), (2, "Read more\n \n\nYes!\nYes."), (3, "Read mora")],
                               "doc_id long, text string")
    assert [(r.doc_id, r.positions) for r in lines.repeated_lines(df).collect()] == [(2, [0, 4])]


def test_a_changed_word_or_date_is_the_same_line(spark):
    """Made-up notices."""
    text = "The office in the old town stays closed on {} because of the yearly {} of all meters and pipes."
    df = spark.createDataFrame([(1, text.format("2024-03-05", "check")), (2, text.format("2024-11-17", "check")),
                                (3, text.format("2024-03-05", "count")), (4, text.format("Sunday", "replacement"))],
                               "doc_id long, text string")
    assert sorted(r.doc_id for r in lines.repeated_lines(df).collect()) == [2, 3]


@pytest.mark.parametrize("scale", [1, 4 * 10**8])
def test_top_k_equals_sorting_all_scores(spark, monkeypatch, scale):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 60)
    rng = np.random.default_rng(2)
    rows = [(i, [int(x) * scale for x in rng.integers(-3, 4, 5)]) for i in range(200)] + [(10, [1, 1, 1, 1, 1]), (None, [0] * 5)]
    rows.append(rows[20])
    queries = [i for i, r in enumerate(rows) if r[0] is not None and r[0] % 20 == 0]
    want = []
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(rows[q][1], v)), i is None, i or 0) for j, (i, v) in enumerate(rows) if j != q)
        want += [(rows[q][0], n, None if none else i, -s) for n, (s, none, i) in enumerate(scores[:7], 1)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_k.search_top_k(df, df.where("vec_id % 20 = 0"), 7).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_null_and_empty_vectors_take_no_part(spark):
    df = spark.createDataFrame([(0, []), (20, []), (1, None), (2, [1]), (40, [2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in top_k.search_top_k(df, df.where("vec_id % 20 = 0"), 3).collect()] == [(40, 1, 2, 2)]


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 400)] + [(7, 7)]
    found = graph.connected_components(spark.createDataFrame(links, "node long, root long")).collect()
    assert {r.node: r.component for r in found} == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 400)}


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_documents.near_duplicate_documents(documents).count() == 0
    assert lines.drop_repeated_lines(documents).count() == 0
    assert near_vectors.near_duplicate_vectors(vectors).count() == 0
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_k.search_top_k(none, none, 3).count() == 0
