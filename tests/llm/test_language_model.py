"""Bigram scores against plain dictionaries of counts, and against the unigram baseline on held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.llm import language_model as lm


def tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x20\x09-\x0D]+", lower) + ["<end>"]


def sentences(n: int) -> list[str]:
    """Made-up texts in which every word suggests the next."""
    rng = random.Random(n)
    words = [f"w{i}" for i in range(50)]
    texts = []
    for _ in range(n):
        at, text = rng.randrange(50), []
        for _ in range(rng.randint(1, 60)):
            text.append(words[at])
            at = (at * 7 + rng.choice([1, 1, 1, 2, 3])) % 50
        texts.append(" ".join(text))
    return texts


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 300])
def test_scores_equal_plain_counts(spark, monkeypatch, chunk_bytes):
    texts = sentences(80) + [None, "", " \n", "W1\tw2\x0bW3", "Éa éA  x", "neverseen w1", "x" * 3_000_000 + " w1", "w1 " + "x" * 3_000_000, "ab " * 900_000, "same", "same"]
    rows = [(i, t, i % 3 != 0, -1) for i, t in enumerate(texts)] + [(None, "w1 w2", None, 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, used boolean, score int")
    weights = {}
    monkeypatch.setattr(lm, "learn_weights", lambda *a, f=lm.learn_weights: weights.setdefault("w", f(*a)))
    got = {r.doc_id: r for r in lm.score_texts(df, F.col("used"), chunk_bytes=chunk_bytes).collect()}
    single, pair = Counter(), Counter()
    for _, text, used, _ in rows:
        if used:
            own = tokens(text)
            single.update(own)
            pair.update(zip(["<end>", *own], own))
    total, words = sum(single.values()), len(single)
    assert len(got) == len(rows)
    for doc_id, text, used, _ in rows:
        own, r = tokens(text), got[doc_id]
        assert (r.training, r.n_tokens, r.n_known, r.train_tokens) == (
            bool(used), len(own), sum(single[t] > 0 for t in own), total)
        assert math.isclose(r.base_score, sum(math.log10((single[t] + 0.1) / (total + 0.1 * (words + 1))) for t in own))
        score = 0.0
        for before, t in zip(["<end>", *own], own):
            w = weights["w"][single[before].bit_length()]
            share = pair[before, t] / single[before] if single[before] else 0
            score += math.log10(w[0] * share + w[1] * single[t] / total + w[2] / (words + 1))
        assert math.isclose(r.score, score)


def test_held_out_cells_leave_each_document_out():
    texts, used = ["a b a b c", "a b", "c a", "b"], np.array([True, True, True, False])
    own, sizes = lm._hashed(texts)
    _, inverse = lm._distinct(own)
    totals = np.bincount(inverse, weights=np.tile(np.repeat(used, sizes), 2)).astype(int)
    cells = pd.DataFrame(lm._held_out_cells(inverse, totals, sizes, used))
    want = Counter()
    for i, text in enumerate(texts[:3]):
        others = [tokens(t) for j, t in enumerate(texts[:3]) if j != i]
        single = Counter(t for o in others for t in o)
        pair = Counter(p for o in others for p in zip(["<end>", *o], o))
        for before, t in zip(["<end>", *tokens(text)], tokens(text)):
            share = pair[before, t] / single[before] if single[before] else 0
            steps = [round(2 * math.log2(v)) + 128 if v else 0 for v in (share, single[t])]
            want[single[before].bit_length(), *steps] += 1
    assert {(r.bucket, r.pair, r.single): r.tokens for r in cells.itertuples()} == want


def test_model_beats_single_tokens_on_held_out_texts(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(sentences(600))], "doc_id long, text string")
    held_out = lm.score_texts(df, F.col("doc_id") % 5 != 0).where("NOT training").agg(
        F.sum("base_score"), F.sum("score")).first()
    assert held_out[1] > 0.6 * held_out[0]


def test_no_training_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert lm.score_texts(none, F.lit(True)).collect() == []
    row, = lm.score_texts(spark.createDataFrame([(1, "a b")], none.schema), F.lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score, row.score) == (3, 0, 0, 0, 0)
