"""Language and toxicity models: held-out accuracy, code-switched text and degenerate input."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from riskloom.llm import jobs, language_id, toxicity
from riskloom.llm.batches import Words

# Invented words of three made-up languages.
ENDINGS = {"aa": ["ing", "tion", "ed"], "bb": ["ung", "keit", "lich"], "cc": ["eaux", "ment", "oire"]}


def sentence(lang: str, rng: random.Random, n: int = 40) -> str:
    return " ".join("".join(rng.choices("bdfgklmnprst", k=2)) + rng.choice(ENDINGS[lang]) for _ in range(n))


def test_words_are_labelled_in_code_switched_text():
    rng = random.Random(1)
    langs = [lang for lang in ENDINGS for _ in range(60)]
    model = language_id.fit([sentence(lang, rng) for lang in langs], langs)
    words = Words([sentence("aa", rng, 30) + ". " + sentence("cc", rng, 20) + " 12! " + sentence("bb", rng, 25)])
    found = np.array(model.languages)[model.word_probabilities(words).argmax(axis=1)]
    truth = np.array(["aa"] * 30 + ["cc"] * 20 + ["bb"] * 25)
    assert (found == truth).mean() > 0.95
    lang, score = model.identify([None, "", "123 ! ½ ² ①", sentence("bb", rng, 5000), "ZUNG mung"])
    assert lang == ["und", "und", "und", "bb", "bb"]
    assert (score[:3] == 0).all() and score[3] > 0.9 and (score <= 1).all()


def test_models_without_training_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    some = spark.createDataFrame([(1, "a b", "x"), (None, None, None)], "doc_id long, text string, lang_pred string")
    model = language_id.train_language_model(none)
    assert [r.lang_pred for r in language_id.identify_language(some, model).collect()] == ["und", "und"]
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(some, toxicity.train_toxicity_model(none, labels)).collect()
    assert all(0 <= r.toxicity < 0.5 for r in scores)


def test_repeated_rows_do_not_crowd_out_other_texts(spark):
    """Half of the made-up rows are one text, under one id."""
    rng = random.Random(3)
    rows = [(i, sentence(lang, rng), lang) for i, lang in enumerate(list(ENDINGS) * 50)]
    rows += [(0, rows[0][1], "aa")] * len(rows)
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train_language_model(documents)
    found = language_id.identify_language(documents, model)
    assert found.where("lang = lang_pred").count() == len(rows)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(documents, toxicity.train_toxicity_model(documents, labels))
    assert scored.where("toxicity BETWEEN 0 AND 1").count() == len(rows)


def test_toxic_words_are_learned_from_positive_and_unlabelled_texts(spark):
    """Made-up texts in which one invented word marks the toxic ones; half of those are labelled."""
    rng = random.Random(2)
    rows = []
    for i in range(1500):
        bad = i % 5 == 0
        rows.append((i, sentence("aa", rng, 30) + (" zorgle " if bad else " ") + sentence("aa", rng, 10), bad))
    documents = spark.createDataFrame(rows, "doc_id long, text string, bad boolean")
    labels = documents.where("doc_id % 2 = 0").select("doc_id", F.col("bad").cast("int").alias("toxic"))
    scored = toxicity.score_toxicity(documents, toxicity.train_toxicity_model(documents, labels)).collect()
    assert np.mean([(r.toxicity >= 0.5) == r.bad for r in scored]) > 0.99


def test_held_out_accuracy(spark, sf001):
    languages = jobs.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    held_out = languages.where("held_out")
    assert held_out.where("lang = lang_pred").count() >= 0.97 * held_out.count()
    scored = jobs.document_toxicity(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out")
    assert scored.where("toxic = predicted").count() >= 0.9 * scored.count()
