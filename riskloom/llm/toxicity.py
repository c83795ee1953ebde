"""Toxicity scores learned from confirmed toxic texts and unlabelled text alone.

Unlabelled text holds toxic texts too, so it can't stand for clean text. The
non-negative positive-unlabelled risk corrects for them by the known share of
toxic texts: the loss of unlabelled texts as clean, less what the toxic ones
among them must contribute, never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import Words, pieces_by_size
from riskloom.sources.storage import checkpointed

TOXIC_TEXTS, UNLABELLED_TEXTS = 4_000, 8_000
"""Training sample: at most so many texts of each kind, chosen by hash."""
MIN_TEXTS = 5
MIN_DEVIATIONS = 4
"""A word gets a weight if it occurs in so many sampled texts, and if its shares of toxic and other texts
differ by so many standard deviations; of the rest, any would seem telling in a small sample."""

_ROUNDS = 300


def word_sets(texts) -> tuple[np.ndarray, np.ndarray]:
    """(text number, word hash) once for every distinct word of each text."""
    found = []
    for owners, pieces in pieces_by_size(texts):
        words = Words(pieces)
        pairs = np.empty(len(words.start), dtype=[("text", np.int64), ("word", np.uint64)])
        pairs["text"], pairs["word"] = owners[words.owner], words.hashes.of(words.start, words.end)
        found.append(np.unique(pairs))
    pairs = np.unique(np.concatenate(found)) if found else np.empty(0, dtype=[("text", np.int64), ("word", np.uint64)])
    return pairs["text"], pairs["word"]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of known words (sorted by hash) and the log odds of a text without any."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pd.Series) -> np.ndarray:
        """Probability that each text is toxic; null and empty texts get the bias alone."""
        total = np.full(len(texts), self.bias)
        if len(self.words):
            for at in range(0, len(texts), 500):
                owner, word = word_sets(texts.iloc[at : at + 500])
                place = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
                weight = np.where(self.words[place] == word, self.weights[place], 0)
                total[at : at + 500] += np.bincount(owner, weight, minlength=len(total[at : at + 500]))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def fit(text: np.ndarray, word: np.ndarray, toxic: np.ndarray, prior: float) -> ToxicityModel:
    """Minimise the non-negative risk of a linear model with the logistic loss.

    ``text`` and ``word`` are the texts' sets of telling words; ``toxic`` marks the confirmed texts,
    all others are unlabelled. ``prior`` is the share of toxic texts in general.
    """
    prior = min(max(prior, 1e-3), 0.999)
    start = float(np.log(prior / (1 - prior)))
    if not toxic.any() or toxic.all() or not len(word):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), start)
    words, column = np.unique(word, return_inverse=True)
    theta, mean, square = np.zeros(len(words) + 1), np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    theta[-1] = start
    of_toxic, of_unlabelled = toxic / toxic.sum(), ~toxic / (~toxic).sum()
    for step in range(1, _ROUNDS + 1):
        z = np.bincount(text, theta[column], minlength=len(toxic)) + theta[-1]
        as_clean = np.logaddexp(0, z)
        clean_risk = (of_unlabelled - prior * of_toxic) @ as_clean
        slope = _sigmoid(z)
        clean = (of_unlabelled - prior * of_toxic) * slope
        # Below zero the model has begun to fit single unlabelled texts: step back instead.
        push = prior * of_toxic * (slope - 1) + clean if clean_risk >= 0 else -clean
        gradient = np.append(np.bincount(column, push[text], minlength=len(words)), push.sum())
        gradient[:-1] += 1e-5 * theta[:-1]
        mean += 0.1 * (gradient - mean)
        square += 0.001 * (gradient**2 - square)
        theta -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(words, theta[:-1], float(theta[-1]))


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic"
) -> ToxicityModel:
    """Fit on up to ``TOXIC_TEXTS`` documents labelled toxic and ``UNLABELLED_TEXTS`` of all documents.

    The share of toxic texts is that among all ``labels``. Rows without id, text
    or label are left out; of rows that share an id, one text is taken. Only the
    sample's telling words reach the driver; its ids are few by definition and are
    sent to every task.
    """
    ids = documents.select(F.col(doc_id).alias("id")).where(F.col(text).isNotNull()).dropna()
    marks = labels.select(F.col(doc_id).alias("id"), F.col(toxic).alias("toxic")).dropna()
    prior = marks.agg(F.avg("toxic")).first()[0] or 0.0

    def some(rows: DataFrame, most: int) -> DataFrame:
        return rows.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(most)

    confirmed = some(marks.where("toxic = 1"), TOXIC_TEXTS).withColumn("toxic", F.lit(True))
    sample = confirmed.union(some(ids, UNLABELLED_TEXTS).withColumn("toxic", F.lit(False)))

    @F.pandas_udf("array<long>")
    def words_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            owner, word = word_sets(texts)
            yield pd.Series(np.split(word.view(np.int64), np.searchsorted(owner, np.arange(1, len(texts)))), dtype=object)

    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).dropna()
    found = rows.join(F.broadcast(sample), "id").groupBy("id", "toxic").agg(F.min("text").alias("text")).select(
        F.monotonically_increasing_id().alias("number"), "toxic", words_of("text").alias("words"))
    found = checkpointed(found)
    texts = found.select("number", "toxic").toPandas().sort_values("number")
    toxic_texts = texts["toxic"].to_numpy(dtype=bool)
    pairs = found.select("number", "toxic", F.explode("words").alias("word"))
    telling = telling_words(pairs, int(toxic_texts.sum()), int((~toxic_texts).sum()))
    words = pairs.join(telling, "word").select("number", "word").toPandas()
    return fit(np.searchsorted(texts["number"], words["number"]), words["word"].to_numpy(dtype=np.int64).view(np.uint64),
               toxic_texts, prior)


def telling_words(pairs: DataFrame, n_toxic: int, n_other: int) -> DataFrame:
    """The words whose shares of toxic and of other texts differ beyond chance, from (toxic, word) pairs."""
    share = F.col("texts") / max(n_toxic + n_other, 1)
    spread = F.sqrt(share * (1 - share) * (1 / max(n_toxic, 1) + 1 / max(n_other, 1)))
    difference = F.abs(F.col("in_toxic") / max(n_toxic, 1) - (F.col("texts") - F.col("in_toxic")) / max(n_other, 1))
    counts = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("texts"), F.count_if("toxic").alias("in_toxic"))
    return counts.where((F.col("texts") >= MIN_TEXTS) & (difference > 0) & (difference >= MIN_DEVIATIONS * spread)).select("word")


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity``, a probability, for the whole text of every row (a column of this name is replaced)."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts))

    return df.withColumn("toxicity", score(F.col(text)))
