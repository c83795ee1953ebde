"""Language of every word by a linear-chain conditional random field, and of a text by its words.

A word's evidence is the sum of learned weights of its affixes, character
trigrams and the word itself; learned transitions say how readily writers switch
languages between words. Forward-backward gives each word's probabilities in its
context, so a foreign quotation in a text is labelled as such.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import Words, pieces_by_size

TEXTS_PER_LANGUAGE = 300
"""Training sample: at most so many texts of each language, chosen by hash."""
TRAINING_CHARS = 20_000
"""Of a longer text, the model learns from an excerpt at a place chosen by hash; predictions cover whole texts."""
TRAINING_WORDS = 150_000
"""Words of the sample that are used, in runs of up to 40 from random places of all sampled texts."""
CHAIN = 128
"""Words per chain; longer texts are several chains."""
UNKNOWN = "und"

_BITS = 18
_ROUNDS = 40


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(hashed trigram at every character, hashed prefix, suffix and whole form of every word)."""
    h, s, e = words.hashes, words.start, words.end
    at = np.arange(len(h.codes) - 2) if len(h.codes) > 2 else np.empty(0, dtype=np.int64)
    shift = np.uint64(64 - _BITS)
    forms = [h.of(s - 1, np.minimum(s + 3, e + 1)), h.of(np.maximum(e - 3, s - 1), e + 1), h.of(s - 1, e + 1)]
    return ((h.of(at, at + 3) >> shift).astype(np.int64),
            np.stack([(f + np.uint64(i + 1) * np.uint64(0x9E3779B97F4A7C15)) >> shift for i, f in enumerate(forms)]
                     ).astype(np.int64))


def _marginals(evidence: np.ndarray, valid: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of every word's labels, and summed probabilities of neighbouring labels.

    ``evidence``: chains x words x labels; words after a chain's end are not ``valid``.
    """
    n, length, labels = evidence.shape
    own = np.exp(evidence - evidence.max(axis=2, keepdims=True))
    move = np.exp(transitions)
    forward = np.empty_like(own)
    state = own[:, 0]
    for t in range(length):
        if t:
            state = (state @ move) * own[:, t]
        state = state / state.sum(axis=1, keepdims=True)
        forward[:, t] = state
    backward = np.ones((n, labels), dtype=own.dtype)
    pairs = np.zeros((labels, labels))
    result = np.empty_like(own)
    for t in range(length - 1, -1, -1):
        joint = forward[:, t] * backward
        result[:, t] = joint / joint.sum(axis=1, keepdims=True)
        if t:
            ahead = own[:, t] * backward
            both = valid[:, t]
            a, b = forward[both, t - 1], ahead[both]
            pairs += move * (a.T @ (b / ((a @ move) * b).sum(axis=1, keepdims=True)))
            backward = ahead @ move.T
            backward = np.where(both[:, None], backward / backward.sum(axis=1, keepdims=True), 1)
    return result, pairs


@dataclass(frozen=True)
class LanguageModel:
    """Learned weights; ``languages`` in alphabetical order."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def word_probabilities(self, words: Words) -> np.ndarray:
        """Words x languages, each word in the context of its text."""
        if not len(words.start):
            return np.empty((0, len(self.languages)))
        grams, forms = _features(words)
        total = np.zeros((len(grams) + 1, len(self.languages)))
        np.cumsum(self.weights[grams], axis=0, out=total[1:])
        evidence = total[words.end - 1] - total[words.start - 1] + self.weights[forms].sum(axis=0)
        first = np.flatnonzero(np.diff(words.owner, prepend=-1))
        place = np.arange(len(words.owner)) - np.repeat(first, np.diff(np.append(first, len(words.owner))))
        chain = np.cumsum(place % CHAIN == 0) - 1
        shape = (chain[-1] + 1, min(CHAIN, place.max() + 1))
        padded = np.zeros((*shape, len(self.languages)))
        valid = np.zeros(shape, dtype=bool)
        padded[chain, place % CHAIN], valid[chain, place % CHAIN] = evidence, True
        return _marginals(padded, valid, self.transitions)[0][chain, place % CHAIN]

    def identify(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Each text's main language and the mean probability its words give it."""
        sums = np.zeros((len(texts), len(self.languages) + 1))
        if self.languages:
            for owners, pieces in pieces_by_size(texts):
                words = Words(pieces)
                found = np.column_stack([self.word_probabilities(words), np.ones(len(words.start))])
                for i in range(found.shape[1]):
                    sums[:, i] += np.bincount(owners[words.owner], found[:, i], minlength=len(texts))
        shares = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = shares.argmax(axis=1)
        known = sums[:, -1] > 0
        return ([self.languages[b] if k else UNKNOWN for b, k in zip(best, known)],
                np.clip(np.where(known, shares.max(axis=1), 0), 0, 1))


def fit(texts: Sequence[str], languages: Sequence[str], seed: int = 0) -> LanguageModel:
    """Learn from texts of one language each.

    Runs of words from all texts are shuffled into one code-switched stream, so
    that transitions are learned as well; its likelihood is maximised by Adam.
    """
    names = tuple(sorted(set(languages)))
    if not names:
        return LanguageModel((), np.zeros((1, 0)), np.zeros((0, 0)))
    rng = np.random.default_rng(seed)
    words = Words(texts)
    truth = np.searchsorted(names, np.asarray(languages, dtype=object).astype(str))[words.owner]
    cuts = np.cumsum(rng.integers(3, 40, size=len(truth) // 3 + 2))
    runs = np.split(np.arange(len(truth)), cuts[cuts < len(truth)])
    picked = np.concatenate([runs[i] for i in rng.permutation(len(runs))])[:TRAINING_WORDS]
    if not len(picked):
        return LanguageModel((), np.zeros((1, 0)), np.zeros((0, 0)))
    grams, forms = _features(words)
    sizes = (words.end - words.start)[picked]
    word = np.repeat(np.arange(len(picked)), sizes)
    inside = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    feature = np.concatenate([grams[np.repeat(words.start[picked] - 1, sizes) + inside], forms[:, picked].ravel()])
    word = np.concatenate([word, np.tile(np.arange(len(picked)), 3)])
    used, feature = np.unique(feature, return_inverse=True)

    length = min(CHAIN, len(picked))
    n_chains = -(-len(picked) // length)
    label = np.zeros(n_chains * length, dtype=np.int64)
    label[: len(picked)] = truth[picked]
    valid = (np.arange(n_chains * length) < len(picked)).reshape(n_chains, length)
    wanted = np.eye(len(names))[label]
    both = valid.ravel()[1:] & (np.arange(1, n_chains * length) % length > 0)
    wanted_pairs = np.zeros((len(names), len(names)))
    np.add.at(wanted_pairs, (label[:-1][both], label[1:][both]), 1)

    theta = [np.zeros((len(used), len(names))), np.zeros((len(names), len(names)))]
    mean, square = [np.zeros_like(t) for t in theta], [np.zeros_like(t) for t in theta]
    for step in range(1, _ROUNDS + 1):
        evidence = np.zeros((n_chains * length, len(names)))
        for k in range(len(names)):
            evidence[: len(picked), k] = np.bincount(word, theta[0][feature, k], minlength=len(picked))
        found, pairs = _marginals(evidence.reshape(n_chains, length, -1), valid, theta[1])
        error = (wanted - found.reshape(-1, len(names)))[word]
        gradient = [np.stack([np.bincount(feature, error[:, k], minlength=len(used)) for k in range(len(names))], axis=1)
                    - 0.1 * theta[0], wanted_pairs - pairs - 0.1 * theta[1]]
        for t, m, s, g in zip(theta, mean, square, gradient):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            t += 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros((1 << _BITS, len(names)), dtype=np.float32)
    weights[used] = theta[0]
    return LanguageModel(names, weights, theta[1])


def train_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Fit on a bounded sample of ``labelled``: up to ``TEXTS_PER_LANGUAGE`` texts of every language.

    Of longer texts, ``TRAINING_CHARS`` characters are learned from. Equal texts
    count once. Rows without a text or a language are left out; without any other
    row, the model knows no language. Only the sample reaches the driver.
    """
    place = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - TRAINING_CHARS, F.lit(0)) + 1) + 1
    excerpt = F.substring(F.col(text), place.cast("int"), F.lit(TRAINING_CHARS))
    rows = labelled.select(F.xxhash64(text).alias("hash"), excerpt.alias("text"), F.col(lang).alias("lang")).dropna()
    # The smallest hashes are wanted; leaving out clearly larger ones first keeps every language's task small.
    texts = rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts"))
    small = F.col("hash") / 2.0**64 + 0.5 <= 2 * TEXTS_PER_LANGUAGE / F.col("texts")
    order = Window.partitionBy("lang").orderBy("hash")
    sample = (rows.join(F.broadcast(texts), "lang").where(small).dropDuplicates(["lang", "hash"])
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= TEXTS_PER_LANGUAGE)
              .orderBy("lang", "hash").select("text", "lang").toPandas())
    return fit(list(sample["text"]), list(sample["lang"]))


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` for the whole text of every row.

    A null text, or one without letters, is ``und`` with score 0. Columns of these
    names are replaced; rows map one to one and nothing is shuffled.
    """
    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lang, score = model.identify(list(texts))
            yield pd.DataFrame({"lang": lang, "score": score})

    return df.withColumn("__found", identify(F.col(text))).withColumns(
        {"lang_pred": F.col("__found.lang"), "lang_score": F.col("__found.score")}).drop("__found")
