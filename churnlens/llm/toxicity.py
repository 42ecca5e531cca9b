"""Toxicity scores by logistic regression trained with FTRL-proximal.

Features are hashed words, word pairs and pairs that skip one word, each
present or not. FTRL-proximal gives every weight its own learning rate, and its
L1 term leaves most at exactly zero, so the weights that remain are few enough
to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.hashing import byte_table, word_hashes

#: Words are runs of digits, ASCII letters and non-ASCII characters.
_WORD = byte_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
_SKIP, _PAIR = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)


def features(text: str | None, bits: int) -> np.ndarray:
    """The distinct feature numbers, below ``2 ** bits``, of a whole text; none for a null text or one without words."""
    words, _, _ = word_hashes((text or "").encode("utf-8", "surrogatepass").lower(), _WORD)
    pairs, skips = words[:-1] * _PAIR + words[1:], words[:-2] * _SKIP + words[2:]
    return np.unique(np.concatenate((words, pairs, skips)) >> np.uint64(64 - bits))


@dataclass
class ToxicityModel:
    """Sorted numbers of the features with a weight, their weights, and the bias."""

    bits: int
    numbers: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        total = self.bias
        if len(self.numbers):
            found = features(text, self.bits)
            at = np.minimum(np.searchsorted(self.numbers, found), len(self.numbers) - 1)
            total += self.weights[at[self.numbers[at] == found]].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def train(texts: list[str], labels: list[int], *, bits: int = 20, alpha: float = 2.0, beta: float = 1.0, l1: float = 5.0, l2: float = 0.1, epochs: int = 4, seed: int = 7) -> ToxicityModel:
    """Fit by FTRL-proximal. Without any text the score is one half for everything."""
    size = 1 << bits
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last one is the bias, which has no L1 term
    penalty = np.full(size + 1, l1)
    penalty[size] = 0
    rows = [(np.append(features(t, bits), np.uint64(size)).astype(np.int32), y) for t, y in zip(texts, labels)]

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at, label = rows[i]
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += error - (np.sqrt(n[at] + error**2) - np.sqrt(n[at])) / alpha * w
            n[at] += error**2
    final = weights(slice(None))
    kept = np.flatnonzero(final[:size])
    return ToxicityModel(bits, kept.astype(np.uint64), final[kept], float(final[size]))


def fit(docs: DataFrame, labels: DataFrame, *, max_rows: int = 20_000, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Train on at most ``max_rows`` labelled documents, drawn by a hash of their key.

    The bound keeps the training set small enough for one machine. Labels that
    are null or name no document teach nothing; a null text counts as empty.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("key"), "key", "label").limit(max_rows)
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    rows = sorted((r.key, r.label, r.text or "") for r in sample.toLocalIterator())
    return train([r[2] for r in rows], [r[1] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text") -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1.

    Whole texts are read; null and word-free texts get the score of an empty
    text. All rows and other columns stay; an existing column ``toxicity`` is
    replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([held.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", scores(F.col(text)))
