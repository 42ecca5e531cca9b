"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed character n-grams, put
through a linear softmax. The model is trained by stochastic gradient descent
in NumPy on a bounded sample, its confidence is calibrated on texts left out of
the training, and a text whose confidence is below the calibrated limit is
rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_BLOCK = 1 << 18
#: Everything in ASCII but lower-case letters becomes a space.
_SPACED = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def _subwords(text: str, buckets: int) -> Iterator[np.ndarray]:
    """Buckets (a power of two) of the 2- to 4-byte windows over the lower-cased words of a text, block by block."""
    words = text.lower().encode("utf-8", "surrogatepass").translate(_SPACED).split()
    data = np.frombuffer(b" ".join([b"", *words, b""]), dtype=np.uint8)
    for begin in range(0, max(len(data) - 1, 0), _BLOCK):
        block = data[begin : begin + _BLOCK + 3].astype(np.uint32)
        gram = block
        for n in (2, 3, 4):
            gram = gram[:-1] | (block[n - 1 :] << np.uint32(8 * (n - 1)))
            own = gram[: min(_BLOCK, len(gram))]
            yield ((own * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(7)) & np.uint32(buckets - 1)


@dataclass
class LanguageModel:
    """Trained weights; ``table`` holds each subword's embedding times the output layer."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float
    reject_below: float

    def logits(self, text: str) -> np.ndarray | None:
        """Scores per language, or None for a text without letters."""
        times = np.zeros(len(self.table))
        for grams in _subwords(text, len(self.table)):
            times += np.bincount(grams, minlength=len(times))
        count = times.sum()
        return times @ self.table / count + self.bias if count and any(map(str.isalpha, text)) else None

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability; ``und`` and 0 for null or letter-free texts."""
        logits = self.logits(text) if text else None
        if logits is None:
            return UNKNOWN, 0.0
        p = _softmax(self.sharpness * logits)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    texts: list[str], languages: list[str], *, buckets: int = 1 << 14, dimensions: int = 8, epochs: int = 8, rate: float = 0.5, reject_share: float = 0.001, seed: int = 7
) -> LanguageModel:
    """Fit a model; every fifth text is left out of the training and calibrates its confidence.

    ``reject_share`` is the share of rightly identified texts that rejection
    may cost at most.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([UNKNOWN], np.zeros((1, 1), np.float32), np.zeros(1), 1.0, 0.0)
    rows = []
    for text, language in zip(texts, languages):
        grams = list(_subwords(text, buckets))
        if grams and sum(map(len, grams)):
            which, count = np.unique(np.concatenate(grams), return_counts=True)
            rows.append((which, (count / count.sum()).astype(np.float32), names.index(language)))
    rng = np.random.default_rng(seed)
    rng.shuffle(rows)
    held, rest = rows[::5], [r for i, r in enumerate(rows) if i % 5] or rows
    embedding = rng.normal(0, 0.1, (buckets, dimensions)).astype(np.float32)
    output, bias = rng.normal(0, 0.5, (dimensions, len(names))), np.zeros(len(names))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(rest)):
            which, share, answer = rest[i]
            mean = share @ embedding[which]
            error = _softmax(mean @ output + bias)
            error[answer] -= 1
            back = output @ error
            output -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            # A rare subword has a tiny share: scaling by the text's largest keeps its embedding moving.
            embedding[which] -= (step / share.max()) * share[:, None] * back.astype(np.float32)
    model = LanguageModel(names, (embedding @ output).astype(np.float64), bias, 1.0, 0.0)
    if held:
        logits = np.array([share @ model.table[which] + bias for which, share, _ in held])
        answers = np.array([answer for *_, answer in held])
        loss = {s: -np.log(_softmax(s * logits)[np.arange(len(held)), answers] + 1e-12).mean() for s in np.geomspace(0.05, 20, 40)}
        model.sharpness = float(min(loss, key=loss.get))
        p = _softmax(model.sharpness * logits)
        right = p.max(axis=1)[p.argmax(axis=1) == answers]
        model.reject_below = min(float(np.quantile(right, reject_share)), 0.5) if len(right) else 0.0
    return model


def fit(docs: DataFrame, *, per_language: int = 1000, key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Train on at most ``per_language`` labelled documents of each language, drawn by a hash of their key.

    The bound keeps the training set small enough for one machine; languages
    are expected to number in the hundreds. Rows with a null key, text or
    language teach nothing.
    """
    known = docs.where(F.col(language).isNotNull() & F.col(text).isNotNull() & F.col(key).isNotNull())
    # First within parts of each language, so that no task ranks all of a common one.
    named = known.select(F.col(key).alias("key"), F.col(language).alias("name"), F.xxhash64(key).alias("draw")).withColumn("part", F.pmod("draw", F.lit(64)))
    for group in ("name, part", "name"):
        named = named.withColumn("place", F.expr(f"row_number() over (partition by {group} order by draw, key)")).where(F.col("place") <= per_language)
    chosen = named.select("key").distinct()
    sample = known.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("name")).join(F.broadcast(chosen), "key")
    rows = sorted((r.key, r.name, r.text) for r in sample.toLocalIterator())
    return train([r[2] for r in rows], [r[1] for r in rows])


def identify(docs: DataFrame, model: LanguageModel, *, text: str = "text") -> DataFrame:
    """``docs`` with a column ``language``: struct of name, score and whether the model rejects the text.

    Whole texts are read. Null, empty and letter-free texts get ``und``, score
    0, and are rejected. All rows and other columns stay as they are; an
    existing column ``language`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("name string, score double, rejected boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = held.value
        for texts in batches:
            out = pd.DataFrame([known.predict(t) for t in texts], columns=["name", "score"])
            yield out.assign(rejected=(out["name"] == UNKNOWN) | (out["score"] < known.reject_below))

    return docs.withColumn("language", predicted(F.col(text)))
