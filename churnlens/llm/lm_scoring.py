"""Text likelihood under a unigram subword model, summed over all segmentations.

The subwords are those of an existing vocabulary; their probabilities come from
the training documents. A word's probability is the sum over every way to write
it as subwords, found by a forward recursion in log space over its lattice. A
subword that starts a word and one that continues it are counted apart, and
after each subword the word may end, so word probabilities add up to one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.hashing import SPACES, byte_table, word_hashes
from churnlens.session import fresh_work_path, materialize

_WORD = byte_table(SPACES)
_START = "▁"  # marks subwords that begin a word
_BLOCK_BYTES = 1 << 23


class SubwordLattice:
    """Subwords as byte strings with the log probability of starting and of continuing a word."""

    def __init__(self, starts: dict[bytes, float], inner: dict[bytes, float]) -> None:
        """Counts, or any weights, per subword. Every single byte gets a small weight, so each word has a segmentation."""
        every = {bytes([b]): 0.0 for b in range(256)}
        words, more = sum(starts.values()), sum(inner.values())
        stop = (words + 1) / (words + more + 2)
        self.stop = math.log(stop)
        self.first = _log_weights(every | starts, 0.0)
        self.further = _log_weights(every | inner, math.log1p(-stop))
        # None marks what only ends some subword, so that a search backwards knows when to stop.
        self.further = {piece[n:]: None for piece in self.further for n in range(1, len(piece))} | self.further
        self._forget()

    def _forget(self) -> None:
        self.word, self.sums, self.edges = b"", [0.0], [[]]

    def _forward(self, word: bytes) -> None:
        """Fill ``sums`` with the log sum over all segmentations of each prefix, and ``edges`` with the subwords that end there.

        What the word shares with the one before is kept: sorted words cost little.
        """
        same, sums, edges, further = 0, self.sums, self.edges, self.further
        for a, b in zip(word, self.word):
            if a != b:
                break
            same += 1
        del sums[same + 1 :], edges[same + 1 :]
        for end in range(same + 1, len(word) + 1):
            into = []
            for begin in range(end - 1, 0, -1):
                weight = further.get(word[begin:end], 1.0)
                if weight == 1.0:  # no subword ends like this
                    break
                if weight is not None:
                    into.append((sums[begin] + weight, begin))
            if (weight := self.first.get(word[:end])) is not None:
                into.append((weight, 0))
            top = max(into)[0]
            sums.append(top + math.log(sum([math.exp(t - top) for t, _ in into])) if len(into) > 1 else top)
            edges.append(into)
        self.word = word

    def log_probability(self, word: bytes) -> float:
        """Natural log of a word's probability."""
        self._forward(word)
        return self.sums[-1] + self.stop

    def expected_counts(self, word: bytes, times: float, starts: Counter, inner: Counter) -> None:
        """Add how often each subword is expected in ``times`` occurrences of a word."""
        self._forward(word)
        through = [0.0] * len(word) + [times]  # occurrences whose segmentation has a boundary there
        for end in range(len(word), 0, -1):
            if share := through[end]:
                total = self.sums[end]
                for weight, begin in self.edges[end]:
                    part = share * math.exp(weight - total)
                    through[begin] += part
                    (inner if begin else starts)[word[begin:end]] += part


def _log_weights(weights: dict[bytes, float], bonus: float) -> dict[bytes, float | None]:
    total = sum(weights.values()) + 0.01 * len(weights)
    return {piece: math.log((weight + 0.01) / total) + bonus for piece, weight in weights.items()}


def vocabulary_lattice(path: str) -> SubwordLattice:
    """A lattice over a SentencePiece vocabulary file, weighted by its own scores.

    Vocabularies of merges carry ranks as scores; those are weighted as one
    over the rank.
    """
    import sentencepiece

    held = sentencepiece.SentencePieceProcessor(model_file=path)
    starts, inner = {}, {}
    for i in range(held.vocab_size()):
        if held.is_control(i) or held.is_unknown(i) or held.is_byte(i) or held.is_unused(i):
            continue
        piece, score = held.id_to_piece(i), held.get_score(i)
        weight = math.exp(score) if -25 < score < 0 and score != int(score) else 1 / (10 - score)
        if piece.startswith(_START):
            if text := piece[len(_START) :].encode():
                starts[text.lower()] = starts.get(text.lower(), 0.0) + weight
        elif text := piece.encode():
            inner[text.lower()] = inner.get(text.lower(), 0.0) + weight
    return SubwordLattice(starts, inner)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of blocks of ``(text, learn)`` rows with their hash and their count in all rows and in those to learn from."""

    def counted(texts: list[bytes], learn: list[int]) -> pa.RecordBatch:
        data = b" ".join(texts)
        hashes, starts, ends = word_hashes(data, _WORD)
        from_row = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
        which, at, group, total = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        learned = np.bincount(group, weights=np.array(learn)[from_row], minlength=len(which)) if len(which) else []
        words = [data[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist())]
        return pa.record_batch([which.view(np.int64), pa.array(words, pa.binary()), total.astype(np.int64), np.asarray(learned).astype(np.int64)], ["hash", "word", "total", "learned"])

    texts, learn, size = [], [], 0
    for batch in batches:
        for text, use in zip(batch["text"], batch["learn"]):
            texts.append((text.as_py() or "").encode("utf-8", "surrogatepass").lower())
            learn.append(int(bool(use.as_py())))
            size += len(texts[-1])
            if size >= _BLOCK_BYTES:
                yield counted(texts, learn)
                texts, learn, size = [], [], 0
    if texts:
        yield counted(texts, learn)


def score_texts(
    docs: DataFrame, learn, vocabulary: str, *, key: str = "doc_id", text: str = "text", passes: int = 1, head_words: int = 200_000
) -> tuple[DataFrame, dict[str, int]]:
    """Likelihood of every text, learned from the rows where the condition ``learn`` holds.

    Returns ``(key, n_tokens, n_known, base, score)`` per row and the training
    totals ``tokens`` and ``distinct``. Texts are lower-cased in A-Z and split
    at ASCII white space; each ends in one end token. ``base`` is the log10
    probability under add-one word counts, ``score`` the marginal over all
    subword segmentations. ``vocabulary`` is a SentencePiece model file.

    A null text counts as empty: it has the end token alone. Rows repeated
    under one key are scored each, keys may be null, other columns are ignored.

    The most frequent words, ``head_words`` at most, are broadcast and summed where the
    texts are read; all others are joined to their counts by a shuffle.
    """
    spark = docs.sparkSession
    path = fresh_work_path(spark, "lm-scoring")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counted = rows.select("text", "learn").mapInArrow(_word_counts, "hash long, word binary, total long, learned long")
    words = materialize(counted.groupBy("hash", "word").agg(F.sum("total").alias("total"), F.sum("learned").alias("learned")).sortWithinPartitions("word"), f"{path}/words")

    lattice = vocabulary_lattice(vocabulary)
    for _ in range(passes):
        lattice = _refitted(words, lattice)
    held = spark.sparkContext.broadcast(lattice)

    @F.pandas_udf("double")
    def log10_probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([held.value.log_probability(w) / math.log(10) for w in batch], dtype="float64")

    scored = materialize(words.select("hash", "total", "learned", log10_probability("word").alias("log_p")), f"{path}/scored")
    ends = rows.where("learn").count()
    sums = scored.agg(F.sum("learned").alias("n"), F.count_if(F.col("learned") > 0).alias("v")).first()
    tokens, distinct = (sums.n or 0) + ends, sums.v + bool(ends)

    def base(count):
        return np.log10((np.asarray(count, dtype=np.float64) + 1) / (tokens + distinct + 1))

    # A text ends after each of its words or goes on; the two chances follow from the training counts.
    end, go_on = math.log10((ends + 1) / (tokens + 2)), math.log10((tokens - ends + 1) / (tokens + 2))
    head = _most_frequent(scored, head_words).select("hash", "learned", "log_p").toPandas().sort_values("hash")
    known = spark.sparkContext.broadcast((head["hash"].to_numpy(np.int64), head["learned"].to_numpy(np.int64), base(head["learned"]), head["log_p"].to_numpy() + go_on))
    base_end = float(base(ends))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, learned, base_log, log_p = known.value
        for batch in batches:
            out, rare = [], []
            for value in batch["text"]:
                own = word_hashes((value.as_py() or "").encode("utf-8", "surrogatepass").lower(), _WORD)[0].view(np.int64)
                if len(hashes):
                    at = np.minimum(np.searchsorted(hashes, own), len(hashes) - 1)
                    found = hashes[at] == own
                else:
                    at, found = own[:0], np.zeros(len(own), dtype=bool)
                at = at[found[: len(at)]]
                out.append((len(own) + 1, int((learned[at] > 0).sum()) + (ends > 0), base_log[at].sum() + base_end, log_p[at].sum() + end))
                rare.append(own[~found])
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.float64(), pa.float64()))]
            yield pa.record_batch([batch["row"], batch["key"], *columns, pa.array(rare, pa.list_(pa.int64()))], ["row", "key", "n_tokens", "n_known", "base", "score", "rare"])

    kind = rows.schema["key"].dataType.simpleString()
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "key", "text")
    parts = numbered.mapInArrow(summed, f"row long, key {kind}, n_tokens long, n_known long, base double, score double, rare array<long>")
    parts = materialize(parts, f"{path}/parts")
    scale = math.log10(tokens + distinct + 1)
    tail = (
        parts.select("row", F.explode("rare").alias("hash")).join(scored, "hash")
        .groupBy("row").agg(F.count_if(F.col("learned") > 0).alias("more"), F.sum(F.log10(F.col("learned") + 1) - scale).alias("base_more"), F.sum(F.col("log_p") + go_on).alias("score_more"))
    )
    nil = F.lit(0)
    found = parts.drop("rare").join(tail, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("more", nil)).alias("n_known"), (F.col("base") + F.coalesce("base_more", nil)).alias("base"), (F.col("score") + F.coalesce("score_more", nil)).alias("score")
    )
    return found, {"tokens": tokens, "distinct": distinct}


def _refitted(words: DataFrame, lattice: SubwordLattice) -> SubwordLattice:
    """One pass of expectation maximisation over the distinct training words."""
    held = words.sparkSession.sparkContext.broadcast(lattice)

    def expected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts, inner = Counter(), Counter()
        for batch in batches:
            for word, times in zip(batch["word"], batch["learned"]):
                held.value.expected_counts(word, float(times), starts, inner)
        yield pd.DataFrame([(p, k, c) for k, counts in ((True, starts), (False, inner)) for p, c in counts.items()], columns=["piece", "starts", "times"])

    counts = words.where("learned > 0").select("word", "learned").mapInPandas(expected, "piece binary, starts boolean, times double")
    rows = counts.groupBy("piece", "starts").agg(F.sum("times").alias("times")).collect()  # bounded by the vocabulary
    return SubwordLattice(*({bytes(r.piece): r.times for r in rows if r.starts == kind} for kind in (True, False)))


def _most_frequent(words: DataFrame, most: int) -> DataFrame:
    """The words from some frequency on, chosen so that there are at most ``most``; a few hundred frequency bands decide where."""
    band, first = F.floor(F.log2("total") * 16), None
    for row in sorted(words.groupBy(band.alias("band")).count().collect(), reverse=True):
        most -= row["count"]
        if most < 0:
            break
        first = row["band"]
    return words.where(band >= first) if first is not None else words.limit(0)
