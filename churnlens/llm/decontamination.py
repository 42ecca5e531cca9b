"""Find and remove benchmark passages in training documents.

Benchmark items are cut into windows of consecutive normalised words. The set
of their hashes is sent to every task; a document's windows are looked up in
it, the words behind each hit are compared, and the words that hits cover are
returned as spans, so that callers can drop the spans or the document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.hashing import byte_table, window_hashes, word_hashes
from churnlens.session import fresh_work_path, materialize

#: Words are runs of digits, ASCII letters and non-ASCII characters, in lower case.
_WORD = byte_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
_RESULT = "n_words long, spans array<struct<start:long,end:long>>, items array<string>, n_hit long"


class BenchmarkWindows:
    """Hash set of the word windows of some benchmark items."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        """``items`` holds (item id, text); one with fewer words than ``window`` is a single window."""
        found: dict[int, dict[int, list[tuple[bytes, str]]]] = defaultdict(lambda: defaultdict(list))
        for item, text in items:
            data = text.encode("utf-8", "surrogatepass").lower()
            hashes, starts, ends = word_hashes(data, _WORD)
            n = min(window, len(hashes))
            if n:
                words = [data[s:e] for s, e in zip(starts.tolist(), ends.tolist())]
                for i, h in enumerate(window_hashes(hashes, n).tolist()):
                    found[n][h].append((b" ".join(words[i : i + n]), item))
        self.windows = {n: dict(by_hash) for n, by_hash in found.items()}
        self.hashes = {n: np.sort(np.fromiter(by_hash, dtype=np.uint64, count=len(by_hash))) for n, by_hash in found.items()}

    def scan(self, text: str | None) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, a flag per word that a window covers, and the items found."""
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        hashes, starts, ends = word_hashes(data, _WORD)
        hit, items = np.zeros(len(hashes), dtype=bool), set()
        for n, known in self.hashes.items():
            own = window_hashes(hashes, n)
            at = np.minimum(np.searchsorted(known, own), len(known) - 1)
            for i in np.flatnonzero(known[at] == own).tolist():
                words = b" ".join(data[s:e] for s, e in zip(starts[i : i + n].tolist(), ends[i : i + n].tolist()))
                if same := {item for passage, item in self.windows[n][int(own[i])] if passage == words}:
                    hit[i : i + n] = True
                    items |= same
        return len(hashes), hit, items


def _slices(benchmark: DataFrame, item: str, text: str, max_characters: int) -> Iterator[list[tuple[str, str]]]:
    held, size = [], 0
    for row in benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where("text is not null").toLocalIterator():
        if held and size + len(row.text) > max_characters:
            yield held
            held, size = [], 0
        held.append((row.item or "", row.text))
        size += len(row.text)
    yield held


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, *, text: str = "text", item: str = "item_id", benchmark_text: str = "text", max_characters: int = 20_000_000
) -> DataFrame:
    """``docs`` with a column ``contamination``.

    It holds ``n_words``, ``spans`` (ranges of word numbers, end exclusive,
    that lie inside an occurring window), ``items`` (ids of the benchmark items
    with an occurring window, as sorted strings) and ``n_hit`` (words inside
    spans). Null texts have no words. All rows and other columns stay; an
    existing column ``contamination`` is replaced.

    The benchmark is broadcast in slices of at most ``max_characters`` (a
    longer item is a slice of its own). Each further slice is another pass over
    the documents, whose result is written to the shared work folder.
    """
    spark, path, out = docs.sparkSession, fresh_work_path(docs.sparkSession, "contamination"), docs
    spans, found = F.lit(None).cast("array<struct<start:bigint,end:bigint>>"), F.lit(None).cast("array<string>")
    for number, items in enumerate(_slices(benchmark, item, benchmark_text, max_characters)):
        if number:
            out = materialize(out, f"{path}/{number}")
            spans, found = F.col("contamination.spans"), F.col("contamination.items")
        out = out.withColumn("contamination", _scanner(spark.sparkContext.broadcast(BenchmarkWindows(items, window)))(F.col(text), spans, found))
    return out


def _scanner(held):
    """A column function of text, earlier spans and earlier items that adds what the held windows find."""

    @F.pandas_udf(_RESULT)
    def scanned(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans, items in zip(*batch):
                count, hit, found = held.value.scan(text)
                for span in spans if spans is not None else ():
                    hit[span["start"] : span["end"]] = True
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0])))).tolist()
                found.update(items if items is not None else ())
                rows.append((count, [{"start": s, "end": e} for s, e in zip(edges[::2], edges[1::2])], sorted(found), int(hit.sum())))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items", "n_hit"])

    return scanned


def is_contaminated(contamination: str = "contamination", one_in: int = 20):
    """Whether spans cover any word and at least one in ``one_in`` of them."""
    return (F.col(f"{contamination}.n_hit") > 0) & (one_in * F.col(f"{contamination}.n_hit") >= F.col(f"{contamination}.n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20, **columns) -> DataFrame:
    """The documents that aren't contaminated, with their own columns."""
    found = find_contamination(docs, benchmark, window, **columns)
    return found.where(~is_contaminated(one_in=one_in)).select(*(F.col(f"`{c}`") for c in docs.columns))


def remove_spans(docs: DataFrame, benchmark: DataFrame, window: int = 13, *, text: str = "text", **columns) -> DataFrame:
    """``docs`` with the benchmark passages cut out of their texts, from the first to the last word of each span."""
    found = find_contamination(docs, benchmark, window, text=text, **columns)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_without(t, s) for t, s in zip(texts, spans)], dtype="object")

    return found.withColumn(text, cut(F.col(text), F.col("contamination.spans"))).select(*(F.col(f"`{c}`") for c in docs.columns))


def _without(text: str | None, spans) -> str | None:
    if text is None or not len(spans):
        return text
    data = text.encode("utf-8", "surrogatepass")
    _, starts, ends = word_hashes(data.lower(), _WORD)
    kept, at = [], 0
    for span in spans:
        kept.append(data[at : starts[span["start"]]])
        at = ends[span["end"] - 1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")
