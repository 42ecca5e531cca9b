"""Group the spelling variants of a corpus's words.

Two words are near if one edit of a character turns one into the other. Such
words share their first or their last half, so they meet in a group of words
with that half. In a group, the sorted words are scanned once: a band of the
edit matrix between the word at hand and all words still within one edit is
kept for each prefix length, and the next word goes on from the prefix that it
shares with the last. Where no word is within one edit of a shared prefix,
all words with that prefix are skipped. Groups that are too large are split by
halving what their words do not yet share.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import fresh_work_path, materialize, remove_own_path

#: A word is a run of basic or Western European letters; only A to Z are folded.
WORD = re.compile("[A-Za-zÀ-ÿ]+")


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 5, least_count: int = 3, held: int = 1 << 18) -> DataFrame:
    """``(word, n)``: the words of all texts that are long and frequent enough, and how often each occurs."""

    def table(found: Counter[str]) -> pd.DataFrame:
        return pd.DataFrame([x for x in found.items() if len(x[0]) >= least_length], columns=["word", "n"]).astype({"word": "str", "n": "int64"})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for value in batch["text"].dropna():
                found.update(WORD.findall(value.encode().lower().decode()))  # bytes: only A-Z change
                if len(found) > held:
                    yield table(found)
                    found.clear()
        yield table(found)

    parts = docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_pairs(words: list[str], shorter: int) -> Iterator[tuple[int, int]]:
    """Places ``(a, b)`` in the sorted list ``words`` of different words one edit apart, the first of ``shorter`` characters."""
    asked = [i for i, w in enumerate(words) if len(w) == shorter]
    having: dict[tuple[int, str], int] = {}  # asked words with a character at a place, a bit each
    for bit, i in enumerate(asked):
        for place in enumerate(words[i]):
            having[place] = having.get(place, 0) | 1 << bit
    # For each prefix length d of the word at hand, a band of the edit matrices: the asked words whose first
    # d - 1, d and d + 1 characters are no edit away from the prefix, and those at most one edit away.
    every, get = (1 << len(asked)) - 1, having.get
    rows = [(0, every, 0, 0, every, every)]
    last = ""
    for at, word in enumerate(words):
        shared = len(commonprefix((last, word)))
        del rows[shared + 1 :]
        last = word
        for d in range(len(rows) - 1, len(word)):
            same0, same1, same2, near0, near1, near2 = rows[-1]
            if not near0 | near1 | near2:
                break
            c = word[d]
            before, here, after = get((d - 1, c), 0), get((d, c), 0), get((d + 1, c), 0)
            now0, now1, now2 = same0 & before, same1 & here, same2 & after
            rows.append((now0, now1, now2, near0 & before | same0 | same1, near1 & here | same1 | same2 | now0, near2 & after | same2 | now1))
        else:
            place = shorter - len(word) + 1
            found = rows[-1][place + 3] & ~rows[-1][place]
            while found:
                yield asked[(found & -found).bit_length() - 1], at
                found &= found - 1


def _halves(first: str, last: str, shorter: str) -> str:
    """SQL for the two ways in which words that share ``first`` leading and ``last`` closing characters share half of the rest too."""
    rest = f"({shorter} - {first} - {last})"
    return f"array(struct({first} + {rest} div 2 as first, {last} as last), struct({first} as first, {last} + {rest} - {rest} div 2 as last))"


def near_words(words: DataFrame, path: str, group_limit: int = 5000) -> DataFrame:
    """``(word, near, near_n)`` for each word of ``words(word, n)`` and each other one that is one edit away."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shorter, members in zip(batch["shorter"].to_pylist(), batch["members"]):  # only one group at a time as Python objects
                members = sorted(zip(*(members.values.field(k).to_pylist() for k in ("word", "n"))))
                found = []
                for a, b in near_pairs([w for w, _ in members], shorter):
                    found.append((members[a][0], *members[b]))
                    if len(members[b][0]) > shorter:  # pairs of equal length come up both ways
                        found.append((members[b][0], *members[a]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["word", "near", "near_n"])

    def keyed(rows: DataFrame) -> DataFrame:
        key = F.expr("xxhash64(shorter, first, last, left(word, first), right(word, last))")
        return rows.withColumn("key", key).withColumn("whole", F.expr("shorter - first - last <= 1"))

    # A word meets those of its own length, and those one character shorter.
    lengths = words.select("word", "n", F.explode(F.expr("array(char_length(word), char_length(word) - 1)")).alias("shorter")).where("shorter > 0")
    todo = keyed(lengths.select("*", F.expr(f"inline({_halves('0', '0', 'shorter')})")))
    found, step = [], 0
    while True:
        groups = todo.groupBy("shorter", "key", "whole").agg(F.count("*").alias("size"), F.min(F.char_length("word") - F.col("shorter")).alias("longer"))
        sizes = materialize(groups.where("size > 1 and longer = 0"), f"{path}/sizes-{step}")
        ready = sizes.where(F.col("whole") | (F.col("size") <= group_limit)).select("shorter", "key")
        members = todo.join(ready, ["shorter", "key"]).groupBy("shorter", "key").agg(F.collect_list(F.struct("word", "n")).alias("members"))
        found.append(materialize(members.select("shorter", "members").mapInArrow(pairs, "word string, near string, near_n long"), f"{path}/near-{step}"))
        large = sizes.where(~F.col("whole") & (F.col("size") > group_limit)).select("shorter", "key")
        if large.isEmpty():
            break
        step += 1
        split = todo.join(large, ["shorter", "key"]).select("word", "n", "shorter", F.expr(f"inline({_halves('first', 'last', 'shorter')})"))
        todo = keyed(materialize(split, f"{path}/split-{step}"))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.distinct()


def _last_forms(forms: DataFrame, path: str) -> DataFrame:
    """``(word, root)``: where following ``forms(word, form)`` ends; each step doubles the way."""
    roots, step = materialize(forms.select("word", F.col("form").alias("root")), f"{path}/roots-0"), 0
    while True:
        onward = roots.toDF("root", "further")
        moved = roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        step += 1
        moved = materialize(moved, f"{path}/roots-{step}")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, *, text: str = "text", least_length: int = 5, least_count: int = 3, times: int = 2, group_limit: int = 5000) -> DataFrame:
    """Each frequent word of ``docs`` with the more usual spelling that it varies.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    ``n`` counts a word's occurrences and ``n_near`` the words one edit away;
    ``form`` is the most frequent of these (of equals, the first by code
    point) if it occurs at least ``times`` times as often as the word, else
    null. ``root`` is where following the forms ends, or the word itself. Null
    and empty texts have no words; repeated rows count again; other columns
    are ignored; an empty table gives an empty result.
    """
    if times < 2:
        raise ValueError("times must be at least 2, or forms could run in a circle")
    path = fresh_work_path(docs.sparkSession, "spelling")
    words = materialize(word_counts(docs, text, least_length, least_count), f"{path}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("fewer"), F.col("near").alias("word"))).alias("best")
    near = near_words(words, f"{path}/groups", group_limit).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = F.expr(f"-best.fewer >= {int(times)} * n")
    joined = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.fewer")).alias("form_n"))
    joined = materialize(joined, f"{path}/forms")
    remove_own_path(docs.sparkSession, f"{path}/groups")
    roots = _last_forms(joined.where("form is not null"), f"{path}/chains")
    return joined.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
