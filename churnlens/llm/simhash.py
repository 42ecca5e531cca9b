"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds, per bit, whether more than half of a text's word shingles
have that bit set in their hash. Fingerprints within a few bits of each other
are found by the pigeonhole principle: cut into ``b`` blocks, two fingerprints
that differ in at most ``d`` bits agree on at least ``b - d`` whole blocks, so
joining on every choice of that many blocks meets every close pair; the
Hamming distance is then checked on the candidates. Tables that grow with the
documents are joined with a ``merge`` hint: Spark would judge them by their
compressed files and send them whole through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.rows import numbered_rows
from churnlens.session import fresh_work_path, materialize

#: Numbers of blocks, coarse to fine. Fingerprints in an oversized bucket of one
#: cut go on to the next; the last leaves so few free bits that no bucket of
#: distinct fingerprints can grow with the data.
CUTS = (6, 8, 12, 16)


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text; 0 for a null text or one without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z change, only ASCII spaces split
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    last = (ends - 1)[min(shingle_words, len(words)) - 1 :].tolist()
    ones, count, block = np.zeros(64, dtype=np.int64), len(last), 1 << 16
    spans = list(zip(starts.tolist(), last))
    for k in range(0, count, block):
        hashes = np.array([digest(joined[s:e], 42) for s, e in spans[k : k + block]], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprint_column(text: str, shingle_words: int):
    """The fingerprint of a text column as a signed long."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(F.col(text))


def _masks(blocks: int, agreeing: int) -> list[int]:
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, agreeing)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(prints: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that connect exactly what all close pairs of ``prints`` connect: at most one less than the prints."""
    values, group, links = prints.view(np.uint64), np.arange(len(prints)), []
    for i in range(len(values) - 1):
        near = np.flatnonzero(np.bitwise_count(values[i + 1 :] ^ values[i]) <= max_distance) + i + 1
        while len(near := near[group[near] != group[i]]):
            links.append((int(prints[i]), int(prints[near[0]])))
            group[group == group[near[0]]] = group[i]
    return links


def close_links(prints: DataFrame, max_distance: int, bucket_limit: int = 2048) -> DataFrame:
    """Edges ``(a, b)`` joining all distinct values of ``prints(fingerprint)`` within ``max_distance`` bits into their components."""
    spark, path = prints.sparkSession, fresh_work_path(prints.sparkSession, "close-links")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [pair for members in batch["members"] for pair in spanning_links(np.asarray(members, dtype=np.int64), max_distance)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    found, todo = [], prints
    for blocks in (b for b in CUTS if b > max_distance):
        masks = ", ".join(f"{m}L" if m > -(1 << 63) else f"({m + 1}L - 1L)" for m in _masks(blocks, blocks - max_distance))
        keyed = todo.select("fingerprint", F.posexplode(F.expr(f"transform(array({masks}), m -> m & fingerprint)")).alias("cut", "bits"))
        sizes = materialize(keyed.groupBy("cut", "bits").count().where("count > 1"), f"{path}/sizes-{blocks}")
        last = blocks == CUTS[-1]
        small = sizes if last else sizes.where(F.col("count") <= bucket_limit)
        buckets = keyed.join(small.drop("count").hint("merge"), ["cut", "bits"]).groupBy("cut", "bits").agg(F.collect_list("fingerprint").alias("members"))
        found.append(materialize(buckets.select("members").mapInPandas(link, "a long, b long"), f"{path}/links-{blocks}"))
        large = sizes.where(F.col("count") > bucket_limit).drop("count")
        if last or large.isEmpty():
            break
        todo = materialize(keyed.join(large, ["cut", "bits"]).select("fingerprint").distinct(), f"{path}/left-{blocks}")
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    Two documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest key reachable over
    links. Null and word-free texts have fingerprint 0 and are linked like any
    other. Texts are read whole; repeated rows stay repeated; rows with a null
    key keep their place and never name a component unless alone in it. Other
    columns are ignored, an empty table gives an empty result.
    """
    if not 0 <= max_distance < CUTS[-1]:
        raise ValueError(f"max_distance must be from 0 to {CUTS[-1] - 1}")
    spark = docs.sparkSession
    path = fresh_work_path(spark, "simhash")
    named = docs.select(F.col(key).alias("key"), fingerprint_column(text, shingle_words).alias("fingerprint"))
    named = materialize(named, f"{path}/fingerprints")
    prints = materialize(named.groupBy("fingerprint").agg(F.min("key").alias("first")), f"{path}/distinct")
    parts = connected_components(spark, close_links(prints.select("fingerprint"), max_distance))
    rooted = prints.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    rooted = materialize(rooted.select("fingerprint", "root", "first"), f"{path}/rooted")
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = materialize(rooted.join(least.hint("merge"), "root").select("fingerprint", "component_id"), f"{path}/classes")
    return named.join(classes.hint("merge"), "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each near-duplicate group of ``docs``, with all columns: the one with the smallest key.

    Rows are told apart even if they share a key or have none; those with a
    null key come after all others.
    """
    rows = numbered_rows(docs, key, fresh_work_path(docs.sparkSession, "numbered"))
    found = near_duplicates(rows, shingle_words, max_distance, key="rank", text=f"own.`{text}`")
    extra = found.where("rank.row != component_id.row").select("rank.row")
    return rows.withColumn("row", F.col("rank.row")).join(extra.hint("merge"), "row", "left_anti").select("own.*")
