"""Remove lines that repeat, or nearly repeat, another line of the corpus.

Lines are compared by their sets of character shingles. MinHash signatures,
the smallest hash of a line's shingles under several orders, are cut into
bands; lines that share a band and enough minima are candidates, whose Jaccard
similarity is then computed exactly. In bands of very many lines, only those
are compared that share one of their rarest shingles, without which no two
lines can be similar. Similar lines are joined into components, and only the
first line of each component stays.

Tables that grow with the corpus are joined with a ``merge`` hint. Spark judges
a written table by its compressed files, before lines are cut or copied, and
would otherwise send tables of many times that size whole through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components
from churnlens.llm.rows import numbered_rows
from churnlens.session import fresh_work_path, materialize, remove_own_path

#: Bands of two minima each find a pair of similarity 0.8 with a chance of 1 - 0.36 ** 8, or 99.97 %.
_BANDS, _ROWS = 8, 2
_MULTIPLIER = 0x9E3779B97F4A7C15
#: XOR with each of these gives hashes another order.
_ORDERS = np.arange(1, _BANDS * _ROWS + 1, dtype=np.uint64) * np.uint64(_MULTIPLIER)
#: Characters whose shingles are hashed at a time; so few stay in the processor's cache.
_HASHED_CHARACTERS = 1 << 16
#: Parts into which the copies of one line are split for a join.
_SHARES = 16
#: Lines and characters of a large band that one task compares at a time.
_BLOCK_LINES, _BLOCK_CHARACTERS = 4096, 1 << 20


def _lines(docs: DataFrame) -> DataFrame:
    cut = docs.select("rank", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return cut.withColumn("hash", F.xxhash64("line"))


def _least_equal(similarity: float) -> int:
    """How many minima two lines of this similarity share with a chance of at least 99.9 %."""
    n = _BANDS * _ROWS
    chances = [comb(n, k) * similarity**k * (1 - similarity) ** (n - k) for k in range(n + 1)]
    return max(k for k in range(n + 1) if sum(chances[:k]) <= 0.001)


def _gram_hashes(lines: Sequence[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` characters of each line, one line after the other, and their number per line.

    A shorter line is one run itself.
    """
    padded = [line.ljust(size, "\0") for line in lines]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    lengths = np.array([len(line) for line in padded])
    inside = np.ones(len(codes), dtype=bool)
    inside[(np.cumsum(lengths)[:, None] - np.arange(1, size)).ravel()] = False  # runs into the next line
    hashes, width = codes.astype(np.uint64), 1
    while width < size:  # two runs, which may overlap, make a longer one
        step = min(width, size - width)
        hashes = hashes[:-step] * np.uint64(pow(_MULTIPLIER, step, 1 << 64)) + hashes[step:]
        width += step
    hashes = hashes[inside[: len(hashes)]]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(_MULTIPLIER)
    hashes ^= hashes >> np.uint64(29)
    return hashes, lengths - size + 1


def _blocks(characters: pd.Series) -> Iterator[slice]:
    """Consecutive rows of few characters in all, or one row of many."""
    ends = np.flatnonzero(np.diff(characters.cumsum() // _HASHED_CHARACTERS, append=-1)) + 1
    return map(slice, [0, *ends[:-1]], ends)


def _signatures(lines: DataFrame, size: int) -> DataFrame:
    """``(hash, sketch, bands)`` of each different line of ``lines(hash, line)``."""
    names = [f"band{b}" for b in range(_BANDS)]
    shifts = np.arange(0, 64, 4, dtype=np.uint64)

    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates("hash")
            for rows in _blocks(batch["line"].str.len()):
                block = batch.iloc[rows]
                grams, counts = _gram_hashes(block["line"].tolist(), size)
                starts = np.cumsum(counts) - counts
                least = np.stack([np.minimum.reduceat(grams ^ order, starts) for order in _ORDERS], axis=1)
                sketch = np.bitwise_or.reduce((least & np.uint64(15)) << shifts, axis=1)
                bands = (least[:, ::2] * _ORDERS[1] + least[:, 1::2]) ^ _ORDERS[:_BANDS]
                yield pd.DataFrame(np.column_stack((sketch, bands)).view(np.int64), columns=["sketch", *names]).assign(hash=block["hash"].to_numpy())

    columns = ["hash", "sketch", *names]
    found = lines.select("hash", "line").mapInPandas(lambda batches: (x[columns] for x in signed(batches)), ", ".join(f"{c} long" for c in columns))
    return found.distinct().select("hash", "sketch", F.array(*names).alias("bands"))


def _texts(hashes: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """``(hash, line)`` of each asked line."""
    # The copies of a line that is very common are dealt over many tasks.
    spread = hashes.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))))
    copies = lines.withColumn("share", F.pmod(F.monotonically_increasing_id(), F.lit(_SHARES)).cast("int")).join(spread.hint("merge"), ["hash", "share"])
    once = copies.groupBy("hash", "share").agg(F.min("line").alias("line"))
    return materialize(once.groupBy("hash").agg(F.min("line").alias("line")), path)


def _are_similar(common: int, a: int, b: int, similarity: float) -> bool:
    """Whether sets of ``a`` and ``b`` members, ``common`` of them in both, have this Jaccard similarity."""
    return common >= similarity * (a + b - common)


def _different(hashes: np.ndarray) -> np.ndarray:
    """The different values, in order."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]


def _truly_similar(pairs: DataFrame, texts: DataFrame, shingle: int, similarity: float, path: str) -> DataFrame:
    """The pairs ``(a, b)`` of line hashes whose lines' sets of shingles are similar."""

    def compared(a: np.ndarray, b: np.ndarray) -> bool:
        a, b = _different(a), _different(b)
        if min(len(a), len(b)) < similarity * max(len(a), len(b)):
            return False
        both = np.sort(np.concatenate((a, b)))
        return _are_similar(np.count_nonzero(both[1:] == both[:-1]), len(a), len(b), similarity)

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        found = []
        for rows in _blocks(a.str.len() + b.str.len()):
            hashes, counts = _gram_hashes([*a[rows], *b[rows]], shingle)
            grams = np.split(hashes, np.cumsum(counts)[:-1])
            found += map(compared, grams[: len(grams) // 2], grams[len(grams) // 2 :])
        return pd.Series(found, dtype="bool")

    both = pairs.join(texts.toDF("a", "a_line").hint("merge"), "a").join(texts.toDF("b", "b_line").hint("merge"), "b")
    return materialize(both.where(similar("a_line", "b_line")).select("a", "b"), path)


def _gram_numbers(lines: Sequence[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of all lines: the place of the line, and a number of the shingle."""
    hashes, counts = _gram_hashes(lines, size)
    different, number = np.unique(hashes, return_inverse=True)
    pairs = np.sort(np.repeat(np.arange(len(lines)), counts) * len(different) + number)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], len(different))


def links_of_block(lines: Sequence[str], parts: Sequence[int], sides: Sequence[int], size: int, similarity: float) -> list[tuple[int, int]]:
    """Places of similar lines, enough to connect all that similar pairs connect.

    Lines with the same number in ``parts`` are connected already. If both 0
    and 1 occur in ``sides``, only lines of different sides are compared.
    """
    owner, gram = _gram_numbers(lines, size)
    sizes = np.bincount(owner, minlength=len(lines))
    grams = np.split(gram, np.cumsum(sizes)[:-1])
    least = np.ceil(similarity * sizes - 1e-9).astype(np.int64)
    # In any order of all shingles, similar lines share `shared` of the first ones, if so many are taken of each.
    shared = min(8, int(least.min()))
    # The rarest come first; those of one line only need no comparison.
    frequency = np.bincount(gram)
    held = np.zeros(len(frequency), dtype=bool)  # the shingles of the line at hand
    common = frequency[gram] > 1
    owner, gram = owner[common], gram[common]
    rank = np.argsort(np.argsort(frequency, kind="stable"))[gram]
    order = np.argsort(owner * len(frequency) + rank)
    owner, rank = owner[order], rank[order]
    ends = np.cumsum(np.bincount(owner, minlength=len(lines)))
    taken = np.arange(len(owner)) < (ends - least + shared)[owner]
    owner, rank = owner[taken], rank[taken]
    first = np.split(rank, np.cumsum(np.bincount(owner, minlength=len(lines)))[:-1])
    having = owner[np.argsort(rank, kind="stable")]  # the lines of each shingle, one after the other
    frequency = np.bincount(rank)
    since = np.cumsum(frequency) - frequency

    part, side, links = np.unique(parts, return_inverse=True)[1], np.asarray(sides), []
    compared = np.ones(len(lines), dtype=bool)
    for i in range(len(lines)):
        if side.any() and not side.all():
            compared = side != side[i]
        begin, times = since[first[i]], frequency[first[i]]
        places = np.arange(times.sum()) + np.repeat(begin - np.cumsum(times) + times, times)
        common = np.bincount(having[places], minlength=len(lines))[:i]
        close = (common >= shared) & compared[:i] & (part[:i] != part[i]) & (sizes[:i] >= least[i]) & (least[:i] <= sizes[i])
        held[grams[i]] = True
        for j in np.flatnonzero(close).tolist():
            if part[i] != part[j] and _are_similar(np.count_nonzero(held[grams[j]]), sizes[i], sizes[j], similarity):
                part[part == part[j]] = part[i]
                links.append((j, i))
        held[grams[i]] = False
    return links


def _links_in_blocks(members: DataFrame, shingle: int, similarity: float, path: str) -> DataFrame:
    """Edges ``(a, b)`` that connect the similar lines of each band of ``members(band, hash, part, line)``.

    A band of any size is cut into blocks, and each pair of blocks is compared
    by one task, so that memory stays bounded.
    """

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch["lines"]:
                hashes = [x["hash"] for x in block]
                links = links_of_block([x["line"] for x in block], [x["part"] for x in block], [x["side"] for x in block], shingle, similarity)
                yield pd.DataFrame([(hashes[i], hashes[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    needed = F.greatest(F.count("*") / _BLOCK_LINES, F.sum(F.char_length("line")) / _BLOCK_CHARACTERS)
    sizes = members.groupBy("band").agg(F.ceil(needed).cast("int").alias("blocks"))
    dealt = members.join(sizes, "band").withColumn("block", F.expr("int(pmod(xxhash64(hash), blocks))"))
    meeting = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meeting = meeting.groupBy("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    blocks = meeting.agg(F.collect_list(F.struct("hash", "part", "line", (F.col("block") > F.col("other")).cast("int").alias("side"))).alias("lines"))
    return materialize(blocks.select("lines").mapInPandas(compared, "a long, b long"), path)


def _close(pairs: DataFrame, similarity: float) -> DataFrame:
    """The different pairs ``(a, b)`` of ``pairs(a, a_sketch, b, b_sketch)`` that can share enough minima."""
    x = "(a_sketch ^ b_sketch)"
    differing = f"bit_count(({x} | shiftright({x}, 1) | shiftright({x}, 2) | shiftright({x}, 3)) & 1229782938247303441L)"
    return pairs.where(f"{_BANDS * _ROWS} - {differing} >= {_least_equal(similarity)}").select("a", "b").distinct()


def similar_lines(lines: DataFrame, shingle: int, similarity: float, path: str, small_band: int = 16) -> DataFrame:
    """Edges ``(a, b)`` that join the hashes of similar lines of ``lines(hash, line)`` into their components.

    Lines of a band of at most ``small_band`` lines are all compared. In a
    larger one, all are first compared with the line that has most company;
    what that leaves unconnected is compared by rarest shingles.
    """
    signatures = materialize(_signatures(lines, shingle), f"{path}/signatures")
    members = signatures.select("hash", "sketch", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("lines")).where("lines > 1")
    members = materialize(members.join(shared.hint("merge"), "band"), f"{path}/members")

    few = members.where(F.col("lines") <= small_band).select("band", "hash", "sketch")
    pairs = few.toDF("band", "a", "a_sketch").join(few.toDF("band", "b", "b_sketch").hint("merge"), "band").where("a < b").drop("band")
    many = members.where(F.col("lines") > small_band)
    company = many.groupBy("hash").agg(F.sum("lines").alias("company"))
    hubs = many.join(company.hint("merge"), "hash").groupBy("band").agg(F.max(F.struct("company", "hash", "sketch")).alias("hub"))
    stars = many.join(hubs, "band").where("hash != hub.hash").select("hub.hash", "hub.sketch", "hash", "sketch").toDF(*pairs.columns)
    pairs = materialize(_close(pairs.union(stars), similarity), f"{path}/pairs")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("hash")).union(many.select("hash")).distinct()
    texts = _texts(materialize(asked, f"{path}/asked"), lines, f"{path}/texts")
    found = _truly_similar(pairs, texts, shingle, similarity, f"{path}/similar")
    if many.isEmpty():
        return found

    parts = connected_components(lines.sparkSession, found).toDF("hash", "part")
    placed = materialize(many.join(parts, "hash", "left").select("band", "hash", F.coalesce("part", "hash").alias("part")), f"{path}/placed")
    apart = placed.groupBy("band").agg((F.min("part") != F.max("part")).alias("apart")).where("apart").select("band")
    unjoined = placed.join(apart, "band").join(texts.hint("merge"), "hash")
    return found.union(_links_in_blocks(unjoined, shingle, similarity, f"{path}/similar-rest"))


def remove_repeated_lines(docs: DataFrame, *, shingle: int = 8, similarity: float = 0.8, least_characters: int = 20, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every line gone that is similar to an earlier one, and a column ``removed_lines``.

    Lines end at line feeds. Two are linked if the Jaccard similarity of their
    sets of ``shingle`` consecutive characters reaches ``similarity``; of all
    lines linked directly or through others, the first one stays, by key and
    then by place. Lines of fewer than ``least_characters`` characters, in
    which one edit changes most shingles, go only if they are equal; empty
    lines always stay. All rows and other columns stay: a text whose lines all
    went is empty, and null and empty texts are left as they are. Rows are told
    apart even if they share a key or have none; those with a null key come
    last.
    """
    spark, path = docs.sparkSession, fresh_work_path(docs.sparkSession, "lines")
    numbered = numbered_rows(docs.drop("removed_lines"), key, f"{path}/rows")
    lines = _lines(numbered.select("rank", F.col(f"own.`{text}`").alias("text"))).where("line != ''")
    long = lines.select("hash", "line").where(F.char_length("line") >= least_characters)
    parts = connected_components(spark, similar_lines(long, shingle, similarity, f"{path}/similar"))

    firsts = lines.groupBy("hash").agg(F.count("*").alias("times"), F.min(F.struct("rank", "place")).alias("first"))
    classes = firsts.join(parts.withColumnRenamed("node", "hash"), "hash", "left").where("times > 1 or component is not null")
    classes = materialize(classes.select("hash", F.coalesce("component", "hash").alias("component"), "first"), f"{path}/classes")
    remove_own_path(spark, f"{path}/similar")
    kept = classes.groupBy("component").agg(F.min("first").alias("kept"))
    kept = materialize(classes.join(kept.hint("merge"), "component").select("hash", F.col("kept.rank.row").alias("kept_row"), F.col("kept.place").alias("kept_place")), f"{path}/kept")
    extra = lines.select("hash", "rank.row", "place").join(kept.hint("merge"), "hash").where("row != kept_row or place != kept_place")
    gone = extra.groupBy("row").agg(F.collect_set("place").alias("places"))
    rows = numbered.select("own", "rank.row").join(gone, "row", "left")
    rest = F.filter(F.split(F.col(f"own.`{text}`"), "\n"), lambda line, place: ~F.array_contains("places", place))
    left = F.when(F.col("places").isNull(), F.col(f"own.`{text}`")).otherwise(F.array_join(rest, "\n"))
    own = [left.alias(c) if c == text else F.col(f"own.`{c}`") for c in docs.columns if c != "removed_lines"]
    return rows.select(*own, F.coalesce(F.size("places"), F.lit(0)).alias("removed_lines"))
