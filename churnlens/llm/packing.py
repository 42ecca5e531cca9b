"""Pack documents into training sequences of a fixed number of tokens.

Documents are turned into token ids and cut only where they exceed a sequence.
A grouping genetic algorithm then fills sequences: a solution is a set of bins,
and crossover injects another parent's well-filled bins whole, removes the bins
that hold the same documents, and puts the documents displaced by that into the
bins they fit best. The pieces are dealt into shards of bounded size, each
evolved on several islands that pass on their best solution, and what lies in
bins that stay unfilled is dealt anew until one shard is left. Joins shuffle
both tables, since compressed files say little about the size of solutions.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.rows import compact_copy
from churnlens.session import fresh_work_path, materialize

#: Where a byte-level vocabulary splits text before merging. The last spaces rule but one needs a look ahead, which slows the
#: whole pattern down, and matters only where white-space characters meet.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
_SPLIT_RUNS = _SPLIT.removesuffix(r"\s+") + r"\s+(?!\S)|\s+"
_SPACE_RUN = re.compile(r"\s\s")


class TextTokens:
    """Token ids of texts as little-endian 32-bit numbers."""

    def __init__(self, rank_file: str) -> None:
        """``rank_file`` lists base64 byte strings with their ranks, which are the ids."""
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.plain, self.runs = (tiktoken.Encoding("tokens", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (_SPLIT, _SPLIT_RUNS))

    def encode(self, text: str) -> bytes:
        encoding = self.runs if _SPACE_RUN.search(text) else self.plain
        return encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


@lru_cache(maxsize=1)
def _text_tokens(rank_file: str) -> TextTokens:
    return TextTokens(rank_file)  # kept for the next tasks of the same Python worker


def token_pieces(docs: DataFrame, rank_file: str, capacity: int = 1024, end_id: int = 2, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, piece, start, length, ids)``: the documents' tokens in pieces of at most ``capacity``.

    A document's ids end in ``end_id``. A longer document is cut into pieces of
    exactly ``capacity`` ids, before which one shorter piece may come. ``ids``
    holds little-endian unsigned 32-bit numbers. A null text counts as empty
    and gives the end alone; repeated rows and rows with a null key are packed
    like others; other columns are ignored.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _text_tokens(rank_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for place, value in enumerate(part["text"]):
                    ids = tokens.encode(value.as_py() or "") + end
                    size = len(ids) // 4
                    first = size % capacity or capacity
                    starts = [0, *range(first, size, capacity)]
                    rows += [(place, n, s, e - s, ids[4 * s : 4 * e]) for n, (s, e) in enumerate(zip(starts, [*starts[1:], size]))]
                place, *columns = zip(*rows)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.record_batch([part["key"].take(pa.array(place)), *map(pa.array, columns, kinds)], ["key", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(cut, f"key {kind}, piece int, start long, length long, ids binary").withColumnRenamed("key", key)


class Packing:
    """Bins of item numbers with their free room."""

    def __init__(self, lengths: np.ndarray, capacity: int) -> None:
        self.lengths, self.capacity = lengths, capacity
        self.bins: list[list[int]] = []
        self.room: list[int] = []

    def best_fit(self, items: list[int]) -> None:
        """Put each item into the fullest bin that has room for it, or into a new one."""
        order = sorted((room, b) for b, room in enumerate(self.room) if room)
        for item in items:
            need = int(self.lengths[item])
            at = bisect_left(order, (need, -1))
            if at == len(order):
                b, room = len(self.bins), self.capacity
                self.bins.append([])
                self.room.append(room)
            else:
                room, b = order.pop(at)
            self.bins[b].append(item)
            self.room[b] = room - need
            if room > need:
                insort(order, (room - need, b))

    def fitness(self) -> tuple[int, float]:
        """Fewer bins are better, then room gathered in few of them."""
        return -len(self.bins), float(np.square(np.asarray(self.room, dtype=np.float64)).sum())

    def crossed(self, other: Packing, rng: np.random.Generator) -> Packing:
        """This packing with some well-filled bins of another in it."""
        full = [b for b, room in enumerate(other.room) if room * 50 <= self.capacity]
        chosen = [b for b in full if rng.random() < 0.5]
        injected = {i for b in chosen for i in other.bins[b]}
        child, displaced = Packing(self.lengths, self.capacity), []
        for b in chosen:
            child.bins.append(list(other.bins[b]))
            child.room.append(other.room[b])
        # Bins with much room are opened as well, so that their items can find better places.
        for items, room in zip(self.bins, self.room):
            if room * 50 > self.capacity or not injected.isdisjoint(items):
                displaced += [i for i in items if i not in injected]
            else:
                child.bins.append(list(items))
                child.room.append(room)
        child.best_fit(sorted(displaced, key=lambda i: -self.lengths[i]))
        return child


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that items of these lengths need.

    For every limit ``a`` up to half a bin: items over ``capacity - a`` share
    with none of at least ``a``, other items over half a bin not with each
    other, and the rest from ``a`` on can use only the latter's room.
    """
    times = np.bincount(lengths, minlength=capacity + 1)
    count, total = np.cumsum(times), np.cumsum(times * np.arange(capacity + 1))
    half, a = capacity // 2, np.arange(1, capacity // 2 + 1)
    alone, paired = count[-1] - count[capacity - a], count[capacity - a] - count[half]
    room = paired * capacity - (total[capacity - a] - total[half])
    small = total[half] - total[a - 1]
    return max(-(-int(total[-1]) // capacity), int((alone + paired + np.maximum(0, -(-(small - room) // capacity))).max()))


def evolve(lengths: np.ndarray, capacity: int, elites: list[np.ndarray], seed: int, population: int = 4, generations: int = 10) -> np.ndarray:
    """The bin number of each item in the best packing found, starting from ``elites`` and best-fit packings.

    Stops as soon as a packing needs no more bins than any can.
    """
    rng, least = np.random.default_rng(seed), least_bins(lengths, capacity)
    people = []
    for elite in elites:
        people.append(Packing(lengths, capacity))
        groups = np.argsort(elite, kind="stable")
        people[-1].bins = [g.tolist() for g in np.split(groups, np.flatnonzero(np.diff(elite[groups])) + 1)]
        people[-1].room = [capacity - int(lengths[b].sum()) for b in people[-1].bins]
    while len(people) < population and not any(len(p.bins) <= least for p in people):
        people.append(Packing(lengths, capacity))
        blur = 1 + rng.random(len(lengths)) * (0.1 * (len(people) - 1))
        people[-1].best_fit(np.argsort(-lengths * blur, kind="stable").tolist())
    for _ in range(generations):
        people.sort(key=Packing.fitness, reverse=True)
        if len(people[0].bins) <= least:
            break
        a, b = rng.choice(min(4, len(people)), 2, replace=False) if len(people) > 1 else (0, 0)
        people[-1] = people[a].crossed(people[b], rng)
    best = max(people, key=Packing.fitness)
    out = np.zeros(len(lengths), dtype=np.int64)
    for b, items in enumerate(best.bins):
        out[items] = b
    return out


def pack(pieces: DataFrame, capacity: int = 1024, *, shard_items: int = 4096, islands: int = 2, migrations: int = 2) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies in as few sequences of ``capacity`` tokens as can be found.

    ``length`` must be from 1 to ``capacity``. Each sequence is filled from
    offset 0 without gaps; sequence ids are arbitrary. All rows and columns
    stay; existing ``sequence_id`` and ``offset`` are replaced. An empty table
    gives an empty result.
    """
    path = fresh_work_path(pieces.sparkSession, "packing")
    kept = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("own"), F.monotonically_increasing_id().alias("item"))
    kept = compact_copy(kept, f"{path}/pieces")
    items = kept.select("item", F.col("own.length").alias("length"))
    placed = [items.where(F.col("length") == capacity).select("item", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    todo, level = items.where(F.col("length") < capacity), 0
    while count := todo.count():
        shards = -(-count // shard_items)
        done = _pack_shards(todo, capacity, shards, level, islands, migrations, f"{path}/{level}")
        left = done.where("not full")
        # Dealing anew pays while it fills more sequences; one shard holds everything that is left.
        final = shards == 1 or left.count() > 0.9 * count
        placed.append((done if final else done.where("full")).select("item", "sequence_id", "offset"))
        if final:
            break
        todo, level = left.select("item", "length"), level + 1
    places = placed[0]
    for more in placed[1:]:
        places = places.union(more)
    return kept.join(places.hint("merge"), "item").select("own.*", "sequence_id", "offset")


def _pack_shards(items: DataFrame, capacity: int, shards: int, level: int, islands: int, migrations: int, path: str) -> DataFrame:
    """One round over all shards: each item with its sequence, its offset there, and whether to keep that sequence."""
    shard = F.expr(f"pmod(xxhash64(item, {level}), {shards})")
    dealt = items.groupBy(shard.alias("shard")).agg(F.sort_array(F.collect_list(F.struct("item", "length"))).alias("items"))
    dealt = materialize(dealt, f"{path}/shards")

    def evolved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                elites = [np.asarray(e) for e in row.elites]
                best = evolve(np.asarray(row.lengths), capacity, elites, seed=hash((level, row.shard, row.island, len(elites))) & 0xFFFFFFFF)
                yield pd.DataFrame({"shard": [row.shard], "island": [row.island], "bins": [int(best.max()) + 1], "elite": [best]})

    lengths = dealt.select("shard", F.col("items.length").alias("lengths"))
    elites = lengths.select("shard", F.array().cast("array<array<long>>").alias("elites"))
    for migration in range(migrations):
        own = lengths.join(elites.hint("merge"), "shard").withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))))
        found = own.repartition("shard", "island").mapInPandas(evolved, "shard long, island int, bins long, elite array<long>")
        found = materialize(found, f"{path}/migration-{migration}")
        # The best solutions of all islands go on to each of them.
        elites = found.groupBy("shard").agg(F.expr("transform(sort_array(collect_list(struct(bins, island, elite))), s -> s.elite)").alias("elites"))

    def laid_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                bins, sizes = np.asarray(row.best), np.asarray(row.lengths)
                order = np.argsort(bins, kind="stable")
                ends = np.cumsum(sizes[order])
                fill = np.bincount(bins, weights=sizes).astype(np.int64)
                offset = ends - sizes[order] - (np.cumsum(fill) - fill)[bins[order]]
                yield pd.DataFrame({
                    "item": np.asarray(row.ids)[order], "length": sizes[order], "offset": offset,
                    "sequence_id": (level << 56) + (row.shard << 16) + bins[order], "full": fill[bins[order]] == capacity,
                })

    best = dealt.join(elites.hint("merge"), "shard").select("shard", F.col("items.item").alias("ids"), F.col("items.length").alias("lengths"), F.col("elites")[0].alias("best"))
    return materialize(best.mapInPandas(laid_out, "item long, length long, offset long, sequence_id long, full boolean"), f"{path}/placed")
