"""Exact top-k inner-product search by block-at-a-time pruning.

Vectors are ordered so that similar ones lie together and cut into blocks that
keep a forward index (ids and components) and, per component, the largest and
smallest value. For a query, the sum of the components' best possible products
bounds the score of everything in a block. Blocks are scored in descending
order of that bound until it falls below the query's k-th score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import fresh_work_path, materialize

_BLOCK, _RANGE, _QUERIES = 64, 4096, 1024  # vectors in a block, vectors in an index row, queries in a query row
_PACKED = "ids binary, vectors binary"


def _packed(rows: int):
    """A map function that packs ``(id, vector)`` rows into rows of at most ``rows`` vectors of equal length."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), rows):
                part = batch.iloc[at : at + rows]
                width = max(map(len, part["vector"]))
                vectors = np.zeros((len(part), width), dtype=np.float64)
                for row, vector in zip(vectors, part["vector"]):
                    row[: len(vector)] = vector
                yield pd.DataFrame({"ids": [part["id"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()]})

    return pack


def _unpacked(row) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row.ids, dtype=np.int64)
    return ids, np.frombuffer(row.vectors, dtype=np.float64).reshape(len(ids), -1)


class _Best:
    """The k best (score, id) of each query of one query row."""

    def __init__(self, ids: np.ndarray, k: int) -> None:
        self.ids = ids
        self.scores, self.found = np.full((len(ids), k), -np.inf), np.full((len(ids), k), np.iinfo(np.int64).max)

    def offer(self, q: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.scores[q], scores)), np.concatenate((self.found[q], ids))
        best = np.lexsort((ids, -scores))[: self.scores.shape[1]]
        self.scores[q], self.found[q] = scores[best], ids[best]


def search_range(ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray, best: _Best) -> int:
    """Offer to ``best`` what one index row holds for each query; returns the number of blocks scored."""
    width = max(vectors.shape[1], queries.shape[1])
    vectors, queries = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (vectors, queries))
    starts = np.arange(0, len(ids), _BLOCK)
    high, low, first = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts), np.minimum.reduceat(ids, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    scored = 0
    for q, order in enumerate(np.argsort(-bounds, axis=1)):
        for block in order:
            bound, kth = bounds[q, block], best.scores[q, -1]
            if bound < kth:
                break
            if bound == kth and first[block] > best.found[q, -1]:
                continue
            own = slice(starts[block], starts[block] + _BLOCK)
            scores, other = vectors[own] @ queries[q], ids[own] != best.ids[q]
            better = other & (scores >= kth)
            if better.any():
                best.offer(q, scores[better], ids[own][better])
            scored += 1
    return scored


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` vectors with the highest inner product for each query, itself excluded.

    Both tables hold ``id`` (long) and ``vector`` (array of doubles with
    integer values, so that sums are exact up to 2**53). Equal scores are
    ranked by smaller id; fewer than ``k`` rows come back if there are fewer
    vectors. Rows whose id or vector is null, or whose vector is empty or holds a null or
    non-finite component, take no part; shorter vectors count as ending in zeros. Repeated rows
    are repeated candidates, but an id is asked for once, with the greatest of its vectors.
    """
    spark = vectors.sparkSession
    path = fresh_work_path(spark, "topk")
    usable = F.expr("id is not null and vector is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    # Signs of the first components group vectors that point the same way; the id splits a group of any size.
    lean = F.expr("aggregate(slice(vector, 1, 12), 0, (code, x) -> code * 2 + if(x > 0, 1, 0))")
    chosen = vectors.where(F.coalesce(usable, F.lit(False))).select("id", "vector", lean.alias("lean"))
    ordered = chosen.repartitionByRange("lean", "id").sortWithinPartitions("lean", "id").select("id", "vector")
    index = materialize(ordered.mapInPandas(_packed(_RANGE), _PACKED), f"{path}/index")
    asked = queries.where(F.coalesce(usable, F.lit(False))).groupBy("id").agg(F.max("vector").alias("vector"))
    asked = materialize(asked.mapInPandas(_packed(_QUERIES), _PACKED).withColumn("part", F.monotonically_increasing_id()), f"{path}/queries")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[int, tuple[_Best, np.ndarray]] = {}  # k-th scores found so far prune the rows that follow
        for batch in batches:
            for row in batch.itertuples():
                if row.part not in known:
                    ids, own = _unpacked(row._replace(ids=row.query_ids, vectors=row.query_vectors))
                    known[row.part] = _Best(ids, k), own
                best, own = known[row.part]
                search_range(*_unpacked(row), own, best)
        for best, _ in known.values():
            q, place = np.nonzero(np.isfinite(best.scores))
            yield pd.DataFrame({"query_id": best.ids[q], "vec_id": best.found[q, place], "score": best.scores[q, place].astype(np.int64)})

    # Query rows against index rows: each pair is thousands of vectors against a thousand queries.
    pairs = index.crossJoin(asked.withColumnsRenamed({"ids": "query_ids", "vectors": "query_vectors"}))
    found = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)")).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
