"""Connected components of an edge table with DataFrame operations only.

Every round maps each node to the smallest node beside it under an order that
changes from round to round, and joins the edges with that map, which at least
halves the nodes left in expectation. Minima are combined before the shuffle,
so a node with very many neighbours costs no more than others. Each round's
map is written to the shared work folder: lost executors cost a re-read, and
plans stay short. Large maps are joined by a shuffle, since Spark would judge
them by their compressed files and send them whole through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import fresh_work_path, materialize

#: Nodes whose map a join may send whole to every executor.
_NODES_TO_BROADCAST = 100_000


def _order(round_number: int) -> int:
    """A signed 64-bit pattern; XOR with it reorders the nodes for one round."""
    value = (round_number * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF
    return value - (1 << 64) if value >> 63 else value


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)`` (both long).

    ``component`` is one of the component's nodes. Self-loops, repeated edges
    and edges with a null end are ignored, and nodes without another edge do
    not appear; an empty edge table gives an empty result.
    """
    path = fresh_work_path(spark, "components")
    left = materialize(edges.select("a", "b").where("a <> b").distinct(), f"{path}/edges-0")
    maps: list[DataFrame] = []
    while not left.isEmpty():
        order = _order(len(maps) + 1)
        ends = left.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        least = ends.groupBy(F.col("e.a").alias("node")).agg(F.min(F.col("e.b").bitwiseXOR(F.lit(order))).alias("least"))
        parent = least.select("node", F.least("least", F.col("node").bitwiseXOR(F.lit(order))).bitwiseXOR(F.lit(order)).alias("parent"))
        parent = materialize(parent, f"{path}/map-{len(maps)}")
        parent = parent.hint("merge") if parent.count() > _NODES_TO_BROADCAST else parent
        maps.append(parent)
        moved = (
            left.join(parent.toDF("a", "a_parent"), "a")
            .join(parent.toDF("b", "b_parent"), "b")
            .where("a_parent <> b_parent")
            .select(F.least("a_parent", "b_parent").alias("a"), F.greatest("a_parent", "b_parent").alias("b"))
            .distinct()
        )
        left = materialize(moved, f"{path}/edges-{len(maps)}")
    if not maps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = maps[-1].toDF("node", "component")
    for earlier in reversed(maps[:-1]):
        later = found.toDF("parent", "component")
        found = earlier.join(later, "parent", "left").select("node", F.coalesce("component", "parent").alias("component"))
    return found
