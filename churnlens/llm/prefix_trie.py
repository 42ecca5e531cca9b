"""The trie of conversations that begin alike, with totals of every subtree.

Conversations share a node for as long as their turns are equal. Totals come
from parallel tree contraction. Each round first rakes: leaves give their
totals to their parents and go. Then it compresses: in chains of nodes with
one child, nodes without neighbours among the removed are cut out, and their
child goes to their parent. Deep and wide trees alike shrink by a part every
round. Afterwards the nodes cut out get their totals back from the child that
they had, last round first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import fresh_work_path, materialize, remove_own_path

_NODE = ["depth", "one", "two"]
_PIECE = 1 << 20


def _running(turns: DataFrame, total, **values: Column) -> DataFrame:
    """``turns`` with running totals within each conversation, in order of part, turn and content.

    The turns of a long conversation lie in several parts. Each part is summed
    by itself; what lies before it is added for conversations of several parts
    only, of which there are fewer than parts.
    """
    within = Window.partitionBy("part", "conv").orderBy("turn", "first", "second").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = turns.groupBy("conv", "part").agg(*(total(v).alias(f"{k}_before") for k, v in values.items()))
    parts = sums.withColumn("parts", F.count("*").over(Window.partitionBy("conv"))).where("parts > 1").drop("parts")
    parts = parts.select("conv", "part", *(total(f"{k}_before").over(before).alias(f"{k}_before") for k in values))
    own = turns.withColumns({k: total(v).over(within) for k, v in values.items()}).join(F.broadcast(parts), ["conv", "part"], "left")
    joined = {k: F.coalesce(F.col(k) + F.col(f"{k}_before") if total is F.sum else F.col(k).bitwiseXOR(F.col(f"{k}_before")), F.col(k)) for k in values}
    return own.withColumns(joined).drop(*(f"{k}_before" for k in values))


def _prefixes(turns: DataFrame, path: str) -> DataFrame:
    """``(conv, depth, one, two, above_one, above_two, bytes)``: 128 bits that name the turns up to each turn, and those before it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = turns.select("conv", "turn", F.xxhash64(role, text).alias("first"), F.xxhash64(F.lit(1), text, role).alias("second"), F.octet_length(text).cast("long").alias("bytes"))
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = content.repartitionByRange(tasks, "conv", "turn", "first", "second").withColumn("part", F.spark_partition_id())
    placed = materialize(_running(materialize(parts, f"{path}/parts"), F.sum, depth=F.lit(1)), f"{path}/placed")
    own = {"own_one": F.xxhash64("depth", "first", "second"), "own_two": F.xxhash64("second", "depth", "first")}
    named = _running(placed.withColumns(own), F.bit_xor, one=F.col("own_one"), two=F.col("own_two"))
    above = [F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(f"above_{k}") for k in ("one", "two")]
    return materialize(named.select("conv", "depth", "one", "two", *above, "bytes"), f"{path}/prefixes")


def _joined_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sorted ids of each node of one task as comma-joined pieces of bounded length."""
    node, ids, length = None, [], 0

    def piece() -> pd.DataFrame:
        return pd.DataFrame([(*node, ids[0], ",".join(map(str, ids)))], columns=[*_NODE, "conv", "ids"])

    for batch in batches:
        out = []
        for *key, conv in batch[[*_NODE, "conv"]].itertuples(index=False):
            if ids and (key != node or length > _PIECE):
                out.append(piece())
                ids, length = [], 0
            node, length = key, length + 20
            ids.append(conv)
        if out:
            yield pd.concat(out)
    if ids:
        yield piece()


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SHA-256 digest of each node's pieces, which come in order."""
    node, digest = None, None
    for batch in batches:
        out = []
        for *key, ids in batch[[*_NODE, "ids"]].itertuples(index=False):
            if key == node:
                digest.update(b",")
            else:
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(out, columns=[*_NODE, "ends_sha256"]).astype({"ends_sha256": "str"} | dict.fromkeys(_NODE, "int64"))
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*_NODE, "ends_sha256"])


def _ending_digests(ends: DataFrame) -> DataFrame:
    """``(depth, one, two, ends_sha256)`` of the conversations ``ends(depth, one, two, conv)``; those of one node may lie in many tasks."""
    ids = ends.repartitionByRange(*_NODE, "conv").sortWithinPartitions(*_NODE, "conv").mapInPandas(_joined_ids, "depth long, one long, two long, conv long, ids string")
    return ids.repartition(*_NODE).sortWithinPartitions(*_NODE, "conv").mapInPandas(_digests, "depth long, one long, two long, ends_sha256 string")


def subtree_totals(nodes: DataFrame, values: list[str], path: str) -> DataFrame:
    """``(id, *values)``: the sums of ``values`` over the subtree of every node of ``nodes(id, parent, *values)``.

    ``parent`` is null for the root. ``id`` and ``parent`` are of any one type that can be joined on.
    """
    spark = nodes.sparkSession
    # What a node hands to its parent beside its own total, for the nodes cut out between them.
    left = nodes.select("id", "parent", *values, *(F.lit(0).cast("long").alias(f"{v}_between") for v in values))
    leaves, cuts, step = [], [], 0
    while True:
        children = left.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("children"))
        marked = materialize(left.join(children, "id", "left"), f"{path}/marked-{step}")
        leaves.append(marked.where("children is null").select("id", *values))
        inner = marked.where("children is not null")
        if inner.isEmpty():
            break
        raked = marked.where("children is null").groupBy(F.col("parent").alias("id"))
        raked = raked.agg(F.count("*").alias("gone"), *(F.sum(F.col(v) + F.col(f"{v}_between")).alias(f"{v}_gain") for v in values))
        grown = {v: F.col(v) + F.coalesce(f"{v}_gain", F.lit(0)) for v in values}
        inner = inner.join(raked, "id", "left").withColumns(grown | {"children": F.col("children") - F.coalesce("gone", F.lit(0))})
        inner = materialize(inner.select("id", "parent", "children", *values, *(f"{v}_between" for v in values)), f"{path}/raked-{step}")

        chain = inner.where("children = 1 and parent is not null").drop("children")
        chain = chain.select(*(F.col(c).alias(f"cut_{c}") for c in chain.columns))
        rank = [F.xxhash64(F.lit(step), c) for c in ("cut_id", "cut_parent", "id")]
        linked = inner.join(chain, (F.col("parent") == F.col("cut_id")) & (rank[0] < rank[1]) & (rank[0] < rank[2]), "left")
        linked = materialize(linked, f"{path}/linked-{step}")
        cut = linked.where("cut_id is not null")
        cuts.append(cut.select(F.col("cut_id"), "id", *(F.expr(f"cut_{v} + {v}_between").alias(f"{v}_more") for v in values)))
        between = [F.expr(f"{v}_between + coalesce(cut_{v} + cut_{v}_between, 0)").alias(f"{v}_between") for v in values]
        left = linked.join(cut.select(F.col("cut_id").alias("id")), "id", "left_anti").select("id", F.coalesce("cut_parent", "parent").alias("parent"), *values, *between)
        step += 1

    known = leaves[-1]
    for step in reversed(range(len(cuts))):
        again = cuts[step].join(known, "id").select(F.col("cut_id").alias("id"), *(F.expr(f"{v} + {v}_more").alias(v) for v in values))
        known = materialize(known.union(again).union(leaves[step]), f"{path}/known-{step}")
        for name in ("marked", "raked", "linked"):
            remove_own_path(spark, f"{path}/{name}-{step}")
        remove_own_path(spark, f"{path}/known-{step + 1}")
    return known


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of ``turns(conv_id, turn, role, text)``, a row per node.

    A node at depth d stands for d turns, equal in role and text, that one or
    more conversations begin with; the root has depth 0. ``conversations``
    may add the ids of conversations without turns. Returned are ``conv_id``,
    the smallest conversation of the node, which names it together with
    ``depth``; ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``
    and ``saved_tokens``, summed over its subtree, where a node saves the
    UTF-8 bytes of its last text once for each conversation but one; and
    ``ends_sha256`` of the comma-joined ids of the conversations that end
    there.

    Turns are taken in order of ``turn``, null first; of equal ones, in a fixed
    order of their content. A null role or text is an empty one. Rows without
    a ``conv_id`` take no part, repeated rows are turns of their own, other
    columns are ignored, and an empty table gives an empty result.
    """
    spark = turns.sparkSession
    path = fresh_work_path(spark, "prefix-trie")
    turns = turns.select(F.col("conv_id").cast("long").alias("conv"), "turn", "role", "text").where("conv is not null")
    prefixes = _prefixes(turns, path)

    last = prefixes.groupBy("conv").agg(F.max(F.struct(*_NODE)).alias("last")).select("conv", "last.*")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv")).where("conv is not null").distinct()
        last = last.join(ids, "conv", "full")
    ends = materialize(last.select("conv", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in _NODE)), f"{path}/ends")
    root = ends.agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs")).where("n_convs > 0").first()
    root_id = root.conv if root else None

    shared = prefixes.groupBy(*_NODE).agg(F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"), F.min("above_one").alias("above_one"), F.min("above_two").alias("above_two"))
    shared = materialize(shared, f"{path}/nodes")
    above = shared.select((F.col("depth") + 1).alias("depth"), F.col("one").alias("above_one"), F.col("two").alias("above_two"), F.col("conv").alias("parent_conv"))
    below = shared.where("depth > 1").join(above, ["depth", "above_one", "above_two"]).select(*_NODE, "conv", "n_convs", "bytes", "parent_conv")
    tops = shared.where("depth = 1").select(*_NODE, "conv", "n_convs", "bytes", F.lit(root_id).cast("long").alias("parent_conv"))
    top = spark.createDataFrame([(0, 0, 0, root.conv, root.n_convs, 0, None)] if root else [], below.schema)
    nodes = materialize(below.unionByName(tops).unionByName(top), f"{path}/tree")

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv").alias("conv")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["depth", "conv"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = materialize(nodes.join(_ending_digests(ends), _NODE, "left"), f"{path}/counted")
    parent = F.when(F.col("depth") > 0, F.struct((F.col("depth") - 1).alias("depth"), F.col("parent_conv").alias("conv")))
    tree = nodes.select(F.struct("depth", "conv").alias("id"), parent.alias("parent"), F.expr("bigint(n_children = 0)").alias("n_leaves"), F.expr("(n_convs - 1) * bytes").alias("saved_tokens"))
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"], f"{path}/totals").select("id.*", "n_leaves", "saved_tokens")
    return nodes.join(totals, ["depth", "conv"]).select(
        F.col("conv").alias("conv_id"),
        "depth",
        F.col("parent_conv").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
