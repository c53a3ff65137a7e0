"""The tree of conversation beginnings, built from its leaves by peeling off one turn at a time.

Each conversation is a path of turn digests. Work starts at the greatest depth: equal
paths of that length are one node. Then every node loses its last turn and joins the
conversations that end one turn earlier, and equal paths are grouped again, down to the
root. Each step finds the nodes of a depth and adds up the subtrees below them at once;
its result is stored, so a lost executor costs at most the tasks of one depth.

Texts are never shuffled, and all sums are aggregated before each shuffle, so a first
turn that a third of all conversations share is one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.common import stored
from martflow.session import run_dir

# A turn's part of a path: the MD5 digest of role and text in hexadecimal, then the text's size in decimal digits.
DIGEST, SIZE = 32, 12
TURN = DIGEST + SIZE
# Nodes with more children than 1 / WIDE_SHARE of all nodes are at most WIDE_SHARE many.
WIDE_SHARE = 100_000
WIDE_LEAST = 1_000


def _turn(role: Column, text: Column) -> Column:
    """A turn as part of a path."""
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text))
    return F.concat(digest, F.lpad(F.octet_length(text).cast("string"), SIZE, "0"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, path and depth of every conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    steps = turns.where("conv_id IS NOT NULL").select("conv_id", F.struct("turn", _turn(role, text).alias("step")).alias("turn"))
    if conversations is not None:
        steps = steps.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id"), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("turn"))
    paths = steps.groupBy("conv_id").agg(ordered.alias("turns"))
    return paths.select("conv_id", F.array_join("turns.step", "").alias("path"), F.size("turns").alias("depth"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree's nodes, and for each conversation the node at which it ends.

    ``turns`` has the columns conv_id, turn, role and text; turns are ordered by ``turn``,
    nulls first, ties by digest. A null role or text is an empty one. ``conversations``
    (conv_id) names conversations that may have no turn at all; those end at the root. Rows
    without conv_id belong to no conversation and are left out. Other columns play no part.

    Every different sequence of first turns is a node. Columns of the nodes:

    * node, parent: digests of the node's path and of its parent's (root: null); depth
    * conv_id, parent_conv_id: the smallest conversation that passes through the node and through its parent
    * n_convs, n_children: conversations that pass through it, and nodes right below it
    * n_leaves: nodes without children in its subtree, which includes the node itself
    * saved_tokens: bytes of text that sharing saves in its subtree, where each node stores its last text once

    The second table has the columns node and conv_id.
    """
    spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "prefix-tree")
    conversation_paths(turns, conversations).write.partitionBy("depth").parquet(f"{folder}/ends")
    ends = spark.read.schema("conv_id long, path string, depth int").parquet(f"{folder}/ends")
    deepest = ends.agg(F.max("depth")).first()[0]
    columns = "path string, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    above = spark.createDataFrame([], columns)
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        ended = ends.where(F.col("depth") == depth).selectExpr(
            "path", "conv_id", "1L AS n_convs", "0L AS n_children", "0L AS n_leaves", "0L AS saved_tokens")
        peeled = above.withColumns({"path": F.left("path", F.lit(depth * TURN)), "n_children": F.lit(1).cast("long")})
        nodes = ended.unionByName(peeled).groupBy("path").agg(
            F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
        last_bytes = F.coalesce(F.right("path", F.lit(SIZE)).try_cast("long"), F.lit(0))
        (nodes.withColumns({"n_leaves": F.greatest("n_leaves", F.lit(1)),
                            "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * last_bytes})
         .write.parquet(f"{folder}/nodes/depth={depth}"))
        above = spark.read.schema(columns).parquet(f"{folder}/nodes/depth={depth}")
    if deepest is None:
        found = above.withColumn("depth", F.lit(0))
    else:
        found = spark.read.schema(columns + ", depth int").parquet(f"{folder}/nodes")
    parent = F.when(F.col("depth") > 0, F.md5(F.expr(f"left(path, (depth - 1) * {TURN})")))
    nodes = found.withColumns({"node": F.md5("path"), "parent": parent}).drop("path")
    return _with_parents(nodes), ends.select(F.md5("path").alias("node"), "conv_id")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with parent_conv_id. Parents of very many nodes are broadcast, so their children stay where they are."""
    names = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    limit = max(WIDE_LEAST, nodes.count() // WIDE_SHARE)
    wide = F.broadcast(names.where(F.col("n_children") > limit).drop("n_children"))
    others = nodes.join(wide, "parent", "left_anti").join(names.drop("n_children"), "parent", "left")
    return nodes.join(wide, "parent").unionByName(others)


def end_digests(ends: DataFrame) -> DataFrame:
    """node, ends_sha256: SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas.

    A digest must be computed in order, so one task goes through all ids of a node. It
    reads them as joined text in pieces of up to 4,096 ids, made by many tasks, and holds one piece at a time.
    """
    pieces = ends.groupBy("node", F.shiftright("conv_id", 12).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = digest = None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name == node:
                    digest.update(b"," + ids.encode())
                else:
                    if digest:
                        done.append((node, digest.hexdigest()))
                    node, digest = name, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), ["node", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    ordered = stored(pieces, "end-ids").repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
    return ordered.mapInArrow(run, "node string, ends_sha256 string")
