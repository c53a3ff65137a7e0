"""Near-duplicate embedding vectors, found through a pivot-permutation index.

A bounded set of reference vectors that lie apart from each other serves as
pivots. Every vector is described by its nearest pivots in order; close vectors
see the same pivots first. Inverted lists, one for each two pivots, bring together
the vectors that share at least two. Within a list the shared pivots are
counted and the cosine is computed in double precision.

Equal vectors are one entry with a weight. Long lists are cut into blocks that are
compared block by block in separate tasks, and a task returns one row per
vector, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.common import join_groups, join_side, stored
from martflow.llm.components import connected_components

# The pivots are picked from this many vectors, the ones with the smallest hashes.
PIVOT_SAMPLE = 4_096
# One pivot for so many vectors, between these limits: more pivots make shorter lists.
PIVOT_ROWS = 50
LEAST_PIVOTS, MOST_PIVOTS = 256, 1_024
PIVOTS_APART = 0.7
# Pivots that describe a vector. With five, at least 95% of the pairs just above a cosine of 0.95 share two of them.
NEAREST = 5
BLOCK_ROWS = 1_024


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    """Vectors of length one, as rows; shorter ones are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == size).all():
        rows = values.reshape(-1, size)
    else:
        rows = np.zeros((len(lengths), size))
        rows[np.repeat(np.arange(len(lengths)), lengths), np.concatenate([np.arange(n) for n in lengths])] = values
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, size: int) -> np.ndarray:
    """Some of the sampled vectors, no two with a cosine of ``PIVOTS_APART`` or more."""
    most = min(MOST_PIVOTS, max(LEAST_PIVOTS, vectors.count() // PIVOT_ROWS))
    sample = vectors.orderBy("h1", "h2").limit(PIVOT_SAMPLE).select("vector").toArrow().column(0).combine_chunks()
    chosen = np.zeros((0, size))
    for row in _matrix(sample, size) if len(sample) else ():
        if len(chosen) < most and (chosen @ row < PIVOTS_APART).all():
            chosen = np.vstack([chosen, row])
    return chosen


def _components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the smallest row number reachable."""
    labels, n = np.arange(len(linked)), len(linked)
    while True:
        near = np.where(linked, labels, n).min(axis=1)
        new = np.minimum(labels, near)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def _compare(rows: pa.Table, size: int, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, number of vectors linked and the smallest id linked, for the members of one pair of blocks."""
    ids, weights = rows["id"].to_numpy(), rows["weight"].to_numpy()
    low, high, side = rows["low"][0].as_py(), rows["high"][0].as_py(), rows["side"].to_numpy()
    unit = _matrix(rows["vector"].combine_chunks(), size)
    near = np.stack(rows["pivots"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1), axis=0)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    if side[0] >= 0:  # two blocks: pairs within one of them are another task's
        linked &= side[:, None] != side[None, :]
    # A pair that shares more than two pivots belongs to the list of its two smallest ones.
    for a in near.T:
        earlier = (a < high) & (a != low)
        for b in near.T:
            linked &= ~(earlier[:, None] & (a[:, None] == b[None, :]))
    return ids, linked @ weights, ids[_components(linked)]


def _in_lists(index: DataFrame, size: int, least: float) -> DataFrame:
    """id, n and b: the links found in each task, for every vector with any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(group: list[pa.RecordBatch]) -> pa.RecordBatch:
            ids, n, b = _compare(pa.Table.from_batches(group), size, least)
            found = n > 0
            return pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (ids, n, b)], ["id", "n", "b"])

        group: list[pa.RecordBatch] = []
        current = None
        for batch in batches:
            tasks = batch.column("task").to_numpy()
            cuts = [0, *(np.flatnonzero(tasks[1:] != tasks[:-1]) + 1), len(tasks)]
            for start, end in zip(cuts, cuts[1:]):
                if start < end and tasks[start] != current:
                    if sum(b.num_rows for b in group) > 1:
                        yield result(group)
                    group, current = [], tasks[start]
                group.append(batch.slice(start, end - start))
        if sum(b.num_rows for b in group) > 1:
            yield result(group)

    return (index.repartition("task").sortWithinPartitions("task", "id").mapInArrow(run, "id long, n long, b long"))


def near_vectors(table: DataFrame, least: float = 0.95, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """vec_id, n_links and component_id of every row.

    n_links counts the other vectors with a cosine of at least ``least``;
    component_id is the smallest id reachable over such links, itself included.
    Vectors that are null, zero or hold null or non-finite components link with
    nothing. A row without id is returned without component and links with nothing.
    """
    vector = F.col(vector_column)
    rows = table.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"),
                        (_usable(vector) & F.col(id_column).isNotNull()).alias("usable"),
                        F.xxhash64(vector).alias("h1"), F.xxhash64(F.lit(1), vector).alias("h2"))
    entries = stored(rows.where("usable").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight"), F.any_value("vector").alias("vector")), "vectors")
    size = entries.agg(F.max(F.size("vector"))).first()[0] or 1
    pivots = choose_pivots(entries, size)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                closeness = _matrix(batch.column("vector"), size) @ pivots.T
                order = np.argsort(-closeness, axis=1, kind="stable")[:, :NEAREST].astype(np.int32)
                flat = pa.FixedSizeListArray.from_arrays(pa.array(np.sort(order, axis=1).ravel()), order.shape[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, flat.cast(pa.list_(pa.int32()))],
                                                 ["id", "weight", "vector", "pivots"])

    near = stored(entries.select("id", "weight", "vector").mapInArrow(
        describe, entries.select("id", "weight", "vector", F.array(F.lit(0)).alias("pivots")).schema), "pivot-orders")
    depth = min(NEAREST, len(pivots))
    if depth > 1:
        lists = F.array(*[F.struct(F.col("pivots")[a].alias("low"), F.col("pivots")[b].alias("high"))
                          for a, b in combinations(range(depth), 2)])
    else:  # all vectors point the same way: one list holds them all
        lists = F.array(F.struct(F.lit(-1).alias("low"), F.lit(-1).alias("high")))
    listed = near.select("*", F.explode(lists).alias("list")).select("*", "list.low", "list.high").drop("list")
    blocks = stored(listed.groupBy("low", "high").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"),
                                                      F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "lists")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    partner = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    index = (listed.join(join_side(blocks), ["low", "high"]).withColumn("block", block).withColumn("partner", partner)
             .select("id", "weight", "vector", "pivots", "low", "high",
                     F.when(F.col("block") == F.col("partner"), -1).when(F.col("block") > F.col("partner"), 1)
                     .otherwise(0).alias("side"),
                     F.xxhash64("low", "high", F.least("block", "partner"), F.greatest("block", "partner")).alias("task")))
    found = stored(_in_lists(index, size, least), "vector-links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(found.select(F.col("id").alias("a"), "b"))
    labels = stored(entries.join(counts, "id", "left").join(components, entries["id"] == components["node"], "left").select(
        "h1", "h2", "weight", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")), "vector-labels")
    keys = stored(rows.select("vec_id", "usable", "h1", "h2"), "vector-keys")
    linked = join_groups(keys.where("usable"), labels, ["h1", "h2"], "weight").select("vec_id", "n_links", "component_id")
    return linked.unionByName(keys.where("NOT usable").selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id"))
