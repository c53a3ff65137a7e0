"""Connected components of large graphs, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.common import stored


def _nearest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each node ``a``."""
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """node, component_id: the smallest node id reachable over ``links`` (columns a and b).

    Only nodes with a link to another node are returned. Each round points every
    larger neighbour of a node to the node's smallest one, then does the same
    among smaller neighbours, until all edges lead straight to the smallest id.
    That takes few rounds also for long chains. Minima are aggregated before
    the shuffle, and edges of a busy node are split among tasks by the join.
    Links with a null end are left out.
    """
    edges = stored(links.where(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _nearest(both).withColumn("low", F.least("a", "low"))
        large = stored(both.where(F.col("b") > F.col("a")).join(low, "a")
                       .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "large-star")
        small = large.join(_nearest(large), "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("edge")).select("edge.*")
        edges = stored(small.where(F.col("a") != F.col("b")).distinct(), "small-star")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(roots)
