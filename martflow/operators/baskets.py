"""Market-basket analysis: frequent itemsets, association rules and co-purchase clusters.

A basket is the set of distinct products of one order; its size is bounded by
the product catalogue, so collecting it per order is safe. Itemsets and rules
come from Spark ML's parallel FP-growth; clusters are connected components of
the co-purchase graph, found by iterated min-label propagation with DataFrame
joins and a reliable checkpoint every round to keep the lineage short.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.keys import BROADCAST_ROWS, has_at_most
from martflow.operators.reports import product_affinity
from martflow.session import shared_dir


def baskets(facts: DataFrame) -> DataFrame:
    """One row per order: its distinct product ids, ascending."""
    return (facts.where(F.col("product_id").isNotNull()).groupBy("order_id")
            .agg(F.array_sort(F.collect_set("product_id")).alias("items")))


def _model(facts: DataFrame, min_support: float, min_confidence: float):
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence)
    return fp.fit(baskets(facts))


def frequent_itemsets(facts: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Every product set contained in at least ceil(min_support x orders) baskets."""
    sets = _model(facts, min_support, 1.0).freqItemsets
    return sets.select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                       F.col("freq").alias("orders"))


def association_rules(facts: DataFrame, min_support: float = 0.001, min_confidence: float = 0.3) -> DataFrame:
    """Rules 'antecedent -> one product' from the frequent sets, with support, confidence and lift."""
    rules = _model(facts, min_support, min_confidence).associationRules
    return rules.select(F.array_sort("antecedent").alias("antecedent"),
                        F.col("consequent")[0].alias("consequent"),
                        F.col("support").cast("double").alias("support"),
                        F.col("confidence").cast("double").alias("confidence"),
                        F.col("lift").cast("double").alias("lift"))


def co_purchase_components(facts: DataFrame, min_orders: int = 20) -> DataFrame:
    """Connected components of the graph joining products bought together in >= min_orders orders.

    Each round every product takes the smallest label among itself and its
    neighbours, then the label of its label (pointer jumping, which shortens
    long chains). Labels only decrease and stay inside the component, so the
    loop ends when no label changes and every product holds the smallest id of
    its component. The labels are checkpointed each round.
    """
    shared_dir(facts.sparkSession)  # the checkpoints below go to the shared checkpoint folder
    pairs = product_affinity(facts).where(F.col("purchase_count") >= min_orders)
    edges = (pairs.select(F.col("product1").alias("src"), F.col("product2").alias("dst"))
             .union(pairs.select(F.col("product2").alias("src"), F.col("product1").alias("dst")))
             .checkpoint())
    labels = edges.select(F.col("src").alias("product_id")).distinct() \
        .withColumn("component_id", F.col("product_id")).checkpoint()
    # One label per product: when the vertex set is within the broadcast bound,
    # a busy product's many edges meet its label map-side instead of in one task.
    small = has_at_most(labels, BROADCAST_ROWS)
    while True:
        side = labels.withColumnRenamed("product_id", "src")
        offers = (edges.join(F.broadcast(side) if small else side, "src")
                  .select(F.col("dst").alias("product_id"), "component_id"))
        nearest = labels.union(offers).groupBy("product_id").agg(F.min("component_id").alias("component_id"))
        hop = nearest.select(F.col("product_id").alias("component_id"), F.col("component_id").alias("_hop"))
        updated = (nearest.join(hop, "component_id", "left")
                   .select("product_id", F.least("component_id", F.coalesce("_hop", "component_id"))
                           .alias("component_id"))).checkpoint()
        changed = (updated.join(labels.withColumnRenamed("component_id", "_old"), "product_id")
                   .where(F.col("component_id") < F.col("_old")).limit(1).count())
        labels = updated
        if changed == 0:
            break
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("product_id", "component_id", "component_size")
