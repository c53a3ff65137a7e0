"""Products that customers buy one after another."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longer than any sequence of shopping days.
LONGEST = 1_000_000


def purchase_sequences(facts: DataFrame, min_support: float = 0.1) -> DataFrame:
    """Sequences of two or more products that at least ``min_support`` of all customers bought in that order.

    Each product must be bought on a later day than the one before; other purchases may lie between.
    ``customers`` counts those who did, and ``confidence`` is their share of the customers who follow
    the sequence without its last product. Sales without a date or a customer (id 0) are left out.
    """
    bought = facts.where("order_date IS NOT NULL AND customer_id IS NOT NULL AND customer_id <> 0")
    days = bought.groupBy("customer_id", "order_date").agg(F.sort_array(F.collect_set("product_id")).alias("items"))
    histories = (days.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("order_date", "items"))).alias("days"))
                 .select(F.col("days.items").alias("sequence"))).persist()
    customers = histories.count()
    least = max(1, -(-Fraction(str(min_support)) * customers // 1))
    # Half a customer less keeps the limit exact when it is turned into a share and back.
    search = PrefixSpan(minSupport=(float(least) - 0.5) / max(1, customers), maxPatternLength=LONGEST)
    patterns = (search.findFrequentSequentialPatterns(histories)
                .where(F.forall("sequence", lambda items: F.size(items) == 1))
                .select(F.flatten("sequence").alias("products"), F.col("freq").alias("customers")))
    histories.unpersist()
    before = patterns.select(F.col("products").alias("_before"), F.col("customers").alias("_followed"))
    start = F.slice("products", 1, F.size("products") - 1)
    return (patterns.where(F.size("products") > 1).withColumn("_before", start).join(before, "_before")
            .select("products", "customers", (F.col("customers") / F.col("_followed")).alias("confidence")))
