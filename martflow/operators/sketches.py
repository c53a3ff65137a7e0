"""Approximate aggregates over the fact table, computed with mergeable sketches.

Every sketch is built per task and merged in the shuffle (partial aggregation),
so no group is ever materialised in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# HyperLogLog size: 2^14 registers, about 0.8% relative standard error. Small
# groups stay in the sketch's exact list mode.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_store(facts: DataFrame) -> DataFrame:
    """Estimated distinct customers (customer 0 = none recorded, not counted) per store and year."""
    customer = F.when(F.col("customer_id") != 0, F.col("customer_id"))
    return (facts.where(F.col("order_date").isNotNull())
            .groupBy("store_id", F.year("order_date").alias("year"))
            .agg(F.hll_sketch_agg(customer, HLL_LG_K).alias("_sketch"))
            .select("store_id", "year",
                    F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0)).cast("double")
                    .alias("customers_estimate")))


def approx_sale_quantiles_by_store(facts: DataFrame) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of line sale amounts per store."""
    q = F.percentile_approx("total_sale", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (facts.where(F.col("total_sale").isNotNull()).groupBy("store_id").agg(q.alias("_q"))
            .select("store_id", *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                                  for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_top_products(facts: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of the fact rows, with their row counts.

    The per-product counts come from a partially aggregated group-by, which is
    exact and as cheap as a sketch because the product catalogue is bounded;
    the share threshold is a window over that small per-product result.
    """
    counts = facts.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = F.sum("lines_estimate").over(Window.partitionBy())
    return (counts.withColumn("_n", total)
            .where(F.col("lines_estimate") >= F.lit(share) * F.col("_n"))
            .select("product_id", "lines_estimate"))
