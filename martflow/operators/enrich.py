"""Enrichment of transaction lines with product and customer master data.

The product master is bounded (a catalogue, not a log), so after a bounded row
count check it is broadcast: the transaction lines are never shuffled for it,
and a product holding a tenth of all lines causes no skew. Past the bound the
join is a salted shuffle join. The customer master grows with the business, so
it is joined with a shuffle; the few customer ids that hold a large share of
the lines (a shared walk-in account, say) are salted, and null ids are spread.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.keys import BROADCAST_ROWS, has_at_most, hot_keys, skew_safe_left_join
from martflow.operators.master import (CURRENT_CUSTOMERS_SQL, CURRENT_PRODUCTS_SQL, customer_master_current,
                                      product_master_current)
from martflow.schemas import CUSTOMER_ATTRIBUTES, FACT_COLUMNS, PRODUCT_ATTRIBUTES

LINE_COLUMNS = ["order_id", "order_date", "product_id", "quantity", "customer_id"]


@dataclass(frozen=True)
class Masters:
    """Current product and customer rows, with whether each passed the broadcast bound."""
    products: DataFrame
    customers: DataFrame
    products_small: bool
    customers_small: bool


def prepare_masters(products: DataFrame, customers: DataFrame, broadcast_rows: int = BROADCAST_ROWS,
                    cache: bool = False) -> Masters:
    """Build the current masters once (for example once per stream, not once per micro-batch).

    Each master has at most as many rows as its raw table, so the bounded
    row-count check on the raw table is the proof for broadcasting it. With
    ``cache`` the masters that passed the bound are kept in executor memory
    (they are small by that proof; a lost executor recomputes them).
    """
    product_master = product_master_current(products).select("product_id", *PRODUCT_ATTRIBUTES)
    customer_master = customer_master_current(customers).select("customer_id", *CUSTOMER_ATTRIBUTES)
    products_small = has_at_most(products, broadcast_rows)
    customers_small = has_at_most(customers, broadcast_rows)
    if cache and products_small:
        product_master = product_master.cache()
    if cache and customers_small:
        customer_master = customer_master.cache()
    return Masters(product_master, customer_master, products_small, customers_small)


def enrich_with(lines: DataFrame, masters: Masters, keep: Sequence[str] = (), sample: DataFrame | None = None) -> DataFrame:
    """``enrich`` against prepared masters. Hot keys are looked for in ``sample``, if given, instead of ``lines``."""
    sample = lines if sample is None else sample
    base = lines.select(*LINE_COLUMNS, *keep)
    # Hot keys are sampled from the raw lines, not from a join result, so the
    # check is one cheap scan of two columns.
    if masters.products_small:
        with_products = base.join(F.broadcast(masters.products), "product_id", "inner")
    else:
        known = masters.products.withColumn("_known", F.lit(True))
        joined = skew_safe_left_join(base, known, "product_id", hot_keys(sample, "product_id"))
        with_products = joined.where(F.col("_known")).drop("_known")
    if masters.customers_small:
        with_customers = with_products.join(F.broadcast(masters.customers), "customer_id", "left")
    else:
        with_customers = skew_safe_left_join(with_products, masters.customers, "customer_id",
                                             hot_keys(sample, "customer_id"), salt_from=["order_id", "product_id"])
    total = (F.col("quantity") * F.col("product_price")).cast("decimal(18,2)")
    return with_customers.withColumn("total_sale", total).select(*FACT_COLUMNS, *keep)


def enrich(lines: DataFrame, products: DataFrame, customers: DataFrame,
           keep: Sequence[str] = (), broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The lines whose product is in the product master, with the 14 fact columns.

    Product attributes come from the current product row, customer name and
    gender from the current customer row (null when unknown); every line is
    kept, repeats included. ``total_sale`` is quantity x price, exact. Columns in
    ``keep`` (for example ``received_at``) are carried along at the end.
    """
    return enrich_with(lines, prepare_masters(products, customers, broadcast_rows), keep)


ENRICH_TRANSACTIONS_SQL = """
WITH p AS (""" + CURRENT_PRODUCTS_SQL + """), c AS (""" + CURRENT_CUSTOMERS_SQL + """)
SELECT l.order_id, l.order_date, l.product_id, l.customer_id, c.customer_name, c.gender, l.quantity,
       p.product_name, p.product_price, p.supplier_id, p.supplier_name, p.store_id, p.store_name,
       CAST(l.quantity * p.product_price AS DECIMAL(18,2)) AS total_sale
FROM order_lines l JOIN p ON l.product_id = p.product_id
LEFT JOIN c ON l.customer_id = c.customer_id
"""


def unmatched(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The lines whose product id is null or in no product row; columns unchanged."""
    known = products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    if has_at_most(products, BROADCAST_ROWS):
        known = F.broadcast(known)
    return lines.join(known, "product_id", "left_anti").select(*lines.columns)


UNMATCHED_TRANSACTIONS_SQL = """
SELECT * FROM order_lines l
WHERE l.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products_data p WHERE p.product_id = l.product_id)
"""


def unmatched_product_summary(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Volume of each unknown product id in the feed (null ids form one row)."""
    return (unmatched(lines, products).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received")))


UNMATCHED_PRODUCT_SUMMARY_SQL = """
SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(quantity) AS units,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM (""" + UNMATCHED_TRANSACTIONS_SQL + """) GROUP BY product_id
"""
