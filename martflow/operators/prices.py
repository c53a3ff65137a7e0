"""Sales and order lines with the product delivery that was in force on their day or when they arrived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.operators.keys import BROADCAST_ROWS, first_per_key, has_at_most, hot_keys, skew_safe_left_join
from martflow.schemas import PRODUCT_ATTRIBUTES


def product_versions(products: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """product_id and its deliveries (since, ``attributes``), one for each loading time, latest first.

    Of deliveries loaded at the same time the one with the smallest other columns counts, in table order, nulls first.
    """
    deliveries = first_per_key(products.select("product_id", *PRODUCT_ATTRIBUTES, "loaded_at").where("product_id IS NOT NULL"),
                               ["product_id", "loaded_at"], PRODUCT_ATTRIBUTES)
    version = F.struct(F.col("loaded_at").alias("since"), *attributes)
    return deliveries.groupBy("product_id").agg(F.sort_array(F.collect_list(version), asc=False).alias("versions"))


def with_version(rows: DataFrame, products: DataFrame, before: Column, attributes: Sequence[str],
                 broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``rows`` plus ``version``: their product's latest delivery from before a time in microseconds since 1970, if any.

    All deliveries of a product are one row, so each row meets one other whatever the number of
    deliveries; past ``broadcast_rows`` product rows, the rows of hot products are spread over tasks.
    """
    versions = product_versions(products, attributes)
    if has_at_most(products, broadcast_rows):
        joined = rows.join(F.broadcast(versions), "product_id", "left")
    else:
        joined = skew_safe_left_join(rows, versions, "product_id", hot_keys(rows, "product_id"))
    version = F.get(F.filter("versions", lambda v: F.unix_micros(v["since"]) < before), F.lit(0))
    return joined.select(*rows.columns, version.alias("version"))


def sales_at_price_in_force(facts: DataFrame, products: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Every fact with the price in force on its day, since when, and the sale amount at that price.

    In force on a day is the product's latest delivery before the end of that day (midnight UTC).
    A sale without a date, or from before the first delivery, has none. A null price in force
    stays null.
    """
    sales = facts.select("order_id", "product_id", "order_date", "quantity", "product_price", "total_sale")
    day_end = (F.unix_date("order_date").cast("long") + 1) * F.lit(86_400_000_000)
    return with_version(sales, products, day_end, ["product_price"], broadcast_rows).select(
        *sales.columns, F.col("version.product_price").alias("price_in_force"), F.col("version.since").alias("in_force_since"),
        (F.col("quantity") * F.col("version.product_price")).cast("decimal(18,2)").alias("sale_in_force"))


SALES_AT_PRICE_IN_FORCE_SQL = """
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, loaded_at ORDER BY product_name NULLS FIRST,
      product_price NULLS FIRST, supplier_id NULLS FIRST, supplier_name NULLS FIRST, store_id NULLS FIRST,
      store_name NULLS FIRST) AS rn FROM products_data) WHERE rn = 1
), f AS (SELECT *, CAST(order_date + 1 AS TIMESTAMPTZ) AS day_end FROM warehouse_facts)
SELECT f.order_id, f.product_id, f.order_date, f.quantity, f.product_price, f.total_sale,
       v.product_price AS price_in_force, v.loaded_at AS in_force_since,
       CAST(f.quantity * v.product_price AS DECIMAL(18,2)) AS sale_in_force
FROM f ASOF LEFT JOIN v ON f.product_id = v.product_id AND f.day_end > v.loaded_at
"""


def enrich_as_of_arrival(lines: DataFrame, products: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Every order line with the product row that was the latest one delivered when the line arrived.

    A delivery from the very moment of arrival counts. Where the product was unknown at that time, or
    the line has no product id or arrival time, the product's columns are null; such lines are kept.
    """
    columns = ["order_id", "order_date", "product_id", "customer_id", "quantity", "received_at"]
    arrival = F.unix_micros("received_at") + 1
    return with_version(lines.select(*columns), products, arrival, PRODUCT_ATTRIBUTES, broadcast_rows).select(
        *columns, F.col("version.since").alias("product_since"), *[f"version.{a}" for a in PRODUCT_ATTRIBUTES],
        (F.col("quantity") * F.col("version.product_price")).cast("decimal(18,2)").alias("total_sale"))


ENRICH_AS_OF_ARRIVAL_SQL = """
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, loaded_at ORDER BY product_name NULLS FIRST,
      product_price NULLS FIRST, supplier_id NULLS FIRST, supplier_name NULLS FIRST, store_id NULLS FIRST,
      store_name NULLS FIRST) AS rn FROM products_data) WHERE rn = 1
)
SELECT l.order_id, l.order_date, l.product_id, l.customer_id, l.quantity, l.received_at, v.loaded_at AS product_since,
       v.product_name, v.product_price, v.supplier_id, v.supplier_name, v.store_id, v.store_name,
       CAST(l.quantity * v.product_price AS DECIMAL(18,2)) AS total_sale
FROM order_lines l ASOF LEFT JOIN v ON l.product_id = v.product_id AND l.received_at >= v.loaded_at
"""
