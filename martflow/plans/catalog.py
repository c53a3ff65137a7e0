"""The catalog export: which customers buy which products, with their current master data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.keys import BROADCAST_ROWS, has_at_most
from martflow.operators.master import (CURRENT_CUSTOMERS_SQL, CURRENT_PRODUCTS_SQL, customer_master_current,
                                      product_master_current)
from martflow.sources.files import export_csv, read_exported_csv

CATALOG_COLUMNS = ["customer_id", "customer_name", "gender", "product_id", "product_name", "product_price",
                   "supplier_id", "supplier_name", "store_id", "store_name"]


def purchased_catalog(facts: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per customer and product that occur together in the facts and in both masters.

    It grows with what was bought, not with the product of both masters. Repeated
    purchases collapse before the shuffle.
    """
    bought = facts.select("customer_id", "product_id").distinct()
    cust = customer_master_current(customers).select("customer_id", "customer_name", "gender")
    prod = product_master_current(products).drop("loaded_at")
    small = has_at_most(products, BROADCAST_ROWS)
    return (bought.join(F.broadcast(prod) if small else prod, "product_id").join(cust, "customer_id")
            .select(*CATALOG_COLUMNS))


def export_catalog(spark: SparkSession, facts: DataFrame, customers: DataFrame, products: DataFrame,
                   path: str) -> DataFrame:
    """Write the catalog as CSV to ``path`` and return it read back with the same dialect."""
    catalog = purchased_catalog(facts, customers, products)
    export_csv(catalog, path)
    return read_exported_csv(spark, path, catalog.schema)


PURCHASED_CATALOG_SQL = """
WITH p AS (""" + CURRENT_PRODUCTS_SQL + """), c AS (""" + CURRENT_CUSTOMERS_SQL + """),
bought AS (SELECT DISTINCT customer_id, product_id FROM warehouse_facts)
SELECT c.customer_id, c.customer_name, c.gender, p.product_id, p.product_name, p.product_price, p.supplier_id,
       p.supplier_name, p.store_id, p.store_name
FROM bought JOIN c USING (customer_id) JOIN p USING (product_id)
"""
