"""Master data: the current customer and product rows and the conflicts worth reviewing.

A master table is append-only: a later load of a stored id never overwrites it,
so the current row of an id is its earliest load. Values stay exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.keys import first_per_key
from martflow.schemas import PRODUCT_ATTRIBUTES

CUSTOMER_ORDER = ["loaded_at", "customer_name", "gender"]
PRODUCT_ORDER = ["loaded_at", *PRODUCT_ATTRIBUTES]


# The current master rows as SQL (earliest load wins, ties as in the functions
# below), for use as common table expressions in the SQL statements of the
# warehouse's queries.
CURRENT_CUSTOMERS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY loaded_at, customer_name NULLS FIRST, gender NULLS FIRST) AS rn
  FROM customers_data) WHERE rn = 1
"""

CURRENT_PRODUCTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
      ORDER BY loaded_at, product_name NULLS FIRST, product_price NULLS FIRST, supplier_id NULLS FIRST,
               supplier_name NULLS FIRST, store_id NULLS FIRST, store_name NULLS FIRST) AS rn
  FROM products_data) WHERE rn = 1
"""


def customer_master_current(customers: DataFrame) -> DataFrame:
    """One row per customer id: the earliest load; ties by name, then gender (nulls first)."""
    return first_per_key(customers.select("customer_id", "customer_name", "gender", "loaded_at"),
                         ["customer_id"], CUSTOMER_ORDER)


def product_master_current(products: DataFrame) -> DataFrame:
    """One row per product id: the earliest load; ties by the other columns in table order."""
    return first_per_key(products.select("product_id", *PRODUCT_ATTRIBUTES, "loaded_at"),
                         ["product_id"], PRODUCT_ORDER)


def customer_version_conflicts(customers: DataFrame) -> DataFrame:
    """Customers loaded with at least two distinct (name, gender) pairs.

    One aggregate per id computes the versions, the row count and the kept
    version (the same earliest-load rule as the master), so no join is needed.
    """
    kept = F.min(F.struct(*[F.col(c) for c in CUSTOMER_ORDER]))
    agg = (customers.groupBy("customer_id")
           .agg(F.count_distinct(F.struct("customer_name", "gender")).alias("versions"),
                F.count(F.lit(1)).alias("rows"),
                kept.alias("_kept"),
                F.min("loaded_at").alias("first_loaded"),
                F.max("loaded_at").alias("last_loaded")))
    return (agg.where(F.col("versions") >= 2)
            .select("customer_id", "versions", "rows",
                    F.col("_kept.customer_name").alias("kept_name"),
                    F.col("_kept.gender").alias("kept_gender"),
                    "first_loaded", "last_loaded"))


CUSTOMER_VERSION_CONFLICTS_SQL = """
WITH k AS (""" + CURRENT_CUSTOMERS_SQL + """), a AS (
  SELECT customer_id, count(DISTINCT (customer_name, gender)) AS versions, count(*) AS rows,
         min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
  FROM customers_data GROUP BY customer_id
)
SELECT a.customer_id, versions, rows, k.customer_name AS kept_name, k.gender AS kept_gender,
       first_loaded, last_loaded
FROM a JOIN k USING (customer_id) WHERE versions >= 2
"""


def product_redelivery_conflicts(products: DataFrame) -> DataFrame:
    """Products delivered with at least two distinct prices (null counts as a price)."""
    kept = F.min(F.struct(*[F.col(c) for c in PRODUCT_ORDER]))
    agg = (products.groupBy("product_id")
           .agg(F.count_distinct("product_price").alias("_prices"),
                F.max(F.col("product_price").isNull().cast("int")).alias("_null_price"),
                F.sort_array(F.collect_set("product_price")).alias("prices"),
                kept.alias("_kept"),
                F.count(F.lit(1)).alias("deliveries")))
    return (agg.where(F.col("_prices") + F.col("_null_price") >= 2)
            .select("product_id", F.col("_kept.product_price").alias("kept_price"), "prices", "deliveries"))


PRODUCT_REDELIVERY_CONFLICTS_SQL = """
WITH k AS (""" + CURRENT_PRODUCTS_SQL + """), a AS (
  SELECT product_id,
         count(DISTINCT product_price) + max(CASE WHEN product_price IS NULL THEN 1 ELSE 0 END) AS n,
         list_sort(list(DISTINCT product_price) FILTER (WHERE product_price IS NOT NULL)) AS prices,
         count(*) AS deliveries
  FROM products_data GROUP BY product_id
)
SELECT a.product_id, k.product_price AS kept_price, prices, deliveries FROM a JOIN k USING (product_id) WHERE n >= 2
"""


def supplier_name_conflicts(products: DataFrame) -> DataFrame:
    """Supplier ids that carry two or more names in the current product master."""
    current = product_master_current(products).where(F.col("supplier_name").isNotNull())
    agg = (current.groupBy("supplier_id")
           .agg(F.sort_array(F.collect_set("supplier_name")).alias("names"),
                F.count_distinct("product_id").alias("products")))
    return agg.where(F.size("names") >= 2)


SUPPLIER_NAME_CONFLICTS_SQL = """
WITH cur AS (""" + CURRENT_PRODUCTS_SQL + """)
SELECT supplier_id, list_sort(list(DISTINCT supplier_name)) AS names, count(DISTINCT product_id) AS products
FROM cur WHERE supplier_name IS NOT NULL GROUP BY supplier_id HAVING count(DISTINCT supplier_name) >= 2
"""

CUSTOMER_MASTER_CURRENT_SQL = """
SELECT customer_id, customer_name, gender, loaded_at FROM (""" + CURRENT_CUSTOMERS_SQL + """)
"""

PRODUCT_MASTER_CURRENT_SQL = """
SELECT product_id, product_name, product_price, supplier_id, supplier_name, store_id, store_name, loaded_at
FROM (""" + CURRENT_PRODUCTS_SQL + """)
"""
