"""Known products that an unknown product id in the feed may have been meant for.

Two ids are one typing error apart when one digit is wrong, missing or too many, or
when two neighbouring digits are swapped. Any two such ids become equal when at
most one digit is deleted from each, so both sides are listed under all their ids with
one digit deleted, and only ids that meet there are compared. The work per id depends on its
length alone, not on the number of products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.operators.enrich import unmatched
from martflow.operators.master import product_master_current


def _without_one(digits: str) -> Column:
    """The text itself and all texts with one character deleted from it."""
    shorter = F.expr(f"transform(sequence(1, length({digits})), i -> left({digits}, i - 1) || substr({digits}, i + 1))")
    return F.array_distinct(F.array_append(shorter, F.col(digits)))


def _error(typed: str, meant: str) -> Column:
    """What went wrong if ``typed`` was meant to be ``meant``; null if more than one error lies between them."""
    swapped = F.expr(f"exists(sequence(1, length({typed})), i -> {meant} = left({typed}, i - 1) || substr({typed}, i + 1, 1)"
                     f" || substr({typed}, i, 1) || substr({typed}, i + 2))")
    one = F.levenshtein(typed, meant) == 1
    return (F.when(one & (F.length(typed) < F.length(meant)), "digit missing")
            .when(one & (F.length(typed) > F.length(meant)), "digit too many")
            .when(one, "digit wrong").when(swapped, "digits swapped"))


def likely_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each unknown product id of the feed with every known product that is one typing error away.

    ``lines`` is the number of order lines with the unknown id. An unknown id that resembles no
    product has one row without a likely product. Lines without product id are left out.
    """
    unknown = (unmatched(lines, products).where(F.col("product_id").isNotNull())
               .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines")))
    known = product_master_current(products).where(F.col("product_id").isNotNull()).select(
        F.col("product_id").alias("likely_product_id"), F.col("product_name").alias("likely_product_name"),
        F.col("product_id").cast("string").alias("meant"))
    typed = unknown.select("product_id", F.col("product_id").cast("string").alias("typed"))
    found = (typed.withColumn("part", F.explode(_without_one("typed")))
             .join(known.select("likely_product_id", "meant", F.explode(_without_one("meant")).alias("part")), "part")
             .select("product_id", "likely_product_id", _error("typed", "meant").alias("error"))
             .where("error IS NOT NULL").distinct())
    named = found.join(known.drop("meant"), "likely_product_id")
    return unknown.join(named, "product_id", "left").select(
        "product_id", "lines", "likely_product_id", "likely_product_name", "error")


LIKELY_PRODUCTS_SQL = """
WITH p AS (
  SELECT product_id, product_name, CAST(product_id AS VARCHAR) AS meant FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
        ORDER BY loaded_at, product_name NULLS FIRST, product_price NULLS FIRST, supplier_id NULLS FIRST,
                 supplier_name NULLS FIRST, store_id NULLS FIRST, store_name NULLS FIRST) AS rn
    FROM products_data) WHERE rn = 1
), u AS (
  SELECT product_id, CAST(product_id AS VARCHAR) AS typed, count(*) AS lines FROM order_lines
  WHERE product_id NOT IN (SELECT product_id FROM p) GROUP BY ALL
)
SELECT u.product_id, u.lines, p.product_id AS likely_product_id, p.product_name AS likely_product_name,
       CASE WHEN p.product_id IS NULL THEN NULL WHEN length(typed) < length(meant) THEN 'digit missing'
            WHEN length(typed) > length(meant) THEN 'digit too many'
            WHEN levenshtein(typed, meant) = 1 THEN 'digit wrong' ELSE 'digits swapped' END AS error
FROM u LEFT JOIN p ON damerau_levenshtein(typed, meant) = 1
"""
