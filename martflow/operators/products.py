"""Product analyses over the fact table: price changes, buyers by gender and pairs per store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(28,2)"
BLANKS = "".join(map(chr, range(0x21)))


def product_sales_by_gender(facts: DataFrame) -> DataFrame:
    """Orders, units and revenue of each product by the buyer's gender as stored on the fact row.

    Blanks around it and the case of letters are ignored; anything but male, m,
    female and f counts as 'Other', so the genders add up to the product's totals.
    """
    text = F.lower(F.btrim("gender", F.lit(BLANKS)))
    gender = F.when(text.isin("male", "m"), "Male").when(text.isin("female", "f"), "Female").otherwise("Other")
    return (facts.groupBy("product_id", gender.alias("gender"))
            .agg(F.count_distinct("order_id").alias("orders"), F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("total_sale").cast(MONEY).alias("revenue")))


PRODUCT_SALES_BY_GENDER_SQL = r"""
SELECT product_id,
       CASE WHEN g IN ('male', 'm') THEN 'Male' WHEN g IN ('female', 'f') THEN 'Female' ELSE 'Other' END AS gender,
       count(DISTINCT order_id) AS orders, sum(quantity) AS units, sum(total_sale) AS revenue
FROM (SELECT *, lower(regexp_replace(gender, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS g FROM warehouse_facts)
GROUP BY ALL
"""


def product_affinity_by_store(facts: DataFrame) -> DataFrame:
    """Number of orders that hold both products from the same store, for every such pair (product1 < product2).

    One shuffle gathers each order's products per store, at most the store's
    catalogue; pair counts are combined before the second.
    """
    baskets = (facts.where(F.col("product_id").isNotNull()).groupBy("order_id", "store_id")
               .agg(F.collect_set("product_id").alias("items")).where(F.size("items") > 1))
    return (baskets.select("store_id", "items", F.explode("items").alias("product1"))
            .select("store_id", "product1", F.explode(F.filter("items", lambda p: p > F.col("product1"))).alias("product2"))
            .groupBy("store_id", "product1", "product2").agg(F.count(F.lit(1)).alias("purchase_count")))


PRODUCT_AFFINITY_BY_STORE_SQL = """
SELECT a.store_id, a.product_id AS product1, b.product_id AS product2, count(DISTINCT a.order_id) AS purchase_count
FROM warehouse_facts a JOIN warehouse_facts b
  ON a.order_id = b.order_id AND a.store_id = b.store_id AND a.product_id < b.product_id
GROUP BY ALL
"""


def price_change_impact(facts: DataFrame, days: int = 28) -> DataFrame:
    """Units and revenue of a product in the ``days`` days before and from each price change.

    A day's price is that of its largest order id. A change is a day with sales at
    another price than on the product's previous day with sales. The windows run
    over one row per product and day, not over the facts.
    """
    daily = (facts.where(F.col("order_date").isNotNull()).groupBy("product_id", "order_date")
             .agg(F.max(F.struct("order_id", "product_price"))["product_price"].alias("new_price"),
                  F.sum("quantity").alias("units"), F.sum("total_sale").alias("revenue"))
             .withColumn("_day", F.unix_date("order_date")))
    by_day = Window.partitionBy("product_id").orderBy("_day")
    before, after = by_day.rangeBetween(-days, -1), by_day.rangeBetween(0, days - 1)

    def total(column: str, window, kind: str):
        return F.coalesce(F.sum(column).over(window), F.lit(0)).cast(kind)

    return (daily.select("product_id", F.col("order_date").alias("change_date"),
                         F.lag("new_price").over(by_day).alias("old_price"), "new_price",
                         total("units", before, "bigint").alias("units_before"),
                         total("revenue", before, MONEY).alias("revenue_before"),
                         total("units", after, "bigint").alias("units_after"),
                         total("revenue", after, MONEY).alias("revenue_after"),
                         F.lag("_day").over(by_day).alias("_previous"))
            .where(F.col("_previous").isNotNull() & ~F.col("old_price").eqNullSafe(F.col("new_price")))
            .drop("_previous"))


PRICE_CHANGE_IMPACT_SQL = """
WITH prices AS (
  SELECT product_id, order_date, product_price FROM warehouse_facts WHERE order_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, order_date
                             ORDER BY order_id DESC, product_price DESC NULLS LAST) = 1
), changes AS (
  SELECT product_id, order_date AS change_date, lag(product_price) OVER w AS old_price, product_price AS new_price
  FROM prices
  WINDOW w AS (PARTITION BY product_id ORDER BY order_date)
  QUALIFY lag(order_date) OVER w IS NOT NULL AND lag(product_price) OVER w IS DISTINCT FROM product_price
)
SELECT c.product_id, change_date, old_price, new_price,
       coalesce(sum(quantity) FILTER (WHERE order_date < change_date), 0) AS units_before,
       coalesce(sum(total_sale) FILTER (WHERE order_date < change_date), 0) AS revenue_before,
       coalesce(sum(quantity) FILTER (WHERE order_date >= change_date), 0) AS units_after,
       coalesce(sum(total_sale) FILTER (WHERE order_date >= change_date), 0) AS revenue_after
FROM changes c JOIN warehouse_facts f
  ON f.product_id = c.product_id AND order_date >= change_date - 28 AND order_date < change_date + 28
GROUP BY ALL
"""
