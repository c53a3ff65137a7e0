"""Order-, customer-, store- and supplier-level summaries of the fact table.

All are one or two aggregations with partial (map-side) aggregation; the ones
that compare a month with the month before aggregate first and use a RANGE
window frame over the small monthly result. The ``*_SQL`` constants state the
same results as SQL over ``warehouse_facts`` for cross-checking on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.calendar import month_index
from martflow.operators.keys import BROADCAST_ROWS, has_at_most, hot_keys, skew_safe_left_join

MONEY = "decimal(28,2)"


def order_summary(facts: DataFrame) -> DataFrame:
    """One row per order: first date, smallest customer id, lines, units, value, stores."""
    return (facts.groupBy("order_id")
            .agg(F.min("order_date").alias("order_date"),
                 F.min("customer_id").alias("customer_id"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("total_sale").cast(MONEY).alias("order_value"),
                 F.count_distinct("store_id").alias("stores")))


ORDER_SUMMARY_SQL = """
SELECT order_id, min(order_date) AS order_date, min(customer_id) AS customer_id, count(*) AS lines,
       sum(quantity) AS units, sum(total_sale) AS order_value, count(DISTINCT store_id) AS stores
FROM warehouse_facts GROUP BY order_id
"""


def monthly_order_value(facts: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per calendar month (undated orders left out)."""
    orders = order_summary(facts).where(F.col("order_date").isNotNull())
    return (orders.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("order_value").cast(MONEY).alias("revenue"))
            .withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("orders")))


MONTHLY_ORDER_VALUE_SQL = """
SELECT year(order_date) AS year, month(order_date) AS month, count(*) AS orders, sum(order_value) AS revenue,
       CAST(sum(order_value) AS DOUBLE) / count(*) AS avg_order_value
FROM (""" + ORDER_SUMMARY_SQL + """) WHERE order_date IS NOT NULL GROUP BY ALL
"""


def store_daily_revenue(facts: DataFrame) -> DataFrame:
    """Revenue, units, orders and lines per store and day (a null date is its own day)."""
    return (facts.groupBy("store_id", "order_date")
            .agg(F.sum("total_sale").cast(MONEY).alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("lines")))


STORE_DAILY_REVENUE_SQL = """
SELECT store_id, order_date, sum(total_sale) AS revenue, sum(quantity) AS units,
       count(DISTINCT order_id) AS orders, count(*) AS lines
FROM warehouse_facts GROUP BY ALL
"""


def customer_revenue_summary(facts: DataFrame) -> DataFrame:
    """Orders, lines, revenue and first and last order date per customer id (0 included)."""
    return (facts.groupBy("customer_id")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("total_sale").cast(MONEY).alias("revenue"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


CUSTOMER_REVENUE_SUMMARY_SQL = """
SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines, sum(total_sale) AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM warehouse_facts GROUP BY ALL
"""


def supplier_yearly_revenue(facts: DataFrame) -> DataFrame:
    """Revenue, units, distinct products and stores per supplier id and year."""
    return (facts.groupBy("supplier_id", F.year("order_date").alias("year"))
            .agg(F.sum("total_sale").cast(MONEY).alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.count_distinct("product_id").alias("products"),
                 F.count_distinct("store_id").alias("stores")))


SUPPLIER_YEARLY_REVENUE_SQL = """
SELECT supplier_id, year(order_date) AS year, sum(total_sale) AS revenue, sum(quantity) AS units,
       count(DISTINCT product_id) AS products, count(DISTINCT store_id) AS stores
FROM warehouse_facts GROUP BY ALL
"""


def product_price_history(facts: DataFrame) -> DataFrame:
    """Each price a product sold at, with its first and last date, lines and units."""
    return (facts.groupBy("product_id", "product_price")
            .agg(F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"),
                 F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units")))


PRODUCT_PRICE_HISTORY_SQL = """
SELECT product_id, product_price, min(order_date) AS first_date, max(order_date) AS last_date,
       count(*) AS lines, sum(quantity) AS units
FROM warehouse_facts GROUP BY ALL
"""


def product_monthly_growth(facts: DataFrame) -> DataFrame:
    """Revenue per product and calendar month against the month just before (across years)."""
    monthly = (facts.where(F.col("order_date").isNotNull())
               .groupBy("product_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                        month_index("order_date").alias("_m"))
               .agg(F.sum("total_sale").cast(MONEY).alias("revenue")))
    prev_frame = Window.partitionBy("product_id").orderBy("_m").rangeBetween(-1, -1)
    return (monthly.withColumn("previous_revenue", F.sum("revenue").over(prev_frame).cast(MONEY))
            .select("product_id", "year", "month", "revenue", "previous_revenue",
                    (F.col("revenue") - F.col("previous_revenue")).cast("decimal(29,2)").alias("change")))


PRODUCT_MONTHLY_GROWTH_SQL = """
WITH m AS (
  SELECT product_id, year(order_date) AS year, month(order_date) AS month,
         year(order_date) * 12 + month(order_date) - 1 AS mi, sum(total_sale) AS revenue
  FROM warehouse_facts WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT c.product_id, c.year, c.month, c.revenue, p.revenue AS previous_revenue, c.revenue - p.revenue AS change
FROM m c LEFT JOIN m p ON p.product_id = c.product_id AND p.mi = c.mi - 1
"""


def basket_size_distribution(facts: DataFrame) -> DataFrame:
    """Orders and revenue per basket size (rows per order)."""
    baskets = (facts.groupBy("order_id")
               .agg(F.count(F.lit(1)).alias("basket_size"), F.sum("total_sale").alias("_value")))
    return (baskets.groupBy("basket_size")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("_value").cast(MONEY).alias("revenue")))


BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT basket_size, count(*) AS orders, sum(v) AS revenue
FROM (SELECT order_id, count(*) AS basket_size, sum(total_sale) AS v FROM warehouse_facts GROUP BY order_id)
GROUP BY ALL
"""


def facts_quality_audit(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Suspicious fact rows per year: missing customers or names, zero quantities, bad totals.

    Whether a customer id is known is decided by joining the distinct known ids
    (broadcast after a bounded size check, else a salted shuffle join), never
    by collecting them.
    """
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    if has_at_most(customers, BROADCAST_ROWS):
        tagged = facts.join(F.broadcast(known), "customer_id", "left")
    else:
        # Customer 0 and shared accounts can hold a large share of the rows: salt them.
        tagged = skew_safe_left_join(facts, known, "customer_id", hot_keys(facts, "customer_id"),
                                     salt_from=["order_id", "product_id"])
    unknown = (F.col("customer_id") != 0) & F.col("_known").isNull()
    bad_total = ~(F.col("total_sale") == (F.col("quantity") * F.col("product_price")))
    return (tagged.groupBy(F.year("order_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum((F.col("customer_id") == 0).cast("long")).alias("no_customer"),
                 F.sum(unknown.cast("long")).alias("unknown_customer"),
                 F.sum(F.col("customer_name").isNull().cast("long")).alias("null_customer_name"),
                 F.sum((F.col("quantity") == 0).cast("long")).alias("zero_quantity"),
                 F.sum(F.coalesce(bad_total, F.lit(True)).cast("long")).alias("bad_total")))


FACTS_QUALITY_AUDIT_SQL = """
SELECT year(order_date) AS year, count(*) AS rows,
       count(*) FILTER (WHERE customer_id = 0) AS no_customer,
       count(*) FILTER (WHERE customer_id <> 0 AND customer_id NOT IN (
           SELECT customer_id FROM customers_data WHERE customer_id IS NOT NULL)) AS unknown_customer,
       count(*) FILTER (WHERE customer_name IS NULL) AS null_customer_name,
       count(*) FILTER (WHERE quantity = 0) AS zero_quantity,
       count(*) FILTER (WHERE total_sale IS DISTINCT FROM quantity * product_price) AS bad_total
FROM warehouse_facts GROUP BY ALL
"""


def time_id_mismatches(lines: DataFrame) -> DataFrame:
    """Dated lines whose trimmed day key is null or differs from the date as yyyyMMdd."""
    key = F.trim(F.col("time_id"))
    expected = F.date_format("order_date", "yyyyMMdd")
    return lines.where(F.col("order_date").isNotNull() & (key.isNull() | (key != expected)))


TIME_ID_MISMATCHES_SQL = """
SELECT * FROM order_lines
WHERE order_date IS NOT NULL AND (trim(time_id) IS NULL OR trim(time_id) <> strftime(order_date, '%Y%m%d'))
"""


def supplier_share_of_store(facts: DataFrame) -> DataFrame:
    """Each supplier id's share of its store's revenue per year, with its rank in the store-year.

    The supplier contribution report gives amounts; this gives the shares
    behind "which suppliers drive each store's revenue". Undated rows are left
    out. share = supplier revenue / store revenue (null when the store's
    revenue is zero); rank 1 is the largest revenue, ties by supplier id.
    """
    per_supplier = (facts.where(F.col("order_date").isNotNull())
                    .groupBy("store_id", F.year("order_date").alias("year"), "supplier_id")
                    .agg(F.sum("total_sale").cast(MONEY).alias("revenue")))
    store_year = Window.partitionBy("store_id", "year")
    ranked = Window.partitionBy("store_id", "year").orderBy(F.desc("revenue"), "supplier_id")
    store_revenue = F.sum("revenue").over(store_year)
    return per_supplier.select(
        "store_id", "year", "supplier_id", "revenue",
        F.when(store_revenue != 0, F.col("revenue").cast("double") / store_revenue.cast("double")).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"))


SUPPLIER_SHARE_OF_STORE_SQL = """
WITH s AS (
  SELECT store_id, year(order_date) AS year, supplier_id, sum(total_sale) AS revenue
  FROM warehouse_facts WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT store_id, year, supplier_id, revenue,
       CASE WHEN sum(revenue) OVER w <> 0 THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER w AS DOUBLE) END
         AS share,
       CAST(row_number() OVER (PARTITION BY store_id, year ORDER BY revenue DESC, supplier_id) AS INTEGER) AS rank
FROM s WINDOW w AS (PARTITION BY store_id, year)
"""


def customer_cohort_retention(facts: DataFrame) -> DataFrame:
    """Monthly cohorts: of the customers whose first order fell in a month, how many ordered n months later.

    Customer 0 (none recorded) and undated rows are left out. One row per
    (cohort month, months since) with at least one active customer; month 0
    is the cohort itself. Customer-month activity is first reduced to distinct
    (customer, month) pairs, so the cohort join works on small rows and never
    groups a customer's raw lines in one task.
    """
    active = (facts.where((F.col("customer_id") != 0) & F.col("order_date").isNotNull())
              .select("customer_id", month_index("order_date").alias("m")).distinct())
    first = active.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    joined = active.join(first, "customer_id")
    counts = (joined.groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("customers")))
    sizes = counts.where(F.col("months_since") == 0).select("cohort", F.col("customers").alias("_size"))
    return (counts.join(sizes, "cohort")
            .select((F.floor(F.col("cohort") / 12)).cast("int").alias("cohort_year"),
                    (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
                    F.col("months_since").cast("int"), "customers",
                    (F.col("customers") / F.col("_size")).alias("retention")))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m
  FROM warehouse_facts WHERE customer_id <> 0 AND order_date IS NOT NULL
), f AS (SELECT customer_id, min(m) AS cohort FROM a GROUP BY ALL),
c AS (SELECT cohort, m - cohort AS months_since, count(*) AS customers FROM a JOIN f USING (customer_id) GROUP BY ALL)
SELECT CAST(c.cohort // 12 AS INTEGER) AS cohort_year, CAST(c.cohort % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(c.months_since AS INTEGER) AS months_since, c.customers,
       c.customers / s.customers AS retention
FROM c JOIN c s ON s.cohort = c.cohort AND s.months_since = 0
"""
