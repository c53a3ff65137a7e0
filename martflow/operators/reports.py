"""The warehouse's OLAP reports over the fact table.

Each report takes the fact DataFrame and returns a DataFrame. The plans are a
partial aggregate, one shuffle on the group keys and a final aggregate; the
reports that compare a period with the one before it aggregate first and then
use a RANGE window frame over the small aggregated result, so the fact table is
scanned once. Year filters are half-open date ranges, which Parquet can use to
skip row groups.

Every ``*_SQL`` constant states the same report as plain SQL over a table named
``warehouse_facts``; the test suite runs it on DuckDB and compares results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions import calendar as cal
from martflow.functions.money import percent_change

MONEY = "decimal(28,2)"


def _money_sum(col: str, alias: str) -> F.Column:
    return F.sum(col).cast(MONEY).alias(alias)


def _report(df: DataFrame, order: list, limit: int | None) -> DataFrame:
    """The whole report, or with ``limit`` its first rows in the report's own order.

    ``limit=5`` gives the classic five-row console report. Sort and limit stay
    adjacent, so Spark plans a top-k (each task keeps its best rows) rather than
    a full sort.
    """
    return df if limit is None else df.orderBy(*order).limit(limit)


# ---------------------------------------------------------------- revenue by month and day type

def product_revenue_by_month_daytype(facts: DataFrame, year: int = 2019, limit: int | None = None) -> DataFrame:
    """Revenue per product name, month and weekday/weekend within one year.

    Report order: month, day type, revenue descending, then product name.
    """
    df = (facts.where(cal.in_year("order_date", year))
          .groupBy(F.month("order_date").alias("month"),
                   cal.day_type("order_date").alias("day_type"),
                   "product_name")
          .agg(_money_sum("total_sale", "total_revenue")))
    return _report(df, ["month", "day_type", F.desc("total_revenue"), "product_name"], limit)


PRODUCT_REVENUE_BY_MONTH_DAYTYPE_SQL = """
SELECT month(order_date) AS month,
       CASE WHEN isodow(order_date) IN (6, 7) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       product_name,
       sum(total_sale) AS total_revenue
FROM warehouse_facts
WHERE order_date >= DATE '2019-01-01' AND order_date < DATE '2020-01-01'
GROUP BY ALL
"""


def top_products(facts: DataFrame, year: int = 2019, k: int = 5) -> DataFrame:
    """The k highest-revenue product names per month and day type in one year.

    Ties go to the smaller name (binary order, null first). The rank filter sits
    right above a row_number window, which Spark turns into a per-partition
    group limit before the shuffle.
    """
    w = Window.partitionBy("month", "day_type").orderBy(F.desc("total_revenue"),
                                                         F.asc_nulls_first("product_name"))
    ranked = product_revenue_by_month_daytype(facts, year, None).withColumn("rank", F.row_number().over(w))
    return (ranked.where(F.col("rank") <= k)
            .select("month", "day_type", F.col("rank").cast("int"), "product_name", "total_revenue"))


TOP_PRODUCTS_SQL = """
SELECT month, day_type, rank, product_name, total_revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY month, day_type
                               ORDER BY total_revenue DESC, product_name ASC NULLS FIRST) AS rank
  FROM (""" + PRODUCT_REVENUE_BY_MONTH_DAYTYPE_SQL + """)
) WHERE rank <= 5
"""


# ---------------------------------------------------------------- quarter-on-quarter growth

def store_quarterly_growth(facts: DataFrame, year: int = 2019, limit: int | None = None) -> DataFrame:
    """Quarter-on-quarter revenue growth per store within one year.

    The previous quarter is exactly quarter - 1 (a RANGE frame of one step), so a
    gap gives null instead of bridging to an earlier quarter.
    """
    per_quarter = (facts.where(cal.in_year("order_date", year))
                   .groupBy("store_id", F.quarter("order_date").alias("quarter"))
                   .agg(_money_sum("total_sale", "current_revenue")))
    prev_frame = Window.partitionBy("store_id").orderBy("quarter").rangeBetween(-1, -1)
    with_prev = per_quarter.withColumn("previous_revenue", F.sum("current_revenue").over(prev_frame).cast(MONEY))
    df = with_prev.select(
        "store_id", "quarter", "current_revenue", "previous_revenue",
        percent_change(F.col("current_revenue") - F.col("previous_revenue"),
                       F.col("previous_revenue")).alias("growth_rate"))
    return _report(df, ["store_id", "quarter"], limit)


# Growth from the revenue of row p to that of row c in percent.
GROWTH_RATE_SQL = """CASE WHEN p.revenue IS NULL OR p.revenue = 0 THEN NULL
            ELSE sign((c.revenue - p.revenue) * p.revenue)
                 * ((2 * 10000 * abs(CAST((c.revenue - p.revenue) * 100 AS HUGEINT))
                     + abs(CAST(p.revenue * 100 AS HUGEINT)))
                    // (2 * abs(CAST(p.revenue * 100 AS HUGEINT)))) / 100.0 END"""


def growth_sql(where: str, source: str = "warehouse_facts", prelude: str = "") -> str:
    """Quarter-on-quarter growth as SQL over ``source``; ``prelude`` adds CTEs before it."""
    return f"""
WITH {prelude}q AS (
  SELECT store_id, quarter(order_date) AS quarter, sum(total_sale) AS revenue
  FROM {source} WHERE {where}
  GROUP BY ALL
)
SELECT c.store_id, c.quarter, c.revenue AS current_revenue, p.revenue AS previous_revenue,
       {GROWTH_RATE_SQL} AS growth_rate
FROM q c LEFT JOIN q p ON p.store_id = c.store_id AND p.quarter = c.quarter - 1
"""


STORE_QUARTERLY_GROWTH_SQL = growth_sql(
    "order_date >= DATE '2019-01-01' AND order_date < DATE '2020-01-01'")


# ---------------------------------------------------------------- supplier contribution

def supplier_contribution(facts: DataFrame, limit: int | None = None) -> DataFrame:
    """Sales by store, supplier and product name; names as stored, never merged."""
    df = (facts.groupBy("store_id", "store_name", "supplier_id", "supplier_name", "product_name")
          .agg(_money_sum("total_sale", "total_sales")))
    return _report(df, ["store_id", "supplier_id", "product_name", "supplier_name", "store_name"], limit)


SUPPLIER_CONTRIBUTION_SQL = """
SELECT store_id, store_name, supplier_id, supplier_name, product_name, sum(total_sale) AS total_sales
FROM warehouse_facts GROUP BY ALL
"""


# ---------------------------------------------------------------- seasons and half-years

def seasonal_sales(facts: DataFrame, limit: int | None = None) -> DataFrame:
    """Product-name sales by season, years pooled; a null date counts as Winter."""
    df = (facts.groupBy("product_name", cal.season("order_date").alias("season"))
          .agg(_money_sum("total_sale", "total_sales")))
    return _report(df, ["product_name", "season"], limit)


SEASONAL_SALES_SQL = """
SELECT product_name,
       CASE WHEN month(order_date) BETWEEN 3 AND 5 THEN 'Spring'
            WHEN month(order_date) BETWEEN 6 AND 8 THEN 'Summer'
            WHEN month(order_date) BETWEEN 9 AND 11 THEN 'Fall'
            ELSE 'Winter' END AS season,
       sum(total_sale) AS total_sales
FROM warehouse_facts GROUP BY ALL
"""


def half_year_sales(facts: DataFrame, limit: int | None = None) -> DataFrame:
    """Revenue and units per product, stored name and half-year, years pooled."""
    df = (facts.groupBy("product_id", "product_name", cal.half_year("order_date").alias("half_year"))
          .agg(_money_sum("total_sale", "total_revenue"),
               F.sum("quantity").cast("bigint").alias("total_quantity")))
    return _report(df, ["product_id", "half_year", "product_name"], limit)


HALF_YEAR_SALES_SQL = """
SELECT product_id, product_name,
       CASE WHEN month(order_date) BETWEEN 1 AND 6 THEN 'H1' ELSE 'H2' END AS half_year,
       sum(total_sale) AS total_revenue, sum(quantity) AS total_quantity
FROM warehouse_facts GROUP BY ALL
"""


# ---------------------------------------------------------------- month-on-month volatility

def revenue_volatility(facts: DataFrame, limit: int | None = None) -> DataFrame:
    """Month-on-month absolute revenue change per store and supplier id, years pooled.

    January does not look back to December, and the null-date month has no
    previous month. The percentage divides by the previous revenue, floored at 1.
    """
    monthly = (facts.groupBy("store_id", "supplier_id", F.month("order_date").alias("month"))
               .agg(_money_sum("total_sale", "current_revenue")))
    prev_frame = Window.partitionBy("store_id", "supplier_id").orderBy("month").rangeBetween(-1, -1)
    prev = F.when(F.col("month").isNotNull(), F.sum("current_revenue").over(prev_frame)).cast(MONEY)
    diff = F.abs(F.col("current_revenue") - F.coalesce(F.col("_prev"), F.lit(0))).cast(MONEY)
    divisor = F.when(F.col("_prev").isNull() | (F.col("_prev") < 1), F.lit(1).cast(MONEY)).otherwise(F.col("_prev"))
    df = (monthly.withColumn("_prev", prev)
          .withColumn("revenue_difference", diff)
          .select("store_id", "supplier_id", "month", "current_revenue", "revenue_difference",
                  percent_change(F.col("revenue_difference"), divisor).alias("revenue_volatility")))
    return _report(df, ["store_id", "supplier_id", "month"], limit)


REVENUE_VOLATILITY_SQL = """
WITH m AS (
  SELECT store_id, supplier_id, month(order_date) AS month, sum(total_sale) AS revenue
  FROM warehouse_facts GROUP BY ALL
), j AS (
  SELECT c.store_id, c.supplier_id, c.month, c.revenue AS current_revenue, p.revenue AS prev
  FROM m c LEFT JOIN m p
    ON p.store_id = c.store_id AND p.supplier_id = c.supplier_id AND p.month = c.month - 1
), d AS (
  SELECT *, abs(current_revenue - coalesce(prev, 0)) AS revenue_difference,
         CASE WHEN prev IS NULL OR prev < 1 THEN 1 ELSE prev END AS divisor FROM j
)
SELECT store_id, supplier_id, month, current_revenue, revenue_difference,
       ((2 * 10000 * CAST(revenue_difference * 100 AS HUGEINT) + CAST(divisor * 100 AS HUGEINT))
        // (2 * CAST(divisor * 100 AS HUGEINT))) / 100.0 AS revenue_volatility
FROM d
"""


# ---------------------------------------------------------------- product pairs

def product_affinity(facts: DataFrame, limit: int | None = None) -> DataFrame:
    """Number of orders holding both products, for every co-purchased pair (product1 < product2).

    A self-join on order_id: both sides read the same two columns and share one
    shuffle by order_id (Spark reuses the exchange); the pair counts are then
    combined map-side before the shuffle on the pair. An order holds at most
    one row per product, so its group is bounded by the catalogue; adaptive
    execution splits an oversized order partition across tasks.
    """
    lines = facts.select("order_id", "product_id")
    a = lines.select("order_id", F.col("product_id").alias("product1"))
    b = lines.select("order_id", F.col("product_id").alias("product2"))
    pairs = a.join(b, "order_id").where(F.col("product1") < F.col("product2"))
    df = pairs.groupBy("product1", "product2").agg(F.count(F.lit(1)).alias("purchase_count"))
    return _report(df, [F.desc("purchase_count"), "product1", "product2"], limit)


PRODUCT_AFFINITY_SQL = """
SELECT a.product_id AS product1, b.product_id AS product2, count(*) AS purchase_count
FROM warehouse_facts a JOIN warehouse_facts b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL
"""


def top_product_pairs(facts: DataFrame, k: int = 5) -> DataFrame:
    """The k pairs bought together most often; ties by product1, then product2."""
    w = Window.orderBy(F.desc("purchase_count"), "product1", "product2")
    # A global top-k: Spark plans it as TakeOrderedAndProject-like local top-k
    # per partition, so only k rows per partition reach the final sort.
    top = product_affinity(facts, limit=k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product1", "product2", "purchase_count")


TOP_PRODUCT_PAIRS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY purchase_count DESC, product1, product2) AS INTEGER) AS rank,
       product1, product2, purchase_count
FROM (""" + PRODUCT_AFFINITY_SQL + """)
ORDER BY purchase_count DESC, product1, product2 LIMIT 5
"""


# ---------------------------------------------------------------- rollup

def revenue_rollup(facts: DataFrame, limit: int | None = None) -> DataFrame:
    """Revenue rolled up over store, supplier, product and year, with its grouping level.

    A rollup copies its input once per level, so the facts are summed to the finest level first.
    """
    levels = ["store_id", "supplier_id", "product_id", "year"]
    finest = (facts.groupBy(*levels[:3], F.year("order_date").alias("year"))
              .agg(_money_sum("total_sale", "revenue")))
    rolled = finest.rollup(*levels).agg(_money_sum("revenue", "total_revenue"), F.grouping_id().alias("_gid"))
    df = rolled.select((F.lit(4) - F.bit_count("_gid")).cast("int").alias("grouping_level"),
                       "store_id", "supplier_id", "product_id", "year", "total_revenue")
    return _report(df, ["store_id", "supplier_id", "product_id", "year", "grouping_level"], limit)


REVENUE_ROLLUP_SQL = """
SELECT 4 - (grouping(store_id) + grouping(supplier_id) + grouping(product_id) + grouping(year)) AS grouping_level,
       store_id, supplier_id, product_id, year, sum(total_sale) AS total_revenue
FROM (SELECT *, year(order_date) AS year FROM warehouse_facts)
GROUP BY ROLLUP (store_id, supplier_id, product_id, year)
"""


# ---------------------------------------------------------------- daily spikes

def revenue_spikes(facts: DataFrame, factor: int = 2, limit: int | None = None) -> DataFrame:
    """Daily product revenue flagged 'Outlier' when above factor x the product's mean day.

    The mean covers the product's days with sales (all stored names pooled). The
    comparison daily x days > factor x total is exact decimal arithmetic.
    """
    daily = (facts.groupBy("product_id", "product_name", "order_date")
             .agg(_money_sum("total_sale", "daily_revenue")))
    per_product = Window.partitionBy("product_id")
    total = F.sum("daily_revenue").over(per_product)
    days = F.count(F.lit(1)).over(per_product)
    df = (daily.withColumn("_total", total).withColumn("_days", days)
          .select("product_id", "product_name", "order_date", "daily_revenue",
                  (F.col("_total").cast("double") / F.col("_days")).alias("avg_daily_revenue"),
                  F.when(F.col("daily_revenue") * F.col("_days") > F.lit(factor) * F.col("_total"), "Outlier")
                  .otherwise("Normal").alias("revenue_spike_flag")))
    return _report(df, ["product_id", "order_date", "product_name"], limit)


REVENUE_SPIKES_SQL = """
WITH d AS (
  SELECT product_id, product_name, order_date, sum(total_sale) AS daily_revenue
  FROM warehouse_facts GROUP BY ALL
), s AS (
  SELECT product_id, sum(daily_revenue) AS total, count(*) AS days FROM d GROUP BY ALL
)
SELECT d.product_id, d.product_name, d.order_date, d.daily_revenue,
       CAST(s.total AS DOUBLE) / s.days AS avg_daily_revenue,
       CASE WHEN d.daily_revenue * s.days > 2 * s.total THEN 'Outlier' ELSE 'Normal' END AS revenue_spike_flag
FROM d JOIN s USING (product_id)
"""


# ---------------------------------------------------------------- quarterly store sales view

def store_quarterly_sales(facts: DataFrame, limit: int | None = None) -> DataFrame:
    """Quarterly sales per store id and stored name, years pooled (null date: null quarter)."""
    df = (facts.groupBy("store_id", "store_name", F.quarter("order_date").alias("quarter"))
          .agg(_money_sum("total_sale", "total_quarterly_sales")))
    return _report(df, ["store_name", "quarter", "store_id"], limit)


STORE_QUARTERLY_SALES_SQL = """
SELECT store_id, store_name, quarter(order_date) AS quarter, sum(total_sale) AS total_quarterly_sales
FROM warehouse_facts GROUP BY ALL
"""


def publish_store_quarterly_sales(spark: SparkSession, facts_path: str,
                                  view: str = "store_quarterly_sales", permanent: bool = False) -> DataFrame:
    """Drop and recreate the view ``view`` over the fact files at ``facts_path``.

    The view is stored as SQL text, so every query of it lists the folder again
    and shows facts appended after it was created. By default it is a session
    view; ``permanent=True`` puts it in the session catalog's current database.
    """
    kind = "VIEW" if permanent else "TEMPORARY VIEW"
    spark.sql(f"DROP VIEW IF EXISTS {view}")
    spark.sql(f"""
        CREATE OR REPLACE {kind} {view} AS
        SELECT store_id, store_name, quarter(order_date) AS quarter,
               CAST(sum(total_sale) AS DECIMAL(28,2)) AS total_quarterly_sales
        FROM parquet.`{facts_path}`
        GROUP BY store_id, store_name, quarter(order_date)""")
    return spark.table(view)
