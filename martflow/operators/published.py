"""Stored reports, of which a load brings up to date only the periods that late lines changed.

Two reports are published for every year: revenue by product name, month and day type,
and quarter-on-quarter growth per store. Files are never rewritten. A refresh adds a new
version of the changed periods, and readers see the newest version of each period.

Every load first logs the rows that it adds below the reports' folder. A refresh works
through all logged loads that no earlier one finished, so a run that died between
loading and refreshing is made good by the next.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions import calendar as cal
from martflow.functions.money import percent_change
from martflow.operators.load import LOAD_FACTS_SQL, new_facts, write_facts
from martflow.operators.reports import GROWTH_RATE_SQL, MONEY
from martflow.sources.files import path_exists
from martflow.sources.tables import read_facts

MONTH = ["year", "month"]
STORE_QUARTER = ["store_id", "year", "quarter"]


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Revenue per product name, month and weekday or weekend, for all years; facts without a date are left out."""
    return (facts.where("order_date IS NOT NULL")
            .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                     cal.day_type("order_date").alias("day_type"), "product_name")
            .agg(F.sum("total_sale").cast(MONEY).alias("total_revenue")))


def quarterly_revenue(facts: DataFrame) -> DataFrame:
    """current_revenue per store and quarter, for all years; facts without a date are left out."""
    return (facts.where("order_date IS NOT NULL")
            .groupBy("store_id", F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"))
            .agg(F.sum("total_sale").cast(MONEY).alias("current_revenue")))


def with_growth(revenue: DataFrame) -> DataFrame:
    """``quarterly_revenue`` with the revenue of the quarter before in the same year, and the growth since."""
    before = Window.partitionBy("store_id", "year").orderBy("quarter").rangeBetween(-1, -1)
    now, previous = F.col("current_revenue"), F.col("previous_revenue")
    return (revenue.withColumn("previous_revenue", F.sum("current_revenue").over(before).cast(MONEY))
            .withColumn("growth_rate", percent_change(now - previous, previous)))


def _newest(spark: SparkSession, path: str, period: list[str]) -> DataFrame:
    """The rows of each period's newest version."""
    newest = F.max("version").over(Window.partitionBy(*period))
    return spark.read.parquet(path).withColumn("_newest", newest).where("version = _newest").drop("version", "_newest")


def published_months(spark: SparkSession, reports: str) -> DataFrame:
    """The published revenue by product name, month and day type."""
    return _newest(spark, f"{reports}/monthly", MONTH)


def published_growth(spark: SparkSession, reports: str) -> DataFrame:
    """The published quarterly growth per store."""
    return _newest(spark, f"{reports}/growth", STORE_QUARTER)


def publish_reports(facts: DataFrame, reports: str) -> None:
    """Store both reports over all of ``facts`` at the new folder ``reports``."""
    monthly_revenue(facts).write.parquet(f"{reports}/monthly/version=0")
    with_growth(quarterly_revenue(facts)).write.parquet(f"{reports}/growth/version=0")


def _numbers(spark: SparkSession, path: str, column: str) -> set[int]:
    """The numbers in ``column`` of the table at ``path``: one for each load or version."""
    return {r[0] for r in spark.read.parquet(path).select(column).distinct().collect()} if path_exists(spark, path) else set()


def _facts_of(spark: SparkSession, target: str, periods: list[tuple[int, int]], part: Column) -> DataFrame:
    """The facts of some months or quarters (``part``); only the files of their years are opened."""
    years = sorted({year for year, _ in periods})
    return reduce(DataFrame.unionByName, [
        read_facts(spark, target, year).where(cal.in_year("order_date", year) & part.isin([p for y, p in periods if y == year]))
        for year in years])


def _same(left: DataFrame, right: DataFrame) -> Column:
    """Whether two rows stand for the same quarter of a store; a null store is one of its own."""
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in STORE_QUARTER])


def load_and_refresh(spark: SparkSession, lines: DataFrame, products: DataFrame, customers: DataFrame,
                     target: str, reports: str) -> DataFrame:
    """Load new facts into the table at ``target``, then refresh the periods that late ones among them changed.

    A fact is late if its quarter is already published, for any store. Its month is computed
    again in the monthly report. In the growth report that is its store's quarter, and the
    next one in the year for its previous_revenue. Quarters that are not published yet stay so.

    Returns the refreshed rows of the growth report with the revenue that was published
    before (null if none was). A rerun loads nothing, refreshes nothing and returns no rows.
    """
    number = max(_numbers(spark, f"{reports}/loads", "load"), default=0) + 1
    new_facts(lines, products, customers, read_facts(spark, target)).write.parquet(f"{reports}/loads/load={number}")
    write_facts(read_facts(spark, f"{reports}/loads/load={number}"), target)
    return refresh_reports(spark, target, reports)


def refresh_reports(spark: SparkSession, target: str, reports: str) -> DataFrame:
    """Refresh both reports for all logged loads not yet refreshed; returns the refreshed growth rows."""
    pending = sorted(_numbers(spark, f"{reports}/loads", "load") - _numbers(spark, f"{reports}/refreshed", "load"))
    # The monthly report is written first, so it also knows the versions of runs that died.
    version = max(_numbers(spark, f"{reports}/monthly", "version")) + 1
    growth = published_growth(spark, reports)
    added = spark.read.parquet(f"{reports}/loads").where(F.col("load").isin(pending))
    late = (added.select("store_id", F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"),
                         F.month("order_date").alias("month")).distinct()
            .join(growth.select("year", "quarter").distinct(), ["year", "quarter"], "left_semi"))
    # At most one pair for each month since the first sale.
    months = [tuple(r) for r in late.select("year", "month").distinct().collect()]
    changes = f"{reports}/changes/version={version}"
    if months:
        monthly_revenue(_facts_of(spark, target, months, F.month("order_date"))).write.parquet(
            f"{reports}/monthly/version={version}")
        quarters = sorted({(year, (month + 2) // 3) for year, month in months})
        touched = late.select(*STORE_QUARTER).distinct()
        revenue = quarterly_revenue(_facts_of(spark, target, quarters, F.quarter("order_date")))
        again = revenue.join(touched, _same(revenue, touched), "left_semi")
        others = growth.join(touched, _same(growth, touched), "left_anti").select(*again.columns)
        following = touched.withColumn("quarter", F.col("quarter") + 1)
        changed = touched.unionByName(following).distinct()
        full = with_growth(again.unionByName(others))
        refreshed = full.join(changed, _same(full, changed), "left_semi")
        before = growth.select(*STORE_QUARTER, F.col("current_revenue").alias("published_revenue"))
        (refreshed.join(before, _same(refreshed, before), "left")
         .select(*[refreshed[c] for c in STORE_QUARTER], "published_revenue", "current_revenue", "previous_revenue", "growth_rate")
         .write.parquet(changes))
        spark.read.parquet(changes).drop("published_revenue").write.parquet(f"{reports}/growth/version={version}")
    if pending:
        spark.createDataFrame([(n,) for n in pending], "load int").write.mode("append").parquet(f"{reports}/refreshed")
    if months:
        return spark.read.parquet(changes)
    return growth.withColumn("published_revenue", F.col("current_revenue")).select(
        *STORE_QUARTER, "published_revenue", "current_revenue", "previous_revenue", "growth_rate").limit(0)


REFRESHED_GROWTH_SQL = f"""
WITH loaded AS ({LOAD_FACTS_SQL}),
before AS (SELECT store_id, year(order_date) AS year, quarter(order_date) AS quarter, sum(total_sale) AS revenue
           FROM warehouse_facts WHERE order_date IS NOT NULL GROUP BY ALL),
after AS (SELECT store_id, year(order_date) AS year, quarter(order_date) AS quarter, sum(total_sale) AS revenue
          FROM loaded WHERE order_date IS NOT NULL GROUP BY ALL),
late AS (SELECT DISTINCT store_id, year(order_date) AS year, quarter(order_date) AS quarter
         FROM (SELECT * FROM loaded EXCEPT ALL SELECT * FROM warehouse_facts)
         WHERE (year(order_date), quarter(order_date)) IN (SELECT (year, quarter) FROM before)),
changed AS (SELECT * FROM late UNION
            SELECT b.store_id, b.year, b.quarter FROM before b JOIN late l
            ON b.store_id = l.store_id AND b.year = l.year AND b.quarter = l.quarter + 1)
SELECT c.store_id, c.year, c.quarter, b.revenue AS published_revenue, c.revenue AS current_revenue,
       p.revenue AS previous_revenue, {GROWTH_RATE_SQL} AS growth_rate
FROM changed JOIN after c USING (store_id, year, quarter)
LEFT JOIN before b ON b.store_id = c.store_id AND b.year = c.year AND b.quarter = c.quarter
LEFT JOIN after p ON p.store_id = c.store_id AND p.year = c.year AND p.quarter = c.quarter - 1
"""
