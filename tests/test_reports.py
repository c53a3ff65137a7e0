"""Reports against their SQL statement run on DuckDB, plus the laws they promise."""

import pytest
from pyspark.sql import functions as F

from martflow.operators import reports
from martflow.sources.tables import read_table
from oracle import assert_same_rows, normalized

CASES = [
    (reports.product_revenue_by_month_daytype, reports.PRODUCT_REVENUE_BY_MONTH_DAYTYPE_SQL),
    (reports.top_products, reports.TOP_PRODUCTS_SQL),
    (reports.store_quarterly_growth, reports.STORE_QUARTERLY_GROWTH_SQL),
    (reports.supplier_contribution, reports.SUPPLIER_CONTRIBUTION_SQL),
    (reports.seasonal_sales, reports.SEASONAL_SALES_SQL),
    (reports.revenue_volatility, reports.REVENUE_VOLATILITY_SQL),
    (reports.product_affinity, reports.PRODUCT_AFFINITY_SQL),
    (reports.top_product_pairs, reports.TOP_PRODUCT_PAIRS_SQL),
    (reports.revenue_rollup, reports.REVENUE_ROLLUP_SQL),
    (reports.half_year_sales, reports.HALF_YEAR_SALES_SQL),
    (reports.revenue_spikes, reports.REVENUE_SPIKES_SQL),
    (reports.store_quarterly_sales, reports.STORE_QUARTERLY_SALES_SQL),
]


@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, report, sql):
    facts = read_table(spark, folder, "warehouse_facts")
    assert assert_same_rows(report(facts), sql, folder) > 0


def test_totals_are_preserved(spark, folder):
    facts = read_table(spark, folder, "warehouse_facts")
    total = facts.agg(F.sum("total_sale")).first()[0]
    assert reports.supplier_contribution(facts).agg(F.sum("total_sales")).first()[0] == total
    assert reports.seasonal_sales(facts).agg(F.sum("total_sales")).first()[0] == total
    rollup = reports.revenue_rollup(facts)
    for level in range(5):
        assert rollup.where(F.col("grouping_level") == level).agg(F.sum("total_revenue")).first()[0] == total


def test_results_do_not_depend_on_partitioning(spark, folder):
    facts = read_table(spark, folder, "warehouse_facts")
    a = normalized(reports.revenue_volatility(facts).collect())
    b = normalized(reports.revenue_volatility(facts.repartition(7, "order_id")).collect())
    assert a == b


def test_growth_rate_rounds_half_away_from_zero(spark):
    # Made-up facts: a store whose second quarter is 2/3 of the first, and one
    # whose rate lands exactly on a half cent.
    rows = [
        (1, "2019-01-10", 1, 300.00), (1, "2019-04-10", 1, 200.00),
        (2, "2019-01-10", 2, 8.00), (2, "2019-04-10", 2, 8.001),
        (3, "2019-01-10", 3, 0.00), (3, "2019-04-10", 3, 5.00),
        (4, "2019-04-10", 4, 5.00),
    ]
    df = spark.createDataFrame(rows, "store_id long, d string, product_id long, amount double").select(
        "store_id", F.to_date("d").alias("order_date"), "product_id",
        F.col("amount").cast("decimal(18,2)").alias("total_sale"))
    got = {(r.store_id, r.quarter): r.growth_rate for r in reports.store_quarterly_growth(df).collect()}
    assert got[(1, 1)] is None and got[(1, 2)] == -33.33
    assert got[(2, 2)] == 0.0
    assert got[(3, 2)] is None  # previous revenue zero
    assert got[(4, 2)] is None  # no first quarter


def test_five_row_reports_follow_report_order(spark, folder):
    facts = read_table(spark, folder, "warehouse_facts")
    full = reports.revenue_volatility(facts).orderBy("store_id", "supplier_id", "month").collect()
    assert reports.revenue_volatility(facts, limit=5).collect() == full[:5]
    pairs = reports.product_affinity(facts).orderBy(F.desc("purchase_count"), "product1", "product2").collect()
    assert reports.product_affinity(facts, limit=5).collect() == pairs[:5]
    top = reports.top_product_pairs(facts).collect()
    assert [(r.product1, r.product2, r.purchase_count) for r in top] == [tuple(p) for p in pairs[:5]]
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    for report in (reports.supplier_contribution, reports.seasonal_sales, reports.half_year_sales,
                   reports.revenue_spikes, reports.store_quarterly_sales, reports.revenue_rollup):
        assert len(report(facts, limit=5).collect()) == min(5, report(facts).count())


def test_quarterly_view_shows_facts_loaded_later(spark, data_root):
    from martflow.operators import load
    from martflow.session import run_dir
    folder = f"{data_root}/sf0.001"
    out = run_dir(spark, "t-view")
    facts = read_table(spark, folder, "warehouse_facts")
    early = F.col("order_date") < F.lit("2022-01-01").cast("date")
    first = facts.where(early)
    load.write_facts(first, f"{out}/facts", mode="errorifexists")
    view = reports.publish_store_quarterly_sales(spark, f"{out}/facts")
    before = view.agg(F.sum("total_quarterly_sales")).first()[0]
    load.write_facts(facts.where(~early | F.col("order_date").isNull()), f"{out}/facts")
    after = spark.table("store_quarterly_sales").agg(F.sum("total_quarterly_sales")).first()[0]
    assert before == first.agg(F.sum("total_sale")).first()[0]
    assert after == facts.agg(F.sum("total_sale")).first()[0]
