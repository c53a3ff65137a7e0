"""Fact summaries against their SQL statement run on DuckDB, plus their laws."""

import pytest
from pyspark.sql import functions as F

from martflow.operators import analytics as a
from martflow.sources.tables import read_table
from oracle import assert_same_rows

FACT_CASES = [
    (a.order_summary, a.ORDER_SUMMARY_SQL),
    (a.monthly_order_value, a.MONTHLY_ORDER_VALUE_SQL),
    (a.store_daily_revenue, a.STORE_DAILY_REVENUE_SQL),
    (a.customer_revenue_summary, a.CUSTOMER_REVENUE_SUMMARY_SQL),
    (a.supplier_yearly_revenue, a.SUPPLIER_YEARLY_REVENUE_SQL),
    (a.product_price_history, a.PRODUCT_PRICE_HISTORY_SQL),
    (a.product_monthly_growth, a.PRODUCT_MONTHLY_GROWTH_SQL),
    (a.basket_size_distribution, a.BASKET_SIZE_DISTRIBUTION_SQL),
    (a.supplier_share_of_store, a.SUPPLIER_SHARE_OF_STORE_SQL),
    (a.customer_cohort_retention, a.CUSTOMER_COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("fn,sql", FACT_CASES, ids=[c[0].__name__ for c in FACT_CASES])
def test_summary_matches_sql(spark, folder, fn, sql):
    assert assert_same_rows(fn(read_table(spark, folder, "warehouse_facts")), sql, folder) > 0


def test_quality_audit_and_time_ids(spark, folder):
    facts = read_table(spark, folder, "warehouse_facts")
    assert_same_rows(a.facts_quality_audit(facts, read_table(spark, folder, "customers_data")),
                     a.FACTS_QUALITY_AUDIT_SQL, folder)
    assert_same_rows(a.time_id_mismatches(read_table(spark, folder, "order_lines")), a.TIME_ID_MISMATCHES_SQL,
                     folder)


def test_basket_sizes_cover_every_row(spark, folder):
    facts = read_table(spark, folder, "warehouse_facts")
    dist = a.basket_size_distribution(facts)
    assert dist.agg(F.sum(F.col("basket_size") * F.col("orders"))).first()[0] == facts.count()
