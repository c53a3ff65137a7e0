"""Product analyses, the star schema and restated names against SQL, and their laws."""

import pytest
from pyspark.sql import functions as F

from martflow.operators import products, reports
from martflow.sources.tables import read_table
from oracle import assert_same_rows


@pytest.mark.parametrize("fn,sql", [
    (products.product_sales_by_gender, products.PRODUCT_SALES_BY_GENDER_SQL),
    (products.product_affinity_by_store, products.PRODUCT_AFFINITY_BY_STORE_SQL),
    (products.price_change_impact, products.PRICE_CHANGE_IMPACT_SQL),
], ids=["gender", "affinity", "price"])
def test_product_analysis_matches_sql(spark, folder, fn, sql):
    assert assert_same_rows(fn(read_table(spark, folder, "warehouse_facts")), sql, folder) > 0


def test_price_change_windows(spark):
    # Made-up sales: 2.00 until 10 January, then 3.00, then back to 2.00 long after.
    rows = [(1, "2020-01-01", 1, 5, 2), (2, "2020-01-10", 1, 1, 2), (3, "2020-01-10", 1, 4, 3), (4, "2020-06-01", 1, 7, 2)]
    facts = spark.createDataFrame(rows, "order_id long, day string, product_id long, quantity int, price int").selectExpr(
        "order_id", "to_date(day) AS order_date", "product_id", "quantity", "CAST(price AS decimal(10,2)) AS product_price",
        "CAST(quantity * price AS decimal(18,2)) AS total_sale")
    got = [(str(r.change_date), int(r.old_price), int(r.new_price), r.units_before, int(r.revenue_before), r.units_after,
            int(r.revenue_after)) for r in products.price_change_impact(facts).orderBy("change_date").collect()]
    assert got == [("2020-01-10", 2, 3, 5, 10, 5, 14), ("2020-06-01", 3, 2, 0, 0, 7, 14)]


def test_store_pairs_never_exceed_all_pairs(spark, data_root):
    facts = read_table(spark, f"{data_root}/sf0.001", "warehouse_facts")
    by_store = products.product_affinity_by_store(facts).groupBy("product1", "product2").agg(F.sum("purchase_count").alias("n"))
    both = by_store.join(reports.product_affinity(facts), ["product1", "product2"], "left")
    assert both.where("purchase_count IS NULL OR n > purchase_count").count() == 0
