"""Small made-up cases: CSV round trips, replaced landing files, closed stores and masters that grow under a stream."""

import pytest

from martflow.operators import forecast
from martflow.session import run_dir
from martflow.sources.files import export_csv, read_exported_csv
from martflow.streaming.facts import _MasterCache


def test_csv_round_trip_keeps_empty_text_nulls_quotes_and_line_breaks(spark):
    rows = [(1, ""), (2, None), (3, 'a "quoted", word'), (4, "two\nlines"), (5, '""'), (6, " padded ")]
    df = spark.createDataFrame(rows, "id long, name string")
    path = f"{run_dir(spark, 't-csv')}/names"
    export_csv(df, path)
    assert sorted(tuple(r) for r in read_exported_csv(spark, path, df.schema).collect()) == rows


def test_forecast_starts_after_the_last_month_of_the_table(spark):
    rows = [(1, f"2020-{m:02d}-05", 100) for m in range(1, 13)] + [(2, "2020-01-05", 100), (2, "2020-02-05", 100)]
    facts = spark.createDataFrame(rows, "store_id long, day string, total_sale int").selectExpr(
        "store_id", "to_date(day) AS order_date", "total_sale")
    got = {(r.store_id, r.year, r.month): r.forecast_revenue for r in forecast.store_revenue_forecast(facts).collect()}
    assert sorted(got) == [(s, 2021, m) for s in (1, 2) for m in (1, 2, 3)]
    assert got[1, 2021, 1] == 100 and got[2, 2021, 3] == 0


def test_refreshed_masters_hold_new_products(spark):
    path = run_dir(spark, "t-masters")

    def add(product):
        spark.sql(f"""SELECT {product}L AS product_id, 'Lamp' AS product_name, CAST(2 AS decimal(10,2)) AS product_price,
                      1L AS supplier_id, 'Acme' AS supplier_name, 1L AS store_id, 'North' AS store_name,
                      current_timestamp() AS loaded_at""").write.mode("append").parquet(f"{path}/products")

    customers = spark.sql("SELECT 1L AS customer_id, 'Ada' AS customer_name, 'Female' AS gender, current_timestamp() AS loaded_at")

    def read():
        return spark.read.parquet(f"{path}/products"), customers

    add(1)
    cache = _MasterCache(*read(), 1, read)
    assert cache.get().products.count() == 1
    add(2)
    refreshed = cache.get()
    assert refreshed.products.count() == 2 and refreshed.products.is_cached
    with pytest.raises(ValueError):
        _MasterCache(*read(), 1, None)
