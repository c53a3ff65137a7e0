"""Master data, enrichment and fact loads against SQL on DuckDB, plus the load laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martflow.operators import enrich, load, master
from martflow.schemas import FACT_COLUMNS
from martflow.session import run_dir
from martflow.sources.tables import read_facts, read_table
from oracle import assert_same_rows, normalized


def _inputs(spark, folder):
    return (read_table(spark, folder, "order_lines"), read_table(spark, folder, "products_data"),
            read_table(spark, folder, "customers_data"))


def _seed(spark, folder, name):
    out = run_dir(spark, name)
    load.write_facts(read_table(spark, folder, "warehouse_facts"), f"{out}/facts", mode="errorifexists")
    return out, f"{out}/facts"


@pytest.mark.parametrize("fn,table,sql", [
    (master.customer_master_current, "customers_data", master.CUSTOMER_MASTER_CURRENT_SQL),
    (master.product_master_current, "products_data", master.PRODUCT_MASTER_CURRENT_SQL),
    (master.customer_version_conflicts, "customers_data", master.CUSTOMER_VERSION_CONFLICTS_SQL),
    (master.product_redelivery_conflicts, "products_data", master.PRODUCT_REDELIVERY_CONFLICTS_SQL),
    (master.supplier_name_conflicts, "products_data", master.SUPPLIER_NAME_CONFLICTS_SQL),
], ids=lambda x: getattr(x, "__name__", "")[:40] if callable(x) else None)
def test_master_matches_sql(spark, folder, fn, table, sql):
    assert_same_rows(fn(read_table(spark, folder, table)), sql, folder)


@pytest.mark.parametrize("broadcast_rows", [2_000_000, 5])
def test_enrich_matches_sql_on_both_join_paths(spark, folder, broadcast_rows):
    lines, products, customers = _inputs(spark, folder)
    df = enrich.enrich(lines, products, customers, broadcast_rows=broadcast_rows)
    assert assert_same_rows(df, enrich.ENRICH_TRANSACTIONS_SQL, folder) > 0


def test_enriched_plus_unmatched_are_all_lines(spark, folder):
    lines, products, customers = _inputs(spark, folder)
    assert_same_rows(enrich.unmatched(lines, products), enrich.UNMATCHED_TRANSACTIONS_SQL, folder)
    assert_same_rows(enrich.unmatched_product_summary(lines, products), enrich.UNMATCHED_PRODUCT_SUMMARY_SQL,
                     folder)
    assert enrich.enrich(lines, products, customers).count() + enrich.unmatched(lines, products).count() \
        == lines.count()


@pytest.mark.parametrize("broadcast_rows", [2_000_000, 5])
def test_load_facts_and_rerun(spark, folder, broadcast_rows):
    lines, products, customers = _inputs(spark, folder)
    out, target = _seed(spark, folder, "t-load")
    after = load.load_facts(spark, lines, products, customers, target, unmatched_path=f"{out}/unmatched",
                            broadcast_rows=broadcast_rows)
    assert assert_same_rows(after, load.LOAD_FACTS_SQL, folder) > 0
    assert after.groupBy("order_id", "product_id").count().where("count > 1").count() == 0
    again = load.load_facts(spark, lines, products, customers, target, unmatched_path=f"{out}/unmatched",
                            broadcast_rows=broadcast_rows)
    assert again.count() == after.count()
    assert spark.read.parquet(f"{out}/unmatched").count() == enrich.unmatched(lines, products).count()


def test_load_by_order_key(spark, folder):
    lines, products, customers = _inputs(spark, folder)
    _, target = _seed(spark, folder, "t-load-order")
    after = load.load_facts(spark, lines, products, customers, target, keys=["order_id"])
    assert_same_rows(after, load.LOAD_FACTS_ORDER_KEY_SQL, folder)
    again = load.load_facts(spark, lines, products, customers, target, keys=["order_id"])
    assert again.count() == after.count()


def test_rebuild(spark, folder):
    lines, products, customers = _inputs(spark, folder)
    out = run_dir(spark, "t-rebuild")
    df = load.rebuild_facts(spark, lines, products, customers, f"{out}/facts")
    n = assert_same_rows(df, load.REBUILD_FACTS_SQL, folder)
    assert n == enrich.enrich(lines, products, customers).select("order_id", "product_id").distinct().count()
    assert sorted(p.name for p in __import__("pathlib").Path(f"{out}/facts".replace("file:", "")).iterdir()
                  if p.name.startswith("order_year="))


def test_incremental_load_resumes_after_mark(spark, folder):
    lines, products, customers = _inputs(spark, folder)
    out, target = _seed(spark, folder, "t-since")
    first = load.load_since(spark, lines, products, customers, target, f"{out}/state", "2024-07-01 00:00:00")
    assert_same_rows(first, load.INCREMENTAL_LOAD_SINCE_SQL, folder)
    second = load.load_since(spark, lines, products, customers, target, f"{out}/state", "2024-07-01 00:00:00")
    assert second.count() == 0
    before = read_facts(spark, target).count()
    assert before == read_table(spark, folder, "warehouse_facts").count() + first.count()


def test_reconciliation(spark, folder):
    lines, products, _ = _inputs(spark, folder)
    facts = read_table(spark, folder, "warehouse_facts")
    rec = load.load_reconciliation(lines, products, facts)
    assert_same_rows(rec, load.LOAD_RECONCILIATION_SQL, folder)
    total = rec.agg(*[F.sum(c).alias(c) for c in ["lines", "unmatched", "already_loaded", "duplicates",
                                                   "loaded"]]).first()
    assert total.lines == total.unmatched + total.already_loaded + total.duplicates + total.loaded
    added = load.new_facts(lines, products, read_table(spark, folder, "customers_data"), facts)
    assert total.loaded == added.count()


def test_first_received_line_wins(spark):
    # Made-up lines: one key sent three times, the earliest with the larger quantity.
    t0 = dt.datetime(2024, 1, 1, 8)
    lines = spark.createDataFrame([
        (1, dt.date(2024, 1, 1), 10, 5, 7, "20240101", t0),
        (1, dt.date(2024, 1, 1), 10, 2, 7, "20240101", t0 + dt.timedelta(hours=1)),
        (1, dt.date(2024, 1, 1), 10, 5, 7, "20240101", t0),
        (2, None, 10, None, None, None, t0),
        (3, dt.date(2024, 1, 2), None, 1, 7, "20240102", t0),
    ], "order_id long, order_date date, product_id long, quantity int, customer_id long, time_id string, "
       "received_at timestamp")
    products = spark.createDataFrame([(10, "Lamp", 2.50, 1, "Acme", 1, "North", t0)],
                                     "product_id long, product_name string, product_price double, supplier_id long, "
                                     "supplier_name string, store_id long, store_name string, loaded_at timestamp") \
        .withColumn("product_price", F.col("product_price").cast("decimal(10,2)"))
    customers = spark.createDataFrame([(7, "Ada", "Female", t0)],
                                      "customer_id long, customer_name string, gender string, loaded_at timestamp")
    got = {r.order_id: r for r in load.new_facts(lines, products, customers, None).collect()}
    assert set(got) == {1, 2}
    assert got[1].quantity == 5 and str(got[1].total_sale) == "12.50" and got[1].customer_name == "Ada"
    assert got[2].total_sale is None and got[2].customer_name is None
    assert list(load.new_facts(lines, products, customers, None).columns) == FACT_COLUMNS
    assert normalized(load.new_facts(lines.repartition(3), products, customers, None).collect()) == \
        normalized(got.values())


def test_key_ranges_cover_every_key(spark):
    from martflow.operators.keys import in_ranges, key_ranges
    # Made-up ids: clustered runs, a far outlier and a null.
    ids = [5, 6, 70_000, 70_001, 1_000_000_000, None] + list(range(200_000, 200_000 + 300_000, 977))
    df = spark.createDataFrame([(i,) for i in ids], "order_id long")
    ranges = key_ranges(df, "order_id", max_ranges=4)
    assert 1 <= len(ranges) <= 4
    assert all(any(lo <= i <= hi for lo, hi in ranges) for i in ids if i is not None)
    assert df.where(in_ranges("order_id", ranges)).count() == len(ids) - 1


def test_a_rebuild_replaces_the_table_that_readers_see(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lines, products, customers = (read_table(spark, folder, t) for t in ("order_lines", "products_data", "customers_data"))
    out = run_dir(spark, "t-rebuild-view")
    some = lines.where("order_id % 2 = 0")
    try:
        first = load.rebuild_facts(spark, some, products, customers, f"{out}/facts-1", view="rebuilt_facts").count()
        assert spark.table("rebuilt_facts").count() == first
        second = load.rebuild_facts(spark, lines, products, customers, f"{out}/facts-2", view="rebuilt_facts").count()
        assert spark.table("rebuilt_facts").count() == second > first
    finally:
        spark.sql("DROP VIEW IF EXISTS rebuilt_facts")


def test_whole_tables_are_written_by_tasks_of_bounded_size(spark, data_root, monkeypatch):
    facts = read_table(spark, f"{data_root}/sf0.001", "warehouse_facts")
    monkeypatch.setattr(load, "ROWS_PER_TASK", 200)
    path = f"{run_dir(spark, 't-whole')}/facts"
    load.write_whole_table(facts, path)
    written = spark.read.parquet(path).groupBy(F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)).count().collect()
    assert len(written) > 8 and max(r["count"] for r in written) < 2 * 200
    assert load.read_facts(spark, path).exceptAll(facts).isEmpty() and load.read_facts(spark, path).count() == facts.count()
