"""Streams end equal to the same query over the whole feed, whatever the order of arrival."""

import datetime as dt
import glob
import os
from decimal import Decimal

from martflow import schemas
from martflow.operators import enrich, load
from martflow.session import run_dir
from martflow.sources.tables import read_table
from martflow.streaming import facts, monitors
from oracle import assert_same_rows


def _arriving(spark, folder, out, parts=3):
    """Order lines as a stream of ``parts`` files, in no order, so that equal arrival times fall in different batches."""
    read_table(spark, folder, "order_lines").repartition(parts).write.parquet(f"{out}/arriving")
    return spark.readStream.schema(schemas.ORDER_LINES).option("maxFilesPerTrigger", 1).parquet(f"{out}/arriving")


def test_monitors_equal_whole_feed_queries(spark, folder):
    out = run_dir(spark, "t-monitors")
    products = read_table(spark, folder, "products_data")
    monitors.stream_dedupe(spark, _arriving(spark, folder, out), f"{out}/first", f"{out}/ck1")
    assert_same_rows(monitors.first_lines(spark, f"{out}/first").select(*schemas.ORDER_LINE_COLUMNS),
                     monitors.DEDUPE_ORDER_LINES_SQL, folder)
    stream = spark.readStream.schema(schemas.ORDER_LINES).option("maxFilesPerTrigger", 1).parquet(f"{out}/arriving")
    monitors.stream_late_lines(stream, f"{out}/late", f"{out}/ck2")
    assert_same_rows(spark.read.parquet(f"{out}/late").select(*schemas.ORDER_LINE_COLUMNS, "delay_days"),
                     monitors.LATE_LINES_SQL, folder)
    monitors.stream_unmatched_lines(stream, products, f"{out}/unmatched", f"{out}/ck3")
    assert_same_rows(spark.read.parquet(f"{out}/unmatched").select(*schemas.ORDER_LINE_COLUMNS),
                     enrich.UNMATCHED_TRANSACTIONS_SQL, folder)
    monitors.stream_hourly_arrivals(spark, stream, f"{out}/hourly", f"{out}/ck4", snapshot_every=2)
    assert_same_rows(monitors.hourly_arrivals(spark, f"{out}/hourly"), monitors.HOURLY_ARRIVALS_SQL, folder)


def test_time_rules_do_not_depend_on_the_session_time_zone(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lines = read_table(spark, folder, "order_lines")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_rows(monitors.late_lines(read_table(spark, folder, "order_lines")), monitors.LATE_LINES_SQL, folder)
        assert_same_rows(monitors.hourly_arrivals_batch(read_table(spark, folder, "order_lines")),
                         monitors.HOURLY_ARRIVALS_SQL, folder)
        out = run_dir(spark, "t-since-tz")
        load.write_facts(read_table(spark, folder, "warehouse_facts"), f"{out}/facts", mode="errorifexists")
        added = load.load_since(spark, read_table(spark, folder, "order_lines"),
                                read_table(spark, folder, "products_data"),
                                read_table(spark, folder, "customers_data"), f"{out}/facts", f"{out}/state",
                                "2024-07-01 00:00:00")
        assert_same_rows(added, load.INCREMENTAL_LOAD_SINCE_SQL, folder)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert lines.count() > 0


def _one_file_per_batch(spark, rows, schema, path):
    """A stream that reads each list of ``rows`` as one batch, in that order."""
    for i, part in enumerate(rows):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{path}/{i}")
        os.utime(next(p for p in glob.glob(f"{path.removeprefix('file:')}/{i}/*.parquet")), (1_700_000_000 + i,) * 2)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{path}/*")


def test_a_later_batch_overrules_a_stored_fact(spark):
    """Made-up lines: key (1, 1) ties on its arrival time across batches, (2, 1) arrives backwards, (3, 1) was stored before."""
    out = run_dir(spark, "t-overrule")
    day, at = dt.date(2024, 1, 5), lambda h: dt.datetime(2024, 1, 6, h, tzinfo=dt.timezone.utc)
    products = spark.createDataFrame([(1, "Pen", Decimal("2.00"), 1, "S", 1, "Shop", at(0))], schemas.PRODUCTS)
    customers = spark.createDataFrame([(7, "Ann", "F", at(0))], schemas.CUSTOMERS)
    line = lambda order, quantity, hour: (order, day, 1, quantity, 7, "t", at(hour))
    stored = spark.createDataFrame([(3, day, 1, 7, "Ann", "F", 9, "Pen", Decimal("2.00"), 1, "S", 1, "Shop", Decimal("18.00"))], schemas.FACTS)
    load.write_facts(stored, f"{out}/facts", mode="errorifexists")
    batches = [[line(1, 5, 3), line(2, 4, 9)], [line(1, 3, 3), line(2, 6, 8), line(3, 1, 0)], [line(1, 8, 3), line(2, 2, 7)]]
    stream = _one_file_per_batch(spark, batches, schemas.ORDER_LINES, f"{out}/lines")
    facts.stream_facts(spark, stream, products, customers, f"{out}/facts", f"{out}/state", f"{out}/checkpoint",
                       on_added=[facts.daily_revenue_partials(f"{out}/daily")])
    rows = facts.streamed_facts(spark, f"{out}/facts", facts.line_changes(spark, f"{out}/state")).collect()
    assert sorted((r.order_id, r.quantity, r.total_sale) for r in rows) == [
        (1, 3, Decimal("6.00")), (2, 2, Decimal("4.00")), (3, 9, Decimal("18.00"))]
    daily = facts.daily_revenue(spark, f"{out}/daily").collect()
    assert [(r.store_id, r.order_date, r.revenue, r.lines) for r in daily] == [(1, day, Decimal("10.00"), 2)]
