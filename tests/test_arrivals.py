"""Lines with the product row of their arrival, likely products for unknown ids, and pruned reads of a stream's log."""

import datetime as dt

import pytest

from martflow.operators import keys, mistyped, prices
from martflow.session import run_dir
from martflow.sources.tables import read_table
from martflow.streaming.changes import KeyedChanges
from oracle import assert_same_rows


@pytest.mark.parametrize("broadcast_rows", [2_000_000, 1])
def test_lines_get_the_product_row_of_their_arrival(spark, folder, broadcast_rows):
    found = prices.enrich_as_of_arrival(read_table(spark, folder, "order_lines"), read_table(spark, folder, "products_data"), broadcast_rows)
    assert assert_same_rows(found, prices.ENRICH_AS_OF_ARRIVAL_SQL, folder)


def test_later_deliveries_do_not_change_earlier_lines(spark):
    # Made-up deliveries of product 1 on days 2 and 4, and lines that arrive on each day.
    day = lambda n: dt.datetime(2024, 1, n)
    products = spark.createDataFrame([(1, "old", 1, "s", 1, "t", day(2)), (1, "new", 1, "s", 1, "t", day(4))],
                                     "product_id long, product_name string, supplier_id long, supplier_name string, "
                                     "store_id long, store_name string, loaded_at timestamp").selectExpr("*", "2.5BD AS product_price")
    lines = spark.createDataFrame([(n, None, 1, 3, 2, day(n)) for n in range(1, 6)] + [(9, None, None, 3, 2, day(5))],
                                  "order_id long, order_date date, product_id long, customer_id long, quantity int, received_at timestamp")
    found = {r.order_id: r.product_name for r in prices.enrich_as_of_arrival(lines, products).collect()}
    assert found == {1: None, 2: "old", 3: "old", 4: "new", 5: "new", 9: None}


def test_likely_products_equal_a_full_comparison(spark, folder):
    found = mistyped.likely_products(read_table(spark, folder, "order_lines"), read_table(spark, folder, "products_data"))
    assert_same_rows(found, mistyped.LIKELY_PRODUCTS_SQL, folder)


def test_each_typing_error_is_named(spark):
    products = spark.createDataFrame([(1234, "a")], "product_id long, product_name string").selectExpr(
        "*", "1.0 AS product_price", "1L AS supplier_id", "'s' AS supplier_name", "1L AS store_id", "'t' AS store_name",
        "current_timestamp() AS loaded_at")
    lines = spark.createDataFrame([(p,) for p in (1235, 124, 12334, 1324, 2143, 4321, 1234, None, 1235)], "product_id long")
    found = {r.product_id: (r.lines, r.error) for r in mistyped.likely_products(lines, products).collect()}
    assert found == {1235: (2, "digit wrong"), 124: (1, "digit missing"), 12334: (1, "digit too many"), 1324: (1, "digits swapped"),
                     2143: (1, None), 4321: (1, None)}


def test_a_batch_reads_only_the_ranges_of_a_large_log_that_it_touches(spark, monkeypatch):
    """Made-up rows (id, rank): the third batch overrules one row of the first and one without id."""
    monkeypatch.setattr(keys, "RANGE_PRUNING_BYTES", 0)
    changes = KeyedChanges(spark, run_dir(spark, "log") + "/log", ["id"], ["rank"])
    batch = lambda rows: spark.createDataFrame(rows, "id long, rank long")
    far = 10 << 20
    for number, rows in enumerate([[(1, 5), (2, 5), (None, 5)], [(far, 5), (far + 1, 5)], [(2, 3), (None, 2), (3, 1)]]):
        changes.stage(batch(rows), number, batch(rows))
    assert sorted(((r.id or 0), r.rank) for r in changes.rows().collect()) == [(0, 2), (1, 5), (2, 3), (3, 1), (far, 5), (far + 1, 5)]
    later = batch([(far, 4)])
    plan = changes._changes(later, 3, later, None)._jdf.queryExecution().toString()
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "GreaterThanOrEqual(id" in line]
    assert pushed, plan
