"""The key helpers the loads are built on, on small made-up rows with a hot key and nulls."""

from pyspark.sql import functions as F

from martflow.operators.keys import drop_stored_keys, first_per_key, hot_keys, key_ranges, skew_safe_left_join
from oracle import normalized


def test_first_per_key_orders_nulls_first_and_keeps_null_keys(spark):
    # Made-up rows: key 1 has a null in the first order column, key None is a key of its own.
    df = spark.createDataFrame([(1, 5, "b"), (1, None, "z"), (1, 5, "a"), (2, 3, None), (2, 3, "a"),
                                (None, 9, "x"), (None, 1, "y")], "k int, q int, s string")
    got = sorted(first_per_key(df, ["k"], ["q"]).collect(), key=lambda r: (r.k is not None, r.k))
    assert [tuple(r) for r in got] == [(None, 1, "y"), (1, None, "z"), (2, 3, None)]
    assert first_per_key(df.repartition(5), ["k"], ["q"]).count() == 3


def test_salted_join_equals_plain_join(spark):
    # Made-up lines: customer 7 holds most rows, some customer ids are null or unknown.
    lines = spark.createDataFrame(
        [(i, 7 if i % 10 else (None if i % 20 == 0 else i // 10)) for i in range(2000)],
        "line long, customer_id long")
    customers = spark.createDataFrame([(7, "Hot"), (3, "Three"), (5, "Five")], "customer_id long, name string")
    hot = hot_keys(lines, "customer_id", share=0.2)
    assert hot == [7]
    salted = skew_safe_left_join(lines, customers, "customer_id", hot, salts=8)
    plain = lines.join(customers, "customer_id", "left").select("line", "customer_id", "name")
    assert normalized(salted.select("line", "customer_id", "name").collect()) == normalized(plain.collect())


def test_insert_ignore_paths_agree(spark):
    # Made-up keys: half already stored.
    incoming = spark.createDataFrame([(i, i % 7) for i in range(300)], "order_id long, product_id long")
    stored = spark.createDataFrame([(i, i % 7) for i in range(0, 300, 2)], "order_id long, product_id long")
    keys = ["order_id", "product_id"]
    small = drop_stored_keys(incoming, stored, keys)
    large = drop_stored_keys(incoming, stored, keys, broadcast_rows=10)
    assert normalized(small.collect()) == normalized(large.collect())
    assert small.count() == 150 and small.where(F.col("order_id") % 2 == 0).count() == 0


def test_key_ranges_keep_the_widest_gaps(spark):
    keys = spark.createDataFrame([(i << 4,) for i in (1, 2, 5, 50, 51, 53, 400)], "id long")
    assert key_ranges(keys, "id", shift=4, max_ranges=3) == [(16, 95), (800, 863), (6400, 6415)]
