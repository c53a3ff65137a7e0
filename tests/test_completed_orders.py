"""Orders handed on by the stream equal the same rule over the whole feed, also across a restart."""

from pyspark.sql import functions as F

from martflow import schemas
from martflow.session import run_dir
from martflow.sources.tables import read_table
from martflow.streaming import orders
from oracle import assert_same_rows


def test_stream_equals_whole_feed(spark, folder):
    out = run_dir(spark, "t-orders")
    products = read_table(spark, folder, "products_data")
    parts = read_table(spark, folder, "order_lines").repartitionByRange(3, "received_at").withColumn("part", F.spark_partition_id())
    parts.write.partitionBy("part").parquet(f"{out}/parts")

    def arrive_and_stream(*numbers):
        for n in numbers:  # one file after the other, as the stream takes them by age
            spark.read.parquet(f"{out}/parts/part={n}").coalesce(1).write.mode("append").parquet(f"{out}/lines")
        stream = spark.readStream.schema(schemas.ORDER_LINES).option("maxFilesPerTrigger", 1).parquet(f"{out}/lines")
        orders.stream_completed_orders(spark, stream, products, out, f"{out}/checkpoint")

    arrive_and_stream(0, 1)
    arrive_and_stream(2)
    assert assert_same_rows(orders.completed_orders(spark, out), orders.COMPLETED_ORDERS_SQL, folder) > 0
    assert assert_same_rows(orders.stragglers(spark, out), orders.STRAGGLERS_SQL, folder) > 0


def test_time_passes_with_lines_of_no_order(spark, data_root):
    day = "TIMESTAMP '2024-01-0{} 00:00:00'".format
    values = [(1, 5, 1), (1, 6, 1), ("NULL", 5, 2), (1, 5, 3)]  # order, product, day
    rows = [f"SELECT {o} order_id, DATE '2024-01-01' order_date, {p} product_id, 2 quantity, 1 customer_id, '' time_id, {day(d)} received_at"
            for o, p, d in values]
    out = run_dir(spark, "t-orders-time")
    products = read_table(spark, f"{data_root}/sf0.001", "products_data")

    def stream(number):
        lines = spark.sql(rows[number]).select(*[F.col(f.name).cast(f.dataType) for f in schemas.ORDER_LINES])
        lines.write.mode("append").parquet(f"{out}/lines")
        arriving = spark.readStream.schema(schemas.ORDER_LINES).parquet(f"{out}/lines")
        orders.stream_completed_orders(spark, arriving, products, out, f"{out}/checkpoint")

    stream(0)
    stream(1)
    assert orders.completed_orders(spark, out).count() == 0
    stream(2)
    assert [(r.order_id, r.products, r.units) for r in orders.completed_orders(spark, out).collect()] == [(1, 2, 4)]
    stream(3)
    assert orders.completed_orders(spark, out).count() == 1
    assert [r.product_id for r in orders.stragglers(spark, out).collect()] == [5]
