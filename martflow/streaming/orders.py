"""Orders handed on once, as soon as no further line of them has arrived for a while.

Each micro-batch logs three tables in folders of its own: the orders that ended, the lines
that came after their order had ended, and for each product of an order still open the
line that counts so far. The next batch goes on from the open orders, and looks up which of
its own orders ended before. All of this is joins and windows over whole batches, so an
order costs no call of its own, and a replayed batch writes its folders again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow import schemas
from martflow.operators.keys import BROADCAST_ROWS, first_per_key, has_at_most, near_keys
from martflow.operators.master import CURRENT_PRODUCTS_SQL, product_master_current
from martflow.schemas import FACT_KEY, ORDER_LINE_COLUMNS
from martflow.streaming.facts import persisted

SPAN = ["first_received", "last_received"]


def _ended_before(spark: SparkSession, out: str, batch_id: int, arrived: DataFrame) -> DataFrame:
    """The order_id of each order in ``arrived`` that an earlier batch handed on."""
    ended = spark.read.schema("order_id long, batch_id int").parquet(f"{out}/orders").where(F.col("batch_id") < batch_id)
    touched = arrived.select("order_id").distinct()
    if has_at_most(arrived, BROADCAST_ROWS):
        touched = F.broadcast(touched)
    return near_keys(ended.select("order_id"), arrived, "order_id").join(touched, "order_id", "left_semi")


def _staged(lines: DataFrame, wait: int, now: int) -> DataFrame:
    """``lines`` with ``late`` (after the order's end), ``ended`` (at the moment ``now``) and the order's span up to its end.

    An order ends ``wait`` microseconds after a line that no other follows until then. Rows
    with ``closed`` set stand for orders that ended before; they have no times.
    """
    order = Window.partitionBy("order_id")
    so_far = order.orderBy("last_received")
    moment = F.unix_micros("last_received")
    gap = F.coalesce(moment - F.lag(moment).over(so_far) >= wait, F.lit(False))
    marked = lines.withColumn("_gap", F.col("closed") | gap).withColumn("late", F.max("_gap").over(so_far)).drop("_gap")
    in_time = {c: F.when(~F.col("late"), F.col(c)) for c in SPAN}
    spans = marked.withColumns({"_late": F.max("late").over(order), "_first": F.min(in_time["first_received"]).over(order),
                                "_last": F.max(in_time["last_received"]).over(order)})
    return spans.select(*ORDER_LINE_COLUMNS, "closed", "late", F.col("_first").alias("first_received"),
                        F.col("_last").alias("last_received"),
                        (F.col("_late") | (F.unix_micros("_last") + wait <= now)).alias("ended"))


def stream_completed_orders(spark: SparkSession, lines: DataFrame, products: DataFrame, out: str, checkpoint: str,
                            hours: int = 24) -> None:
    """Hand on each order of a stream of order lines once no line of it has arrived for ``hours``.

    ``lines`` must come in the order of received_at. A line that arrives exactly ``hours`` after the
    one before it is too late. Orders go to ``{out}/orders`` (read them with ``completed_orders``), later
    lines to ``{out}/stragglers``. Lines without order_id belong to no order and are left out, but
    time passes with them too. ``out`` belongs to one ``checkpoint`` folder.
    """
    prices = product_master_current(products).select("product_id", "product_price")
    if has_at_most(products, BROADCAST_ROWS):
        prices = F.broadcast(prices)
    open_schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schemas.ORDER_LINES)}, " \
                  "first_received timestamp, last_received timestamp"

    def process(batch: DataFrame, batch_id: int) -> None:
        now = batch.agg(F.max(F.unix_micros("received_at"))).first()[0] or 0
        arrived = batch.where("order_id IS NOT NULL").select(*ORDER_LINE_COLUMNS)
        known = arrived.withColumns({c: F.col("received_at") for c in SPAN}).withColumn("closed", F.lit(False))
        if batch_id:
            still_open = spark.read.schema(open_schema).parquet(f"{out}/open/batch_id={batch_id - 1}")
            ended = _ended_before(spark, out, batch_id, arrived).withColumn("closed", F.lit(True))
            known = (known.unionByName(still_open.withColumn("closed", F.lit(False)))
                     .unionByName(ended, allowMissingColumns=True))
        staged = _staged(known, hours * 3_600_000_000, now).persist()
        try:
            counting = first_per_key(staged.where("NOT late").drop("closed", "late"), FACT_KEY, ["received_at", "quantity"])
            value = F.col("quantity") * F.col("product_price")
            (counting.where("ended").join(prices, "product_id", "left").groupBy("order_id", *SPAN)
             .agg(F.count(F.lit(1)).alias("products"), F.sum("quantity").alias("units"),
                  F.sum(value).cast("decimal(28,2)").alias("order_value"))
             .write.mode("overwrite").parquet(f"{out}/orders/batch_id={batch_id}"))
            (staged.where("late AND NOT closed").select(*ORDER_LINE_COLUMNS)
             .write.mode("overwrite").parquet(f"{out}/stragglers/batch_id={batch_id}"))
            (counting.where("NOT ended").drop("ended")
             .write.mode("overwrite").parquet(f"{out}/open/batch_id={batch_id}"))
        finally:
            staged.unpersist()

    query = (lines.writeStream.foreachBatch(persisted(process)).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def completed_orders(spark: SparkSession, out: str) -> DataFrame:
    """The orders that ``stream_completed_orders`` has handed on, with their value at the product master's prices."""
    return spark.read.parquet(f"{out}/orders").drop("batch_id")


def stragglers(spark: SparkSession, out: str) -> DataFrame:
    """The lines that arrived after their order was handed on."""
    return spark.read.parquet(f"{out}/stragglers").drop("batch_id")


_STAGED_SQL = """
gaps AS (
  SELECT *, coalesce(received_at - lag(received_at) OVER (PARTITION BY order_id ORDER BY received_at) >= INTERVAL 24 HOUR,
                     false) AS gap FROM order_lines WHERE order_id IS NOT NULL
), staged AS (
  SELECT *, bool_or(gap) OVER (PARTITION BY order_id ORDER BY received_at RANGE UNBOUNDED PRECEDING) AS late FROM gaps
)"""

COMPLETED_ORDERS_SQL = f"""
WITH p AS ({CURRENT_PRODUCTS_SQL}), {_STAGED_SQL}, counted AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY received_at, quantity NULLS FIRST) AS rn
  FROM staged WHERE NOT late
)
SELECT order_id, min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) FILTER (rn = 1) AS products, sum(quantity) FILTER (rn = 1) AS units,
       sum(quantity * product_price) FILTER (rn = 1) AS order_value
FROM counted LEFT JOIN p USING (product_id) GROUP BY order_id
HAVING max(received_at) + INTERVAL 24 HOUR <= (SELECT max(received_at) FROM order_lines)
"""

STRAGGLERS_SQL = f"WITH {_STAGED_SQL} SELECT * EXCLUDE (gap, late) FROM staged WHERE late"
