"""Streaming monitors over the transaction feed.

Stateless alerts (unknown products, late lines) are plain streaming queries
into the Parquet file sink, which commits each batch exactly once through its
metadata log. Stateful results use ``foreachBatch`` with outputs named by batch
id (overwritten on a replay) or keyed appends against the stored table, so
nothing depends on executor-memory state and no row is dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.enrich import unmatched
from martflow.operators.keys import first_per_key
from martflow.operators.load import LOAD_ORDER
from martflow.schemas import FACT_KEY
from martflow.streaming.changes import KeyedChanges
from martflow.streaming.partials import PartialSums


def _file_sink(stream: DataFrame, path: str, checkpoint: str) -> None:
    query = (stream.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def stream_unmatched_lines(lines: DataFrame, products: DataFrame, alerts: str, checkpoint: str) -> None:
    """Append every arriving line with an unknown product to the alert table at ``alerts``."""
    _file_sink(unmatched(lines, products), alerts, checkpoint)


def late_lines(lines: DataFrame, allowance_days: int = 3) -> DataFrame:
    """Dated lines received at or after the end of their order day plus the allowance.

    ``delay_days`` is the whole number of days from the start of the order day
    to the arrival, rounded down.
    """
    # Midnight UTC of the order day as epoch microseconds, whatever the session time zone.
    day_start = F.unix_date("order_date").cast("long") * F.lit(86_400_000_000)
    cutoff = day_start + F.lit((1 + allowance_days) * 86_400_000_000)
    arrival = F.unix_micros("received_at")
    delay = F.floor((arrival - day_start) / F.lit(86_400_000_000))
    return (lines.where(F.col("order_date").isNotNull() & (arrival >= cutoff))
            .withColumn("delay_days", delay.cast("int")))


def stream_late_lines(lines: DataFrame, alerts: str, checkpoint: str, allowance_days: int = 3) -> None:
    """Append every late-arriving line to the table at ``alerts``."""
    _file_sink(late_lines(lines, allowance_days), alerts, checkpoint)


def _first_lines(spark: SparkSession, path: str) -> KeyedChanges:
    return KeyedChanges(spark, path, FACT_KEY, LOAD_ORDER)


def stream_dedupe(spark: SparkSession, lines: DataFrame, path: str, checkpoint: str) -> None:
    """Keep the line of each (order_id, product_id) that was received first; read them with ``first_lines``.

    Ties go as in the load. A line that was received earlier but arrives in a
    later batch replaces the one kept so far.
    """
    log = _first_lines(spark, path)

    def process(batch: DataFrame, batch_id: int) -> None:
        log.stage(first_per_key(batch, FACT_KEY, LOAD_ORDER), batch_id, batch)

    query = (lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def first_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines that ``stream_dedupe`` keeps under ``path``."""
    return _first_lines(spark, path).rows()


def _hourly_sums(state: str, snapshot_every: int = 50) -> PartialSums:
    return PartialSums(state, ["window_start", "order_id"], ["lines", "units"], snapshot_every)


def stream_hourly_arrivals(spark: SparkSession, lines: DataFrame, state: str, checkpoint: str,
                           snapshot_every: int = 50) -> None:
    """Keep per-hour arrival counts current; read them with ``hourly_arrivals``.

    Each batch adds, under its batch id, one row per (hour, order) with the
    lines and units it saw, and every ``snapshot_every`` batches the running
    sums are snapshotted. The hourly result counts distinct orders exactly, so
    late rows update their hour instead of being dropped.
    """
    sums = _hourly_sums(state, snapshot_every)

    def process(batch: DataFrame, batch_id: int) -> None:
        partial = (batch.groupBy(F.window("received_at", "1 hour").start.alias("window_start"), "order_id")
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")))
        sums.write(spark, partial, batch_id)

    query = (lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def hourly_arrivals(spark: SparkSession, state: str) -> DataFrame:
    """Lines, distinct orders and units per arrival hour, as the stream keeps them under ``state``."""
    return (_hourly_sums(state).read(spark).groupBy("window_start")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum("units").cast("bigint").alias("units")))


def hourly_arrivals_batch(lines: DataFrame) -> DataFrame:
    """The same hourly counts computed directly from a static table of lines."""
    return (lines.groupBy(F.window("received_at", "1 hour").start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"),
                 F.sum("quantity").cast("bigint").alias("units")))



# ---------------------------------------------------------------- the same results as SQL over the whole feed

LATE_LINES_SQL = """
SELECT *, CAST(floor((epoch_us(received_at) - epoch_us(CAST(order_date AS TIMESTAMPTZ))) / 86400000000.0) AS INTEGER)
       AS delay_days
FROM order_lines
WHERE order_date IS NOT NULL AND received_at >= CAST(order_date AS TIMESTAMPTZ) + INTERVAL 4 DAY
"""

DEDUPE_ORDER_LINES_SQL = """
SELECT order_id, order_date, product_id, quantity, customer_id, time_id, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY received_at, quantity NULLS FIRST,
      customer_id NULLS FIRST, order_date NULLS FIRST, time_id NULLS FIRST) AS rn
  FROM order_lines) WHERE rn = 1
"""

HOURLY_ARRIVALS_SQL = """
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS lines, count(DISTINCT order_id) AS orders,
       sum(quantity) AS units
FROM order_lines GROUP BY ALL
"""
