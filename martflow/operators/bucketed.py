"""A fact table stored in buckets of its key, so that loads of any size leave its rows in place.

A load too large to be sent to all executors has to meet the stored keys by a
shuffle. Here the stored rows were distributed once, when they were written: new
lines go to the bucket of their key, and each task compares one bucket with the
new lines for it. Within a bucket the table is divided by order year, so reports of
a year open that year's files only.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.keys import BROADCAST_ROWS
from martflow.operators.load import new_facts
from martflow.schemas import FACT_COLUMNS, FACT_KEY, ORDER_YEAR


def _write(facts: DataFrame, table: str, buckets: int, keys: Sequence[str], mode: str, path: str | None = None) -> None:
    """One file per bucket and year. Rows that lie in their buckets already are not moved."""
    writer = (facts.select(*FACT_COLUMNS).withColumn(ORDER_YEAR, F.year("order_date")).repartition(buckets, *keys)
              .write.mode(mode).format("parquet").partitionBy(ORDER_YEAR).bucketBy(buckets, *keys).sortBy(*keys))
    (writer.option("path", path) if path else writer).saveAsTable(table)


def create_table(facts: DataFrame, table: str, buckets: int, keys: Sequence[str] = FACT_KEY,
                 path: str | None = None) -> None:
    """Store ``facts`` as the new catalog table ``table``, at the folder ``path`` if one is named.

    ``keys`` are the columns that loads tell facts apart by. The number of buckets
    stays for the table's life: choose it so that a bucket's keys fit a task's memory
    when the table has grown. Fails if the table exists.
    """
    _write(facts, table, buckets, keys, "errorifexists", path)


def bucketing(spark: SparkSession, table: str) -> tuple[int, list[str]]:
    """The number of buckets of a catalog table and the columns that they go by."""
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
    if "Num Buckets" not in about:
        raise ValueError(f"{table} is not stored in buckets")
    return int(about["Num Buckets"]), re.findall("`([^`]+)`", about["Bucket Columns"])


def facts_to_add(spark: SparkSession, lines: DataFrame, products: DataFrame, customers: DataFrame, table: str,
                 broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The facts that a load adds to ``table``: one per key that it does not hold yet."""
    buckets, keys = bucketing(spark, table)
    return new_facts(lines, products, customers, spark.table(table), keys, broadcast_rows, buckets=buckets)


def load_table(spark: SparkSession, lines: DataFrame, products: DataFrame, customers: DataFrame, table: str,
               broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Append the new facts to ``table`` and return the whole table. A rerun adds nothing."""
    added = facts_to_add(spark, lines, products, customers, table, broadcast_rows)
    _write(added, table, *bucketing(spark, table), "append")
    return spark.table(table).select(*FACT_COLUMNS)
