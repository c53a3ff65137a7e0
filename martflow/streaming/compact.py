"""Tidying tables that streams leave in many small files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.keys import estimated_bytes
from martflow.streaming.facts import ingested_table

# One task sorts the rows of a file, which take several times this size in memory.
FILE_BYTES = 128 << 20
# Each column's values are put into 2^BITS steps of about equal numbers of rows.
BITS = 6


def _steps(table: DataFrame, columns: Sequence[str]) -> list[Column]:
    """For each column (a number or a date) the step that its value lies in, from 0 to 2^BITS - 1; null: 0."""
    as_numbers = table.select(*[(F.unix_date(c) if t == "date" else F.col(c)).cast("double").alias(c)
                                for c, t in table.select(*columns).dtypes])
    shares = [i / 2 ** BITS for i in range(1, 2 ** BITS)]
    limits = as_numbers.approxQuantile(list(columns), shares, 0.25 / 2 ** BITS)
    types = dict(table.dtypes)
    numbers = [(F.unix_date(c) if types[c] == "date" else F.col(c)).cast("double") for c in columns]
    return [F.coalesce(F.size(F.filter(F.lit(above) if above else F.array().cast("array<double>"), lambda x, n=n: x < n)), F.lit(0))
            if above else F.lit(0) for n, above in zip(numbers, limits)]


def z_order(table: DataFrame, columns: Sequence[str]) -> Column:
    """A place on the Z-order curve of ``columns``: rows near each other in all of them mostly get near places."""
    bits = [F.shiftleft(F.shiftright(step, bit).bitwiseAND(1), bit * len(columns) + i)
            for i, step in enumerate(_steps(table, columns)) for bit in range(BITS)]
    return reduce(Column.bitwiseOR, bits)


def compact_ingested(spark: SparkSession, table_path: str, state: str, keys: Sequence[str], target: str,
                     columns: Sequence[str] = ("order_id", "order_date"), files: int | None = None) -> DataFrame:
    """Write the table that ``stream_ingest`` fills to the new folder ``target``, without overruled rows.

    The rows lie in ``files`` files (by default about ``FILE_BYTES`` each) along a Z-order curve, so
    that a look-up by either of ``columns`` reads few of them. No row changes, and the old files
    stay until their owner removes them. The stream goes on by giving it ``target`` as its table,
    with the same state and checkpoint folders; stop it while this job runs.
    """
    table = ingested_table(spark, table_path, state, keys)
    files = files or 1 + estimated_bytes(spark.read.parquet(table_path)) // FILE_BYTES
    (table.withColumn("_place", z_order(table, columns)).repartitionByRange(files, "_place", *columns)
     .sortWithinPartitions(*columns).drop("_place").write.parquet(target))
    return spark.read.parquet(target)
