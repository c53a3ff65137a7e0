"""Reading the warehouse's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow import schemas

# The tables a warehouse folder holds, one Parquet file or folder each.
WAREHOUSE_TABLES = ("customers_data", "products_data", "order_lines", "warehouse_facts",
                    "landing_lines")

_EXPECTED = {
    "customers_data": schemas.CUSTOMERS,
    "products_data": schemas.PRODUCTS,
    "order_lines": schemas.ORDER_LINES,
    "warehouse_facts": schemas.FACTS,
    "landing_lines": schemas.LANDING_LINES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table; a table folder without data files reads as empty with ``schema``.

    (Writing an empty DataFrame can leave a folder with no data file, whose
    schema Parquet cannot infer.)
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if schema is None or "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table and cast it to its declared schema, in declared column order.

    The cast is a projection over the scan, so column pruning and filter
    pushdown still reach the Parquet reader.
    """
    expected = _EXPECTED.get(name)
    df = read_parquet(spark, table_path(folder, name), expected)
    if expected is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in expected.fields])


def read_facts(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """Read a fact table folder (partitioned by order year or not) as the 14 fact columns.

    With ``year``, the files of other years in a partitioned table are not opened.
    """
    df = read_parquet(spark, path, schemas.FACTS)
    if year is not None and schemas.ORDER_YEAR in df.columns:
        df = df.where(F.col(schemas.ORDER_YEAR) == year)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.FACTS.fields])
