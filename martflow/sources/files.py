"""File-system helpers and the CSV export sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


# CSV dialect of exports: a header line; fields holding a comma, a quote or a
# line break are enclosed in double quotes with inner quotes doubled; null is an
# empty field.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


# On reading, an empty field without quotes is null and one with quotes is empty text. The
# reader compares both with its null marker, so that marker must be a text that no field holds.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\ue000null\ue000", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new CSV folder at ``path`` (one file per task, each with the header line)."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export back with the same dialect and an explicit schema."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
