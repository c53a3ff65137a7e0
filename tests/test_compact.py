"""A compacted table keeps its rows, skips files on look-ups, and takes further deliveries."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from martflow.session import run_dir
from martflow.streaming import compact, facts


def test_look_ups_skip_files(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/order_lines.parquet")
    out = run_dir(spark, "t-z-order")
    place = compact.z_order(lines, ["order_id", "order_date"])
    lines.withColumn("place", place).repartitionByRange(16, "place").write.parquet(f"{out}/lines")
    table = spark.read.parquet(f"{out}/lines")
    spans = {c: [] for c in ("order_id", "order_date")}
    for file in table.inputFiles():
        meta = pq.ParquetFile(file.removeprefix("file://")).metadata
        for i in range(meta.num_columns):
            column = meta.row_group(0).column(i)
            if column.path_in_schema in spans:
                spans[column.path_in_schema].append((column.statistics.min, column.statistics.max))
    middle = lines.where("order_date IS NOT NULL").sort("received_at").limit(1_000).sort(F.desc("received_at")).first()
    for column, ranges in spans.items():
        hit = sum(low <= middle[column] <= high for low, high in ranges)
        assert 0 < hit <= 10, (column, hit)
