"""Streaming aggregates kept as per-batch partials plus periodic snapshots.

Each micro-batch writes its partial aggregate under ``partials/batch_id=<n>``
(overwritten on a replay, so a replay rewrites the same rows). Every
``snapshot_every`` batches the current result up to that batch is written once
to ``snapshots/upto=<n>``. Reading the current result takes the newest snapshot
and only the partials after it, so the read cost stays bounded by the result
size plus the recent batches instead of growing with the stream's age. Sums
ignore nulls and stay null when every input is null, as a single aggregate
would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.sources.files import path_exists


class PartialSums:
    """Sums of ``measures`` per ``keys``, maintained by a stream under ``path``."""

    def __init__(self, path: str, keys: Sequence[str], measures: Sequence[str], snapshot_every: int = 50):
        self.path, self.keys, self.measures = path, list(keys), list(measures)
        self.snapshot_every = snapshot_every

    def write(self, spark: SparkSession, partial: DataFrame, batch_id: int) -> None:
        partial.select(*self.keys, *self.measures).write.mode("overwrite") \
            .parquet(f"{self.path}/partials/batch_id={batch_id}")
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            # Built from older snapshots only, so a replay never reads the folder it rewrites.
            self.read(spark, upto=batch_id, snapshot_before=batch_id).write.mode("overwrite") \
                .parquet(f"{self.path}/snapshots/upto={batch_id}")

    def read(self, spark: SparkSession, upto: int | None = None, snapshot_before: int | None = None) -> DataFrame:
        """The current sums, from the newest usable snapshot and the partials after it.

        ``upto`` limits the batches counted; ``snapshot_before`` only allows
        snapshots taken before that batch.
        """
        snap = None
        if path_exists(spark, f"{self.path}/snapshots"):
            snapshots = spark.read.parquet(f"{self.path}/snapshots")
            if upto is not None:
                snapshots = snapshots.where(F.col("upto") <= upto)
            if snapshot_before is not None:
                snapshots = snapshots.where(F.col("upto") < snapshot_before)
            snap = snapshots.agg(F.max("upto")).first()[0]
        parts = spark.read.parquet(f"{self.path}/partials")
        if snap is not None:
            parts = parts.where(F.col("batch_id") > snap)
        if upto is not None:
            parts = parts.where(F.col("batch_id") <= upto)
        rows = parts.select(*self.keys, *self.measures)
        if snap is not None:
            base = spark.read.parquet(f"{self.path}/snapshots/upto={snap}")
            rows = rows.unionByName(base.select(*self.keys, *self.measures))
        return rows.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures])
