"""Rows that a stream adds to a stored table: one per key, the same whatever order they arrive in.

A key's row is the smallest one in a given order (for example the line received
first). When a smaller one arrives after another was stored, it replaces that
row as a whole. Stored files are never rewritten: each micro-batch logs its
changes under ``<path>/batch_id=<n>``, and a read puts the replacing rows in
the place of those they overrule. A minimum does not depend on the order of its
inputs, so neither do the results; a replayed batch finds its log and reuses it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.keys import BROADCAST_ROWS, drop_stored_keys, first_per_key, has_at_most, near_keys
from martflow.sources.files import path_exists

# What a logged row is: the first of its key, one that overrules an earlier row, or the row that went for it.
ADDED, REPLACING, WITHDRAWN = "added", "replacing", "withdrawn"


class KeyedChanges:
    """The changes that a stream makes, logged under ``path``; ``order`` ranks the rows of one key, nulls first.

    A null key is a key of its own.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]):
        self.spark, self.path = spark, path
        self.keys, self.order = list(keys), list(order)

    def stage(self, rows: DataFrame, batch_id: int, bound: DataFrame,
              stored: DataFrame | None = None) -> tuple[DataFrame, bool]:
        """Log what ``rows`` (one per key) change; return it with its ``change`` column, and whether it is a replay.

        Keys that ``stored`` held before the stream began keep their rows.
        ``bound`` is any DataFrame with at least as many rows as ``rows``.
        """
        path = f"{self.path}/batch_id={batch_id}"
        replay = path_exists(self.spark, f"{path}/_SUCCESS")
        if not replay:
            self._changes(rows, batch_id, bound, stored).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path), replay

    def rows(self) -> DataFrame:
        """The row that now stands for each key that the stream added."""
        return self._standing(self._log().where(F.col("change") != WITHDRAWN))

    def merged(self, table: DataFrame) -> DataFrame:
        """``table``, to which the added rows were appended, with each overruled row replaced."""
        later = self._log().where(F.col("change") == REPLACING)
        if later.isEmpty():
            return table
        now = self._standing(later)
        kept = table.alias("t").join(self._key_side(now, later), self._same_key("t", "k"), "left_anti")
        return kept.unionByName(now.select(*table.columns))

    def _log(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def _standing(self, logged: DataFrame) -> DataFrame:
        return first_per_key(logged.drop("change", "batch_id"), self.keys, self.order)

    def _same_key(self, left: str, right: str) -> Column:
        return reduce(and_, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in self.keys])

    def _key_side(self, rows: DataFrame, bound: DataFrame) -> DataFrame:
        keys = rows.select(*self.keys).alias("k")
        return F.broadcast(keys) if has_at_most(bound, BROADCAST_ROWS) else keys

    def _changes(self, rows: DataFrame, batch_id: int, bound: DataFrame, stored: DataFrame | None) -> DataFrame:
        fresh, overruling = rows, None
        if path_exists(self.spark, self.path):
            # Only the log's rows with a key of this batch are aggregated and joined; of a large
            # log, only the ranges of the first key column that the batch touches are read.
            logged = self._log().where((F.col("batch_id") < batch_id) & (F.col("change") != WITHDRAWN))
            touched = near_keys(logged, rows, self.keys[0], nulls=True).alias("l").join(self._key_side(rows, bound), self._same_key("l", "k"), "left_semi")
            standing = self._standing(touched).select(*rows.columns)
            pairs = (rows.select(F.struct("*").alias("new"))
                     .join(standing.select(F.struct("*").alias("old")), self._same_key("new", "old"), "left"))
            rank = {side: F.struct(*[F.col(f"{side}.{c}").alias(c) for c in self.order]) for side in ("new", "old")}
            changed = F.array(F.struct("new", F.lit(REPLACING).alias("change")),
                              F.struct(F.col("old").alias("new"), F.lit(WITHDRAWN).alias("change")))
            overruling = (pairs.where(F.col("old").isNotNull() & (rank["new"] < rank["old"]))
                          .select(F.explode(changed).alias("c")).select("c.new.*", "c.change"))
            fresh = pairs.where(F.col("old").isNull()).select("new.*")
        if stored is not None:
            fresh = drop_stored_keys(fresh, stored, self.keys, bound=bound)
        fresh = fresh.select(*rows.columns, F.lit(ADDED).alias("change"))
        return fresh if overruling is None else fresh.unionByName(overruling)
