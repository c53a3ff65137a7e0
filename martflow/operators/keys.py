"""Key handling shared by the loads: first row per key, insert-ignore, skew-safe joins.

Design notes for large inputs:

* ``first_per_key`` is an aggregate (``min`` of a struct), not a window. Spark
  runs a partial aggregate before the shuffle, so a key holding a third of all
  rows is already collapsed to one row per map task when it reaches the
  exchange; no task ever holds a whole hot group.
* ``drop_stored_keys`` joins against the stored table's key columns only. When
  the incoming key set has a proven bound (a bounded row count check), the
  stored table is filtered map-side with a broadcast semi-join, so the large
  table is scanned but never shuffled; otherwise it falls back to a shuffled
  anti-join that adaptive execution can split.
* ``skew_safe_left_join`` salts the few keys that hold a large share of the
  rows and spreads null keys, so neither lands in one task.
"""

from __future__ import annotations

import weakref
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest key set sent to every executor as a broadcast. 2 million keys of two
# bigints is about 32 MB in the broadcast hash relation.
BROADCAST_ROWS = 2_000_000


# Stored key columns larger than this (planner estimate) get the range filter.
RANGE_PRUNING_BYTES = 1 << 30


def estimated_bytes(df: DataFrame) -> int:
    """The planner's size estimate for ``df`` (from file sizes; no job runs)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


# Answers of has_at_most per DataFrame object. A DataFrame's file listing is
# fixed when it is created, so the same object always has the same rows.
_AT_MOST: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` holds at most ``rows`` rows.

    A plain count: it reads no columns from Parquet and sends one number per task.

    The answer is remembered for the DataFrame object, so one load that checks
    the same master table in several steps runs the check once.
    """
    memo = _AT_MOST.setdefault(df, {})
    if rows not in memo:
        memo[rows] = df.count() <= rows
    return memo[rows]


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row that is smallest in ``order_by``, then in the other columns.

    Comparison is ascending with nulls first and binary string order, so the
    winner is deterministic whatever the partitioning or arrival order. A null
    key is a key of its own.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordered = list(order_by) + [c for c in rest if c not in order_by]
    winner = F.min(F.struct(*[F.col(c).alias(c) for c in ordered])).alias("_winner")
    return (df.groupBy(*keys).agg(winner)
            .select(*[F.col(c) if c in keys else F.col(f"_winner.{c}").alias(c) for c in df.columns]))


def key_ranges(keys: DataFrame, column: str, shift: int = 16, max_ranges: int = 64,
               max_blocks: int = 100_000) -> list[tuple[int, int]] | None:
    """At most ``max_ranges`` inclusive ranges of ``column`` covering every non-null value in ``keys``.

    Values are grouped in blocks of 2^shift; adjacent blocks merge, and the
    closest ranges merge until at most ``max_ranges`` remain. At most
    ``max_blocks`` block numbers come to the driver; past that, None (no filter).
    """
    block = F.shiftright(F.col(column), shift).alias("_block")
    rows = (keys.where(F.col(column).isNotNull()).select(block).distinct().orderBy("_block")
            .limit(max_blocks + 1).collect())
    if not rows or len(rows) > max_blocks:
        return None
    ranges: list[list[int]] = []
    for (b,) in rows:
        if ranges and b == ranges[-1][1] + 1:
            ranges[-1][1] = b
        else:
            ranges.append([b, b])
    # Only the widest gaps stay; everything between two of them is one range.
    widest = sorted(range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0])[:max_ranges - 1]
    cuts = [0, *sorted(widest), len(ranges)]
    return [(ranges[a][0] << shift, ((ranges[b - 1][1] + 1) << shift) - 1) for a, b in zip(cuts, cuts[1:])]


def in_ranges(column: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """An OR of range predicates; Parquet uses it to skip row groups by their min/max."""
    cond = F.lit(False)
    for lo, hi in ranges:
        cond = cond | ((F.col(column) >= F.lit(lo)) & (F.col(column) <= F.lit(hi)))
    return cond


def near_keys(stored: DataFrame, source: DataFrame, column: str, nulls: bool = False) -> DataFrame:
    """``stored`` without most rows whose ``column`` is not in ``source``, if it is a large table and a whole number.

    Only the ranges of the column that ``source`` touches are read, and null rows if ``nulls`` is set.
    """
    integral = dict(source.dtypes).get(column) in ("bigint", "int", "smallint", "tinyint")
    worth_pruning = integral and estimated_bytes(stored) > RANGE_PRUNING_BYTES
    ranges = key_ranges(source, column) if worth_pruning else None
    if not ranges:
        return stored
    return stored.where(in_ranges(column, ranges) | F.col(column).isNull() if nulls else in_ranges(column, ranges))


def drop_stored_keys(candidates: DataFrame, stored: DataFrame, keys: Sequence[str],
                     bound: DataFrame | None = None, broadcast_rows: int = BROADCAST_ROWS,
                     key_source: DataFrame | None = None, buckets: int | None = None) -> DataFrame:
    """The candidates whose key does not occur in ``stored`` (insert-ignore).

    The scan of a large stored table is limited to the ranges of the first key
    column that the candidates touch, which skips row groups of a table written
    clustered on that column. ``bound`` is any DataFrame whose row count bounds
    the number of candidate keys (for example the raw transaction feed, which
    Parquet counts from metadata). When it is small enough, the stored keys are
    also reduced with a broadcast semi-join on the candidate keys, so the stored
    table is never shuffled. ``key_source`` is any DataFrame holding every
    candidate key (a superset is fine), read instead of recomputing the
    candidates. A stored table in ``buckets`` of these keys is never shuffled:
    many candidates go to its buckets.
    """
    keys = list(keys)
    source = candidates if key_source is None else key_source
    stored_keys = near_keys(stored.select(*keys), source, keys[0])
    if has_at_most(candidates if bound is None else bound, broadcast_rows):
        candidate_keys = source.select(*keys).dropDuplicates(keys)
        hits = stored_keys.join(F.broadcast(candidate_keys), keys, "left_semi").dropDuplicates(keys)
        # hits is a subset of the candidate keys, so its size has the same bound.
        return candidates.join(F.broadcast(hits), keys, "left_anti")
    if buckets:
        # An anti-join would be planned before the candidates reach their buckets, and might then shuffle the stored keys.
        held = stored_keys.withColumn("_held", F.lit(True))
        joined = candidates.repartition(buckets, *keys).join(held, keys, "left")
        return joined.where(F.col("_held").isNull()).select(*candidates.columns)
    return candidates.join(stored_keys, keys, "left_anti")


def hot_keys(df: DataFrame, key: str, share: float = 0.01, max_keys: int = 64,
             sample_rows: int = 2_000_000) -> list:
    """Keys holding at least ``share`` of the rows, found on a bounded sample.

    At most ``max_keys`` values come back to the driver. The sample only picks
    which keys to salt; results never depend on it.
    """
    total = df.count()
    if total == 0:
        return []
    fraction = min(1.0, sample_rows / total)
    sample = df.select(key).where(F.col(key).isNotNull())
    if fraction < 1.0:
        sample = sample.sample(fraction=fraction, seed=17)
    threshold = max(2, int(share * total * fraction))
    rows = (sample.groupBy(key).count().where(F.col("count") >= threshold)
            .orderBy(F.desc("count")).limit(max_keys).collect())
    return [r[0] for r in rows]


def skew_safe_left_join(left: DataFrame, right: DataFrame, key: str, hot: Sequence | None = None,
                        salts: int = 32, salt_from: Sequence[str] | None = None) -> DataFrame:
    """``left`` left-joined to ``right`` on ``key``, where ``right`` has one row per key.

    Rows with a null key cannot match; they are salted too, so they do not all
    land in the shuffle partition of the null key. Rows with one of the ``hot``
    keys are spread over ``salts`` partitions and meet a copy of their right row
    in each. ``salt_from`` names left columns hashed to pick the salt
    (deterministic, so a retried task sees the same rows).
    """
    hot = list(hot or [])
    right_cols = [c for c in right.columns if c != key]
    salt_cols = list(salt_from or [c for c in left.columns if c != key])
    spread = F.col(key).isin(hot) | F.col(key).isNull()
    salt: Column = F.when(spread, F.pmod(F.xxhash64(*salt_cols), F.lit(salts))).otherwise(F.lit(0))
    salted_left = left.withColumn("_salt", salt.cast("int"))
    copies = F.when(F.col(key).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.withColumn("_salt", F.explode(copies))
    joined = salted_left.join(salted_right, [key, "_salt"], "left")
    return joined.select(*left.columns, *right_cols)


def insert_ignore(incoming: DataFrame, existing: DataFrame, keys: Sequence[str],
                  order_by: Sequence[str] | None = None, bound: DataFrame | None = None) -> DataFrame:
    """The rows an insert-ignore of ``incoming`` into ``existing`` adds.

    Stored rows win over incoming ones; among incoming rows sharing a new key
    the one smallest in ``order_by`` (then in the other columns) wins.
    """
    order = list(order_by) if order_by else [c for c in incoming.columns if c not in keys]
    return drop_stored_keys(first_per_key(incoming, keys, order), existing, keys, bound=bound or incoming)
