"""Loading transactions into the fact table without duplicates.

A load is insert-ignore on the fact key (by default ``(order_id, product_id)``):

1. keep the lines whose product is known (the others are reported apart),
2. keep one line per key: the one received first, then the smallest
   quantity, customer id, order date and time id (nulls first),
3. drop lines whose key is already stored, whatever their values,
4. enrich the rest and append it to the fact table, partitioned by order year.

Reruns are harmless: step 3 finds every key of a previous run. Because the
stored table is the only state, a failed run can simply be run again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.enrich import LINE_COLUMNS, Masters, enrich_with, prepare_masters, unmatched
from martflow.operators.reports import growth_sql
from martflow.operators.master import CURRENT_CUSTOMERS_SQL, CURRENT_PRODUCTS_SQL
from martflow.operators.keys import BROADCAST_ROWS, drop_stored_keys, first_per_key, has_at_most
from martflow.schemas import FACT_COLUMNS, FACT_KEY, ORDER_YEAR
from martflow.sources.files import path_exists
from martflow.sources.tables import read_facts, read_parquet

# Which of several lines with one key is loaded: the first received, then these.
LOAD_ORDER = ["received_at", "quantity", "customer_id", "order_date", "time_id"]


# Most rows that a task sorts when a whole table is written: about 250 MB.
ROWS_PER_TASK = 1_000_000


def load_order(keys: Sequence[str]) -> list[str]:
    return LOAD_ORDER + ([] if "product_id" in keys else ["product_id"])


def new_facts(lines: DataFrame, products: DataFrame, customers: DataFrame, stored: DataFrame | None,
              keys: Sequence[str] = FACT_KEY, broadcast_rows: int = BROADCAST_ROWS,
              masters: Masters | None = None, keep: Sequence[str] = (), buckets: int | None = None) -> DataFrame:
    """The fact rows a load adds: one per key not yet in ``stored`` (None: empty table).

    ``masters`` (from ``prepare_masters``) replaces ``products`` and ``customers``
    when given, so a stream builds them once. ``keep`` (``received_at``, ``time_id``)
    carries columns of the winning line along at the end. ``buckets`` is the number of
    buckets of ``keys`` that ``stored`` lies in, if any.
    """
    keys = list(keys)
    masters = masters or prepare_masters(products, customers, broadcast_rows)
    candidates = lines.select(*LINE_COLUMNS, "received_at", "time_id")
    if masters.products_small:
        candidates = candidates.join(F.broadcast(masters.products.select("product_id")), "product_id", "left_semi")
    else:
        candidates = enrich_with(lines, masters, keep=["received_at", "time_id"])
    winners = first_per_key(candidates, keys, load_order(keys))
    if stored is not None:
        # The raw line count bounds the candidate keys without computing them.
        winners = drop_stored_keys(winners, stored, keys, bound=lines, broadcast_rows=broadcast_rows,
                                   key_source=lines, buckets=buckets)
    if masters.products_small:
        return enrich_with(winners, masters, keep, sample=lines)
    return winners.select(*FACT_COLUMNS, *keep)


def write_facts(facts: DataFrame, path: str, mode: str = "append") -> None:
    """Write fact rows partitioned by order year (null dates go to the null partition).

    Rows are sorted by order id inside each task, so every file's row groups
    cover narrow order-id ranges and key lookups can skip most of them.
    """
    (facts.select(*FACT_COLUMNS).withColumn(ORDER_YEAR, F.year("order_date"))
     .sortWithinPartitions(ORDER_YEAR, "order_id")
     .write.mode(mode).partitionBy(ORDER_YEAR).parquet(path))


def tasks_for(facts: DataFrame, least: int = 8) -> int:
    """How many tasks, or buckets, hold at most about ``ROWS_PER_TASK`` rows of ``facts`` each."""
    return max(least, -(-facts.count() // ROWS_PER_TASK))


def write_whole_table(facts: DataFrame, path: str, tasks: int | None = None) -> None:
    """Write a whole fact table to the new folder ``path``, dealt over as many ``tasks`` as its size asks for.

    Without ``tasks`` the facts are counted, which is cheap for a stored table only.
    """
    write_facts(facts.repartition(tasks or tasks_for(facts), *FACT_KEY), path, mode="errorifexists")


def report_unmatched(lines: DataFrame, products: DataFrame, path: str) -> None:
    """Append the lines whose product is unknown to the report folder ``path``, unless it holds them already."""
    rows = unmatched(lines, products)
    if path_exists(lines.sparkSession, path):
        rows = rows.exceptAll(read_parquet(lines.sparkSession, path, rows.schema).select(*rows.columns))
    rows.write.mode("append").parquet(path)


def load_facts(spark: SparkSession, lines: DataFrame, products: DataFrame, customers: DataFrame,
               target: str, keys: Sequence[str] = FACT_KEY, unmatched_path: str | None = None,
               broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Append the new facts to the table at ``target`` and return the whole table after the load."""
    stored = read_facts(spark, target) if path_exists(spark, target) else None
    if unmatched_path:
        report_unmatched(lines, products, unmatched_path)
    write_facts(new_facts(lines, products, customers, stored, keys, broadcast_rows), target)
    return read_facts(spark, target)


def rebuild_facts(spark: SparkSession, lines: DataFrame, products: DataFrame, customers: DataFrame,
                  target: str, unmatched_path: str | None = None,
                  broadcast_rows: int = BROADCAST_ROWS, view: str | None = None) -> DataFrame:
    """Build a fact table from all the lines, as into an empty warehouse, at the new folder ``target``.

    The replacement is written beside the old table, never over it: the write
    fails if ``target`` exists, so a failed rebuild leaves the current table
    untouched. Once it is complete, the catalog view ``view`` (if named) is
    pointed to it, which replaces the table for all who read the view.
    """
    if unmatched_path:
        report_unmatched(lines, products, unmatched_path)
    write_facts(new_facts(lines, products, customers, None, FACT_KEY, broadcast_rows), target, mode="errorifexists")
    if view:
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(FACT_COLUMNS)} FROM parquet.`{target}`")
    return read_facts(spark, target)


def load_since(spark: SparkSession, lines: DataFrame, products: DataFrame, customers: DataFrame,
               target: str, state: str, since, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Load the lines received since the high-water mark, then advance the mark.

    The mark lives in the table ``{state}/marks`` (one appended row per run); a
    run without a stored mark starts at ``since`` inclusive (naive times and
    text are UTC), later runs resume at the stored mark, so a line stored
    late with the mark's own time is still loaded; keys already stored are ignored. The added
    rows are first written to
    ``{state}/batches/run-<id>`` and appended from there, so the returned rows
    are a stable table rather than a plan that a later read would recompute
    against the grown fact table. A run that dies before storing its mark is
    simply run again: its rows are already stored and are skipped.
    """
    marks_path = f"{state}/marks"
    stored_mark = None
    if path_exists(spark, marks_path):
        stored_mark = spark.read.parquet(marks_path).agg(F.max("high_water_mark")).first()[0]
    if stored_mark is None:
        considered = lines.where(F.col("received_at") >= F.lit(_utc_instant(since)))
    else:
        considered = lines.where(F.col("received_at") >= F.lit(stored_mark))
    new_mark = considered.agg(F.max("received_at")).first()[0]
    stored = read_facts(spark, target) if path_exists(spark, target) else None
    added = new_facts(considered, products, customers, stored, FACT_KEY, broadcast_rows)
    batch = f"{state}/batches/run-{uuid.uuid4().hex}"
    added.write.parquet(batch)
    staged = spark.read.parquet(batch)
    write_facts(staged, target)
    if new_mark is not None:
        spark.createDataFrame([(new_mark,)], "high_water_mark timestamp").write.mode("append").parquet(marks_path)
    return staged.select(*FACT_COLUMNS)


def _utc_instant(value) -> dt.datetime:
    """A time-zone-aware instant: naive datetimes and text are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def load_reconciliation(lines: DataFrame, products: DataFrame, stored: DataFrame,
                        broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Per order day: lines, unmatched, already stored, duplicates and newly loaded.

    Each line falls in exactly one class; ``loaded`` counts the one winning line
    of each new key, on the winner's order day. Customers play no part.
    """
    known = products.select("product_id").where(F.col("product_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    if has_at_most(products, broadcast_rows):
        known = F.broadcast(known)
    tagged = lines.join(known, "product_id", "left").withColumn("_known", F.coalesce("_known", F.lit(False)))
    matched = tagged.where("_known").drop("_known")
    candidate_keys = matched.select(*FACT_KEY).dropDuplicates()
    stored_keys = stored.select(*FACT_KEY)
    if has_at_most(lines, broadcast_rows):
        hits = stored_keys.join(F.broadcast(candidate_keys), FACT_KEY, "left_semi").dropDuplicates()
        hits = F.broadcast(hits)
    else:
        hits = stored_keys.join(candidate_keys, FACT_KEY, "left_semi").dropDuplicates()
    tagged = (tagged.join(hits.withColumn("_stored", F.lit(True)), FACT_KEY, "left")
              .withColumn("_stored", F.coalesce("_stored", F.lit(False))))
    counts = (tagged.groupBy("order_date")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.sum((~F.col("_known")).cast("long")).alias("unmatched"),
                   F.sum((F.col("_known") & F.col("_stored")).cast("long")).alias("already_loaded"),
                   F.sum((F.col("_known") & ~F.col("_stored")).cast("long")).alias("_remaining")))
    fresh = tagged.where(F.col("_known") & ~F.col("_stored")).select(*lines.columns)
    winners = first_per_key(fresh, FACT_KEY, LOAD_ORDER)
    loaded = winners.groupBy(F.col("order_date").alias("_day")).agg(F.count(F.lit(1)).alias("loaded"))
    joined = counts.join(loaded, counts["order_date"].eqNullSafe(loaded["_day"]), "left")
    return joined.select(
        "order_date", "lines", "unmatched", "already_loaded",
        (F.col("_remaining") - F.coalesce("loaded", F.lit(0))).alias("duplicates"),
        F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"))


# ---------------------------------------------------------------- the same loads as SQL

_MASTERS_SQL = "p AS (" + CURRENT_PRODUCTS_SQL + "), c AS (" + CURRENT_CUSTOMERS_SQL + ")"

_FACT_LIST = ", ".join(FACT_COLUMNS)


def _winners_sql(keys: Sequence[str], lines_where: str = "TRUE") -> str:
    order = ", ".join(f"{c} NULLS FIRST" for c in load_order(keys))
    return f"""WITH {_MASTERS_SQL}, e AS (
  SELECT l.order_id, l.order_date, l.product_id, l.customer_id, c.customer_name, c.gender, l.quantity,
         p.product_name, p.product_price, p.supplier_id, p.supplier_name, p.store_id, p.store_name,
         CAST(l.quantity * p.product_price AS DECIMAL(18,2)) AS total_sale, l.received_at, l.time_id
  FROM order_lines l JOIN p ON l.product_id = p.product_id LEFT JOIN c ON l.customer_id = c.customer_id
  WHERE {lines_where}
), w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY {order}) AS rn FROM e)
  WHERE rn = 1
)"""


def _not_stored(keys: Sequence[str]) -> str:
    cond = " AND ".join(f"f.{k} = w.{k}" for k in keys)
    return f"NOT EXISTS (SELECT 1 FROM warehouse_facts f WHERE {cond})"


def load_facts_sql(keys: Sequence[str] = FACT_KEY) -> str:
    """The fact table after a load, as SQL over the source tables."""
    return (_winners_sql(keys) + f"\nSELECT {_FACT_LIST} FROM warehouse_facts\n"
            f"UNION ALL SELECT {_FACT_LIST} FROM w WHERE {_not_stored(keys)}")


LOAD_FACTS_SQL = load_facts_sql(FACT_KEY)
LOAD_FACTS_ORDER_KEY_SQL = load_facts_sql(["order_id"])
REBUILD_FACTS_SQL = _winners_sql(FACT_KEY) + f"\nSELECT {_FACT_LIST} FROM w"
INCREMENTAL_LOAD_SINCE_SQL = (_winners_sql(FACT_KEY, "l.received_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00'")
                              + f"\nSELECT {_FACT_LIST} FROM w WHERE {_not_stored(FACT_KEY)}")

LOAD_RECONCILIATION_SQL = """
WITH known AS (SELECT DISTINCT product_id FROM products_data WHERE product_id IS NOT NULL),
t AS (
  SELECT l.*, k.product_id IS NOT NULL AS is_known,
         EXISTS (SELECT 1 FROM warehouse_facts f WHERE f.order_id = l.order_id AND f.product_id = l.product_id)
           AS is_stored
  FROM order_lines l LEFT JOIN known k ON l.product_id = k.product_id
), w AS (
  SELECT order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY received_at, quantity NULLS FIRST,
        customer_id NULLS FIRST, order_date NULLS FIRST, time_id NULLS FIRST) AS rn
    FROM t WHERE is_known AND NOT is_stored) WHERE rn = 1
), lw AS (SELECT order_date, count(*) AS loaded FROM w GROUP BY ALL)
SELECT a.order_date, a.lines, a.unmatched, a.already_loaded, a.remaining - coalesce(lw.loaded, 0) AS duplicates,
       coalesce(lw.loaded, 0) AS loaded
FROM (SELECT order_date, count(*) AS lines, count(*) FILTER (WHERE NOT is_known) AS unmatched,
             count(*) FILTER (WHERE is_known AND is_stored) AS already_loaded,
             count(*) FILTER (WHERE is_known AND NOT is_stored) AS remaining
      FROM t GROUP BY ALL) a
LEFT JOIN lw ON a.order_date IS NOT DISTINCT FROM lw.order_date
"""

QUARTERLY_GROWTH_AFTER_LOAD_SQL = growth_sql(
    "order_date >= DATE '2024-01-01' AND order_date < DATE '2025-01-01'", "loaded",
    "loaded AS (" + LOAD_FACTS_SQL + "), ")
