"""Streaming loads: transaction lines (or landing files) into the fact and transaction tables.

Each micro-batch goes through ``foreachBatch``:

1. what the batch changes is computed once and logged under
   ``{state}/staged/batch_id=<n>``: rows of new keys, and rows that overrule
   one that an earlier batch added (see ``streaming.changes``); a replayed batch
   (after a crash or a stop) finds its log and reuses it;
2. rows of new keys are appended to the target, skipping keys already stored on
   a replay, where part of the append may have landed already;
3. optional per-batch partial aggregates are written from the logged changes
   under their batch id, with overwrite, so a replay rewrites the same partial.

Rows stored before the stream began are never replaced. Read the table with
``streamed_facts`` or ``ingested_table``: they put overruling rows in place, so
the result is the same for any order of arrival and any batch boundaries.

The stored table and the log are the deduplication state: they never expire and
live on the shared file system, not in executor memory. Streaming progress
lives in the checkpoint folder, so a stopped query restarts after its last
committed batch. A ``state`` folder belongs to one ``checkpoint`` folder (batch ids
restart with a new checkpoint): start a new stream with a new pair of folders.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import ingest
from martflow.operators.enrich import enrich_with, prepare_masters
from martflow.operators.keys import drop_stored_keys, first_per_key
from martflow.operators.load import LOAD_ORDER, new_facts, write_facts
from martflow.schemas import FACT_COLUMNS, FACT_KEY
from martflow.sources import landing as feeds
from martflow.sources.files import path_exists
from martflow.sources.tables import read_facts
from martflow.streaming.changes import ADDED, WITHDRAWN, KeyedChanges
from martflow.streaming.partials import PartialSums

# Which of several landing lines with one key is stored.
FILE_ORDER = [*ingest.ARRIVAL_ORDER, "line_id"]

BatchHook = Callable[[DataFrame, int], None]
# Reads the product and the customer master as they are now.
ReadMasters = Callable[[], tuple[DataFrame, DataFrame]]


def persisted(process: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Keep each micro-batch in executor storage while ``process`` uses it several times.

    Without it every write of the batch would read its source files again; a
    lost executor's blocks are rebuilt from those files.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            process(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def _run(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool = True):
    writer = stream.writeStream.foreachBatch(persisted(process)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


class _MasterCache:
    """Current masters for a stream, read again with ``read`` every ``every`` micro-batches (0: never)."""

    def __init__(self, products: DataFrame, customers: DataFrame, every: int, read: ReadMasters | None):
        if every and read is None:
            raise ValueError("refreshing the masters needs read_masters: a DataFrame keeps the files it was made with")
        self.every, self.read = every, read
        self.batches = 0
        self.masters = prepare_masters(products, customers, cache=True)

    def get(self):
        if self.every and self.batches and self.batches % self.every == 0:
            # Released first: unchanged files give an equal plan, whose cached rows would go with the old one's.
            self.masters.products.unpersist()
            self.masters.customers.unpersist()
            self.masters = prepare_masters(*self.read(), cache=True)
        self.batches += 1
        return self.masters


def stream_facts(spark: SparkSession, lines: DataFrame, products: DataFrame, customers: DataFrame,
                 target: str, state: str, checkpoint: str, on_added: Sequence[BatchHook] = (),
                 available_now: bool = True, refresh_masters_every: int = 0,
                 read_masters: ReadMasters | None = None):
    """Enrich a stream of order lines and append new keys to the fact table at ``target``.

    ``lines`` is a streaming DataFrame of order lines. The first received line of
    a key wins, as in the batch load, also when it arrives in a later batch, so
    the final table (``streamed_facts``) equals a batch load of all lines.
    ``on_added`` hooks get each batch's logged changes.
    The masters are built once and kept in memory; ``refresh_masters_every=n``
    calls ``read_masters`` every n micro-batches so a long-running stream sees
    new master rows.
    """
    cache = _MasterCache(products, customers, refresh_masters_every, read_masters)
    log = line_changes(spark, state)

    def process(batch: DataFrame, batch_id: int) -> None:
        winners = new_facts(batch, products, customers, None, masters=cache.get(), keep=["received_at", "time_id"])
        changes = _store_facts(spark, log, winners, batch_id, batch, target)
        for hook in on_added:
            hook(changes, batch_id)

    return _run(lines, process, checkpoint, available_now)


def line_changes(spark: SparkSession, state: str) -> KeyedChanges:
    """The changes that ``stream_facts`` logs under ``state``."""
    return KeyedChanges(spark, f"{state}/staged", FACT_KEY, LOAD_ORDER)


def file_changes(spark: SparkSession, state: str, keys: Sequence[str] = FACT_KEY) -> KeyedChanges:
    """The changes that a stream of landing files logs under ``state``."""
    return KeyedChanges(spark, f"{state}/staged", keys, FILE_ORDER)


def streamed_facts(spark: SparkSession, target: str, log: KeyedChanges) -> DataFrame:
    """The fact table at ``target`` as its stream leaves it."""
    return log.merged(read_facts(spark, target))


def _store_facts(spark: SparkSession, log: KeyedChanges, winners: DataFrame, batch_id: int, bound: DataFrame,
                 target: str) -> DataFrame:
    stored = read_facts(spark, target) if path_exists(spark, target) else None
    changes, replay = log.stage(winners, batch_id, bound, stored)
    added = changes.where(F.col("change") == ADDED)
    if replay and stored is not None:
        added = drop_stored_keys(added, stored, FACT_KEY)
    write_facts(added, target)
    return changes


def _daily_sums(path: str, snapshot_every: int = 50) -> PartialSums:
    return PartialSums(path, ["store_id", "order_date"], ["revenue", "lines", "priced"], snapshot_every)


def daily_revenue_partials(path: str, snapshot_every: int = 50) -> BatchHook:
    """A hook keeping per-store daily revenue and line counts of the added rows under ``path``."""
    sums = _daily_sums(path, snapshot_every)

    def hook(changes: DataFrame, batch_id: int) -> None:
        gone, sale = F.col("change") == WITHDRAWN, F.col("total_sale")
        sign = F.when(gone, -1).otherwise(1)
        partial = (changes.groupBy("store_id", "order_date")
                   .agg(F.sum(F.when(gone, -sale).otherwise(sale)).alias("revenue"), F.sum(sign).alias("lines"),
                        F.sum(F.when(sale.isNotNull(), sign).otherwise(0)).alias("priced")))
        sums.write(changes.sparkSession, partial, batch_id)
    return hook


def daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Per-store daily revenue of all added fact rows, as the stream keeps it under ``path``."""
    return (_daily_sums(path).read(spark).where(F.col("lines") > 0)
            .select("store_id", "order_date",
                    F.when(F.col("priced") > 0, F.col("revenue")).cast("decimal(28,2)").alias("revenue"),
                    F.col("lines").cast("bigint").alias("lines")))


def stream_landing_to_facts(spark: SparkSession, landing: DataFrame, products: DataFrame,
                            customers: DataFrame, target: str, state: str, checkpoint: str,
                            available_now: bool = True):
    """Parse, validate, enrich and load transaction files arriving in the landing folder.

    ``landing`` is a streaming DataFrame of landing lines. Rejected lines go to
    ``{state}/quarantine``, unknown products to ``{state}/unmatched``; among new
    rows sharing a key the smallest file name, then line number, wins, in
    whatever order the files arrive. ``file_changes`` reads what was added.
    """
    masters = prepare_masters(products, customers, cache=True)
    known = masters.products.select("product_id")
    if masters.products_small:
        known = F.broadcast(known)
    log = file_changes(spark, state)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("feed") == feeds.TRANSACTIONS.name)
        ingest.quarantine(spark, feeds.rejects(lines), f"{state}/quarantine")
        parsed = feeds.parse_feed(lines, feeds.TRANSACTIONS, keep=["line_id"])
        parsed.join(known, "product_id", "left_anti").write.mode("overwrite") \
            .parquet(f"{state}/unmatched/batch_id={batch_id}")
        winners = first_per_key(enrich_with(parsed, masters, keep=FILE_ORDER), FACT_KEY, FILE_ORDER)
        _store_facts(spark, log, winners, batch_id, batch, target)

    return _run(landing, process, checkpoint, available_now)


def stream_ingest(spark: SparkSession, landing: DataFrame, feed: feeds.Feed, keys: Sequence[str],
                  table_path: str, time_column: str, state: str, checkpoint: str,
                  available_now: bool = True):
    """Append each arriving file's new rows of ``feed`` to the table at ``table_path``.

    Among new rows sharing a key the smallest file name, then line number, wins,
    in whatever order the files arrive. Rejected lines go to
    ``{state}/quarantine``. ``file_changes`` reads what was added, and
    ``ingested_table`` the whole table.
    """
    log = file_changes(spark, state, keys)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.where(F.col("feed") == feed.name)
        ingest.quarantine(spark, feeds.rejects(lines), f"{state}/quarantine")
        parsed = feeds.parse_feed(lines, feed, keep=["line_id"])
        winners = first_per_key(parsed, keys, FILE_ORDER).withColumn(time_column, F.current_timestamp())
        stored = spark.read.parquet(table_path)
        changes, replay = log.stage(winners, batch_id, batch, stored)
        added = changes.where(F.col("change") == ADDED)
        if replay:
            added = drop_stored_keys(added, stored, keys)
        added.select(*feed.columns, time_column).write.mode("append").parquet(table_path)

    return _run(landing, process, checkpoint, available_now)


def ingested_table(spark: SparkSession, table_path: str, state: str, keys: Sequence[str]) -> DataFrame:
    """The table at ``table_path`` as ``stream_ingest`` leaves it."""
    return file_changes(spark, state, keys).merged(spark.read.parquet(table_path))


def _added_daily_sql() -> str:
    from martflow.operators.load import _not_stored, _winners_sql
    return (_winners_sql(FACT_KEY) + "\nSELECT store_id, order_date, sum(total_sale) AS revenue, count(*) AS lines"
            f"\nFROM w WHERE {_not_stored(FACT_KEY)} GROUP BY ALL")


# Per-store daily revenue of the rows a load of the whole feed adds, as SQL.
STORE_DAILY_REVENUE_ADDED_SQL = _added_daily_sql()
