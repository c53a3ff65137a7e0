"""Exact duplicates, found by sorting the texts themselves.

Normalised texts are range-partitioned by their leading characters, with splitters
that Spark samples, and sorted by their whole content. Equal texts then lie side by
side, and a window finds where each run of equal neighbours ends by comparing them
in full. The partitions are also split by a hash of the whole text, so that texts
with the same beginning spread over tasks and the splitters stay short.

A text with more than ``1 / HOT_SHARE`` of all rows would make one run too long.
There are at most ``HOT_SHARE`` such texts. They are grouped by content with a
partial aggregate, which leaves one row per text and task before the shuffle, and
the few groups are sent to all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.common import HOT_LEAST, HOT_SHARE, ascii_lower, stored

# Leading characters by which the texts are range-partitioned.
LEAD = 32
# Rows that are equal in these columns are a run.
RUN = ["lead", "hash", "content"]


def _by_content(docs: DataFrame, text_column: str, *columns: Column) -> DataFrame:
    """``columns`` with the normalised text of each row, its beginning and its hash."""
    text = ascii_lower(F.coalesce(text_column, F.lit("")))
    return (docs.select(*columns, text.alias("content"))
            .withColumns({"lead": F.left("content", F.lit(LEAD)), "hash": F.xxhash64("content")}))


def _hot(rows: DataFrame) -> DataFrame:
    """Hashes of the texts that too many rows share, at most ``HOT_SHARE`` of them."""
    counts = stored(rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")), "text-counts")
    limit = max(HOT_LEAST, (counts.agg(F.sum("n")).first()[0] or 0) // HOT_SHARE)
    return counts.where(F.col("n") > limit).select("hash")


def find_copies(docs: DataFrame, keep: str = "first", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """id, content, keep_id, group_size and kept of every row.

    ``content`` is the text with A-Z in lower case; a null text is an empty one. Rows
    with the same content are one group of ``group_size`` rows, and the one with the
    smallest id (``keep="last"``: the largest) stays. Rows without id only stay where no
    row of their group has one. Rows that share both id and content are the same document
    and get the same answer; ``drop_copies`` leaves one of them.
    """
    best = {"first": F.min, "last": F.max}[keep]
    rows = _by_content(docs, text_column, F.col(id_column).alias("id"))
    hot = _hot(rows)
    sizes = {"keep_id": best("id"), "group_size": F.count(F.lit(1))}
    run = Window.partitionBy(*RUN)
    runs = (rows.join(F.broadcast(hot), "hash", "left_anti").repartitionByRange("lead", "hash")
            .select("id", "content", *[size.over(run).alias(name) for name, size in sizes.items()]))
    if not hot.isEmpty():
        groups = stored(rows.join(F.broadcast(hot), "hash", "left_semi").groupBy("content")
                        .agg(*[size.alias(name) for name, size in sizes.items()]), "hot-texts")
        runs = runs.unionByName(rows.join(F.broadcast(groups), "content").select("id", "content", *sizes))
    return runs.withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")))


def drop_copies(docs: DataFrame, keep: str = "first", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each different text, as it is: the one that ``find_copies`` keeps."""
    last = keep == "last"
    rows = _by_content(docs, text_column, F.struct("*").alias("row"), F.col(id_column).alias("id"))
    hot = _hot(rows)
    order = F.desc_nulls_last("id") if last else F.asc_nulls_last("id")
    kept = (rows.join(F.broadcast(hot), "hash", "left_anti").repartitionByRange("lead", "hash")
            .withColumn("place", F.row_number().over(Window.partitionBy(*RUN).orderBy(order))).where("place = 1").select("row"))
    if not hot.isEmpty():
        choice = (F.max_by if last else F.min_by)("row", "id")
        # Both functions pass over null ids, so a group without any id takes any of its rows.
        kept = kept.unionByName(rows.join(F.broadcast(hot), "hash", "left_semi").groupBy("content")
                                .agg(F.coalesce(choice, F.any_value("row")).alias("row")).select("row"))
    return kept.select("row.*")


EXACT_COPIES_SQL = """
WITH d AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
  FROM documents
)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size, doc_id = max(doc_id) OVER w AS kept,
       sha256(content) AS text_sha256
FROM d WINDOW w AS (PARTITION BY content)
"""
