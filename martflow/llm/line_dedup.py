"""Removal of lines that occur in several documents.

Only fixed-width line records are shuffled, never text: a 128-bit hash of the
line, its document and its position. Records are range-partitioned by hash and
sorted by document and position, so each task streams through its hashes and
sees the first document of each line before all others. The result is one
compressed keep-bitmap per changed document.

A line that a large share of the documents holds would make one task's stream
too long. Lines with more than ``1 / HOT_SHARE`` of all records are at most
``HOT_SHARE`` many; their first documents come from a partial aggregate and are
broadcast, so their records are never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.common import SPACES, ascii_lower, let, stored

HOT_SHARE = 100_000
HOT_LEAST = 200
# Lines covered by one word of a bitmap.
BITS = 64


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_records(docs: DataFrame, min_chars: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per line whose key has at least ``min_chars`` code points: h1, h2, doc, version, position.

    The key is the line without white space at its ends and with A-Z lower-cased.
    ``version`` tells apart rows that share an id but not their text.
    """
    text = F.col(text_column)
    exploded = docs.where(F.col(id_column).isNotNull() & text.isNotNull()).select(
        F.col(id_column).alias("doc"), F.xxhash64(text).alias("version"),
        F.posexplode(F.split(ascii_lower(text), "\n")).alias("position", "line"))
    key = F.btrim("line", F.lit(SPACES))
    return (exploded.select("doc", "version", "position", key.alias("key"))
            .where(F.length("key") >= min_chars)
            .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                    "doc", "version", "position"))


def keep_bitmaps(docs: DataFrame, min_chars: int = 10, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Which lines to keep, for each document that loses any.

    Columns: doc, version (hash of the text), n_dropped, and keep: an array of
    (word, bits) sorted by word, where bit i of word w tells whether line
    64 w + i stays. Words in which every line stays are left out.
    """
    records = stored(line_records(docs, min_chars, id_column, text_column), "lines")
    limit = max(HOT_LEAST, records.count() // HOT_SHARE)
    hot = (records.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("first"))
           .where(F.col("n") > limit).drop("n"))
    hot = stored(hot, "hot-lines")
    later_hot = (records.join(F.broadcast(hot), ["h1", "h2"]).where(F.col("doc") > F.col("first")).drop("first"))
    stream = (Window.partitionBy("h1", "h2").orderBy("doc", "position")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later = (records.join(F.broadcast(hot), ["h1", "h2"], "left_anti")
             .repartitionByRange("h1", "h2")
             .withColumn("first", F.first("doc").over(stream))
             .where(F.col("doc") > F.col("first")).drop("first"))
    dropped = later.unionByName(later_hot).select("doc", "version", "position").distinct()
    word = F.floor(F.col("position") / BITS).cast("int")
    bit = F.expr(f"shiftleft(1L, position % {BITS})")
    words = (dropped.groupBy("doc", "version", word.alias("word"))
             .agg(F.bitwise_not(F.bit_or(bit)).alias("bits")))
    return words.groupBy("doc", "version").agg(
        F.sum(F.lit(BITS) - F.bit_count("bits")).alias("n_dropped"),
        F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that a keep-bitmap leaves, joined by newlines."""
    def block(lines: Column, bitmap: Column, w: Column) -> Column:
        part = F.slice(lines, w * BITS + 1, BITS)
        return let(bitmap[w], lambda bits: F.when(bits.isNull(), part).otherwise(
            F.filter(part, lambda _, i: F.getbit(bits, i) == 1)))

    def blocks(lines: Column) -> Column:
        last = F.floor((F.size(lines) - 1) / BITS).cast("int")
        return let(F.map_from_entries(keep), lambda bitmap: F.flatten(
            F.transform(F.sequence(F.lit(0), last), lambda w: block(lines, bitmap, w))))

    return F.array_join(let(_lines(text), blocks), "\n")


def dedup_lines(docs: DataFrame, min_chars: int = 10, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Every document with the repeated lines taken out of its text, plus n_lines and n_dropped.

    A line that occurs in at least two documents stays only in the document with
    the smallest id, there with all its repetitions. Lines with keys shorter than
    ``min_chars`` always stay. A null text or an empty one is one empty line and
    stays as it is; so does the text of a row without id. Repeated rows of one
    document are one document and all get the same lines. Columns of ``docs``
    named n_lines or n_dropped are replaced.
    """
    bitmaps = stored(keep_bitmaps(docs, min_chars, id_column, text_column), "bitmaps")
    size = bitmaps.agg(F.sum(F.size("keep"))).first()[0] or 0
    side = F.broadcast(bitmaps) if size <= 500_000 else bitmaps
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("doc"),
                       F.xxhash64(text_column).alias("version"))
    joined = rows.join(side, ["doc", "version"], "left")
    text = F.col("row")[text_column]
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in (text_column, "n_lines", "n_dropped")]
    result = joined.select(
        *others, F.when(F.col("keep").isNull(), text).otherwise(kept_text(text, F.col("keep"))).alias(text_column),
        F.size(_lines(text)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
    return result.select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
