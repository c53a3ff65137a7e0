"""Mixing of sources by a curriculum whose weights change over the training run.

Each source has a weight at some points of the run, linear in between. The
integral of that curve is the source's cumulative token demand. Documents of a
source follow each other in a fixed random order; the number of tokens before a
document, put through the inverse of the demand curve, is the moment at which
training reaches it. Sorting all documents by that moment gives the mix.

Running token counts never need a whole source in one task: documents fall into
blocks by hash, only the block totals are summed up across a source, and each
block is summed on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.common import WORD, join_side, let, stored

# Documents in a block, on average.
BLOCK_ROWS = 5_000


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """A join key that also holds the null source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def cyclic_curriculum(sources: DataFrame, weights: Sequence[float], column: str = "source") -> DataFrame:
    """A curriculum giving the sources, in code point order and null last, the mean weights in turn.

    Every other source starts at 1.5 times its mean weight and falls to half of it;
    the rest rise the same way. ``sources`` has one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col(column).asc_nulls_last())) - 1
    mean = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    first = F.when(place % 2 == 0, 1.5).otherwise(0.5)
    knot = lambda at, weight: F.struct(F.lit(float(at)).alias("at"), weight.alias("weight"))
    return sources.select(column, F.array(knot(0, mean * first), knot(1, mean * (2 - first))).alias("knots"))


def _segments(knots: Column) -> Column:
    """The straight pieces of a weight curve, each with the area before it."""
    pieces = F.transform(F.slice(knots, F.lit(1), F.size(knots) - 1), lambda k, i: let(knots[i + 1], lambda n: F.struct(
        k["at"].alias("at"), (n["at"] - k["at"]).alias("width"), k["weight"].alias("weight"),
        (n["weight"] - k["weight"]).alias("rise"),
        ((k["weight"] + n["weight"]) / 2 * (n["at"] - k["at"])).alias("area"))))
    total = lambda part: F.aggregate(part, F.lit(0.0), lambda a, s: a + s["area"])
    return let(pieces, lambda all_: F.transform(all_, lambda s, i: F.struct(
        s["at"].alias("at"), s["width"].alias("width"), s["weight"].alias("weight"), s["rise"].alias("rise"),
        total(F.slice(all_, F.lit(1), i)).alias("before"), total(all_).alias("total"))))


def _moment(segments: Column, share: Column) -> Column:
    """When a source's cumulative demand reaches ``share`` of its whole demand."""
    def solve(s: Column) -> Column:
        area = F.greatest(share * s["total"] - s["before"], F.lit(0.0))
        root = F.sqrt(F.greatest(s["weight"] * s["weight"] + 2 * s["rise"] / s["width"] * area, F.lit(0.0)))
        step = F.when(s["weight"] + root > 0, 2 * area / (s["weight"] + root)).otherwise(0.0)
        return s["at"] + F.least(step, s["width"])

    reached = F.filter(segments, lambda s: (s["before"] <= share * s["total"]) & (s["width"] > 0))
    return let(F.try_element_at(reached, F.lit(-1)), solve)


def source_targets(totals: DataFrame, curriculum: DataFrame, share: float, max_repeats: int,
                   column: str = "source") -> DataFrame:
    """Tokens to take from each source: ``share`` of all tokens, dealt out by mean weight.

    No source gives more than ``max_repeats`` times its own size; what that leaves
    over goes to the others by weight. With sources sorted by size per weight, the
    common level is the largest of the levels at which the sources before are full.
    Both inputs have one row per source.
    """
    knots = curriculum.select(_source_key(F.col(column)).alias("source_key"), _segments(F.col("knots")).alias("segments"))
    sources = (totals.join(F.broadcast(knots), "source_key", "left")
               .withColumn("weight", F.coalesce(F.col("segments")[0]["total"], F.lit(0.0)))
               .withColumn("cap", F.when(F.col("weight") > 0, F.col("source_size") * float(max_repeats)).otherwise(0.0)))
    by_fill = Window.orderBy(F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")).otherwise(0.0), "source_key")
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * F.lit(float(share))
    levels = sources.withColumn("level", F.when(open_weight > 0, (wanted - full_before) / open_weight))
    target = F.least("cap", F.col("weight") * F.coalesce(F.max("level").over(everything), F.lit(0.0)))
    return levels.select("source_key", "source_size", "segments", F.greatest(target, F.lit(0.0)).alias("target"))


def plan_mix(docs: DataFrame, curriculum: DataFrame, share: float = 1.5, max_repeats: int = 2, seed: int = 0,
             id_column: str = "doc_id", source_column: str = "source", size_column: str = "size") -> DataFrame:
    """Where in the run each document is read: row (all columns), tokens, source_size, target, moments, mark.

    ``moments`` holds one number from 0 to 1 for each time the document is read; it
    is empty for a document that the mix leaves out. Documents are taken whole,
    a last one if at least half of it fits. The order within a source depends
    only on ``seed``, id and size. A null size counts as 0; rows with a null id or
    repeated rows are documents like any other.
    """
    block_bits = max(0, (docs.count() // BLOCK_ROWS).bit_length())
    mark = F.xxhash64(F.lit(seed), F.col(id_column), F.col(size_column))
    sized = docs.select(
        F.struct("*").alias("row"), _source_key(F.col(source_column)).alias("source_key"), mark.alias("mark"),
        (F.shiftrightunsigned(mark, 64 - block_bits) if block_bits else F.lit(0).cast("long")).alias("block"),
        F.greatest(F.coalesce(F.col(size_column), F.lit(0)), F.lit(0)).cast("long").alias("tokens"))
    blocks = stored(sized.groupBy("source_key", "block").agg(F.sum("tokens").alias("tokens")), "mix-blocks")
    totals = blocks.groupBy("source_key").agg(F.sum("tokens").alias("source_size"))
    targets = stored(source_targets(totals, curriculum, share, max_repeats, source_column), "mix-targets")
    by_block = Window.partitionBy("source_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("source_key", "block", F.coalesce(F.sum("tokens").over(by_block), F.lit(0)).alias("start"))
    in_block = (Window.partitionBy("source_key", "block").orderBy("mark", F.col("row")[id_column])
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (sized.withColumn("end", F.sum("tokens").over(in_block))
              .join(starts, ["source_key", "block"]).join(join_side(targets), "source_key"))
    first = F.col("start") + F.col("end") - F.col("tokens")
    begins = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda r: r * F.col("source_size") + first)
    taken = F.filter(begins, lambda b: b + F.col("tokens") / 2 < F.col("target"))
    moments = F.transform(taken, lambda b: _moment(F.col("segments"), b / F.col("target")))
    return placed.select("row", "tokens", "source_size", "target", moments.alias("moments"), "mark")


def mix(docs: DataFrame, curriculum: DataFrame, **options) -> DataFrame:
    """The documents in training order: one row for each time a document is read, same columns.

    Partitions follow each other in the order of the run and are sorted within.
    Takes the options of ``plan_mix``.
    """
    planned = plan_mix(docs, curriculum, **options)
    return (planned.select("row", F.explode("moments").alias("moment"), "mark")
            .repartitionByRange("moment", "mark").sortWithinPartitions("moment", "mark").select("row.*"))
