"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits are indexed by byte position. Two that differ in at
most three bits share at least five of their eight bytes, and any five positions
include four whose numbers have an exclusive-or of zero. There are 14 such
quadruples, so a fingerprint is listed under 14 keys of four bytes, and every
pair sought meets under one of them. Per pair the shared bytes are tallied; pairs
with five or more are verified by their differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.common import join_groups, join_side, row_mark, stored
from martflow.llm.components import connected_components
from martflow.operators.keys import first_per_key

QUADRUPLES = [q for q in combinations(range(8), 4) if q[0] ^ q[1] ^ q[2] ^ q[3] == 0]
LEAST_SHARED = 5
MOST_BITS = 3
# Longer lists are linked through common neighbours instead of by comparing all their pairs.
LIST_ROWS = 1_000
CHUNK = 1 << 16


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """The SimHash of a text as a signed 64-bit number.

    Words are lower-cased (A-Z only) and cut at ASCII white space. A bit is set if
    over half of the shingles' XXH64 hashes set it. Fewer words than a shingle
    make one shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    n = max(1, len(words) - shingle + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, seed) for g in grams), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        part = hashes[at:at + CHUNK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id and fingerprint of every row; a null text has no words."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text.as_py() or b"", shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
            .mapInArrow(compute, f"doc_id {kind}, fingerprint long"))


def _mask(positions: tuple[int, ...]) -> Column:
    bits = sum(0xFF << 8 * p for p in positions)
    return F.lit(bits - (1 << 64) if bits >> 63 else bits)


def _shared_bytes(x: Column) -> Column:
    """Number of zero bytes of ``x``."""
    return reduce(lambda a, b: a + b, [F.when(x.bitwiseAND(_mask((p,))) == 0, 1).otherwise(0) for p in range(8)])


def _by_common_neighbour(marks: DataFrame) -> DataFrame:
    """Links that join the same fingerprints as all pairs within three bits do, a bounded number for each.

    Two fingerprints are within three bits exactly if some value lies within one
    bit of the first and two bits of the second. All fingerprints around such a
    value are linked to one that is within one bit of it.
    """
    flips = F.expr("array_append(array_distinct(flatten(transform(sequence(0, 63), i -> transform(sequence(0, 63), "
                   "j -> shiftleft(1L, i) | shiftleft(1L, j))))), 0L)")
    around = (marks.select("mark", F.explode(flips).alias("flip"))
              .select("mark", F.col("mark").bitwiseXOR(F.col("flip")).alias("spot"), (F.bit_count("flip") <= 1).alias("near")))
    centres = around.groupBy("spot").agg(F.min(F.when(F.col("near"), F.col("mark"))).alias("centre"),
                                         F.count(F.lit(1)).alias("n")).where(F.col("centre").isNotNull() & (F.col("n") > 1))
    return (around.join(centres, "spot").where(F.col("mark") != F.col("centre"))
            .select(F.col("mark").alias("m1"), F.col("centre").alias("m2")).distinct())


def near_fingerprints(marks: DataFrame, max_bits: int = MOST_BITS, list_rows: int = LIST_ROWS) -> DataFrame:
    """Pairs m1, m2 of distinct values of ``mark`` that connect all within ``max_bits`` bits of each other.

    Lists of up to ``list_rows`` fingerprints give every such pair once. Fingerprints
    in longer lists are linked through common neighbours when ``max_bits`` is 3, so
    no list is ever compared pair by pair beyond that length.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"the index finds fingerprints up to {MOST_BITS} bits apart")
    entries = F.array(*[F.struct(F.lit(i).alias("quad"), F.col("mark").bitwiseAND(_mask(q)).alias("part"))
                        for i, q in enumerate(QUADRUPLES)])
    index = stored(marks.select("mark", F.explode(entries).alias("key")).select("mark", "key.quad", "key.part"), "index")
    long_lists = stored(index.groupBy("quad", "part").count().where(F.col("count") > list_rows).drop("count"), "long-lists")
    has_long = max_bits == MOST_BITS and long_lists.count() > 0
    short = index.join(join_side(long_lists), ["quad", "part"], "left_anti") if has_long else index
    left, right = short.withColumnRenamed("mark", "m1"), short.withColumnRenamed("mark", "m2")
    apart = F.col("m1").bitwiseXOR(F.col("m2"))
    first = F.coalesce(*[F.when(apart.bitwiseAND(_mask(q)) == 0, i) for i, q in enumerate(QUADRUPLES)])
    pairs = (left.join(right, ["quad", "part"])
             .where((F.col("m1") < F.col("m2")) & (_shared_bytes(apart) >= LEAST_SHARED) & (F.bit_count(apart) <= max_bits)))
    if not has_long:  # every list is there, so a pair can be reported under its first common key only
        return pairs.where(F.col("quad") == first).select("m1", "m2")
    dense = index.join(join_side(long_lists), ["quad", "part"], "left_semi").select("mark").distinct()
    return pairs.select("m1", "m2").distinct().unionByName(_by_common_neighbour(dense))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = MOST_BITS, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs``.

    component_id is the smallest id reachable over fingerprints at most ``max_bits``
    bits apart, the document itself included. Texts without words have
    fingerprint 0 and are linked like any other. Repeated ids are one document. A
    row with a null id links nothing and has no component.
    """
    marked = stored(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    groups = stored(marked.where(F.col("doc_id").isNotNull()).groupBy(F.col("fingerprint").alias("mark"))
                    .agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")), "fingerprint-groups")
    pairs = near_fingerprints(groups.select("mark"), max_bits)
    ends = lambda side, name: groups.select(F.col("mark").alias(side), F.col("first").alias(name))
    links = pairs.join(ends("m1", "a"), "m1").join(ends("m2", "b"), "m2").select("a", "b")
    repeated = (marked.groupBy("doc_id").agg(F.min("fingerprint").alias("m1"), F.max("fingerprint").alias("m2"))
                .where(F.col("m1") != F.col("m2")).select("doc_id"))
    bridges = marked.join(repeated, "doc_id", "left_semi").join(ends("fingerprint", "b"), "fingerprint").select(
        F.col("doc_id").alias("a"), "b")
    components = connected_components(links.unionByName(bridges))
    labelled = groups.join(components, groups["first"] == components["node"], "left").select(
        F.col("mark").alias("fingerprint"), F.coalesce("component_id", "first").alias("component_id"), "n")
    known = join_groups(marked.where(F.col("doc_id").isNotNull()), stored(labelled, "labels"), ["fingerprint"], "n")
    return (known.unionByName(marked.where(F.col("doc_id").isNull()), allowMissingColumns=True)
            .select("doc_id", "fingerprint", "component_id"))


def keep_first(docs: DataFrame, shingle: int = 3, max_bits: int = MOST_BITS, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """One row of ``docs`` from each group of near-duplicates: the one with the smallest id.

    Rows without id come after all others. Of rows with the same id, each text counts as a document.
    """
    mark = row_mark(id_column, text_column)
    found = near_duplicates(docs.select(mark.alias("doc_id"), F.col(text_column).alias("text")), shingle, max_bits)
    first = F.min(F.col("doc_id") == F.col("component_id")).alias("first")
    others = stored(found.groupBy(F.col("doc_id").alias("_row")).agg(first, F.count(F.lit(1)).alias("n"))
                    .where(~F.col("first") | (F.col("n") > 1)), "near-duplicates")
    side = join_side(others.select("_row"))
    kept = docs.join(side, mark == side["_row"], "left_anti")
    repeated = others.where("first").select("_row")  # rows that occur several times and stay once
    if not repeated.count():
        return kept
    side = join_side(repeated)
    rows = docs.join(side, mark == side["_row"], "left_semi")
    return kept.unionByName(first_per_key(rows, [id_column, text_column], [id_column]))
