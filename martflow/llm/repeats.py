"""Removal of passages that occur earlier in the corpus, to the byte.

Every window of ``LENGTH`` bytes is filed under one of the short strings in it, the
one with the smallest hash. Consecutive windows filed under the same place form a
segment, so equal windows lie in segments with the same key and are aligned there.
Only keys that occur again can hold repeated windows:

* of equal segments, all but the first are repeated as a whole;
* different segments under one key are aligned, cut where any two of them start or
  cease to differ, and go into a suffix array. The longest earlier match of each
  suffix tells which of their windows occur in an earlier segment.

A key that very many different segments share is first made longer by the bytes to
either side of it, until few enough are left under each.

Texts are never gathered: segments travel as hashes, and the bytes only of those
first segments that share a key with different ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.common import join_side, stored
from martflow.llm.suffix_array import longest_earlier_match

LENGTH = 100
GRAM = 32
# Columns of an aligned segment: windows start in the first REACH + 1, the key begins at column REACH.
REACH = LENGTH - GRAM
WIDTH = LENGTH + REACH
# Segments in one suffix array, or somewhat more to complete a key.
ARRAY_ROWS = 20_000
# Different segments under one key, beyond which it is made longer.
KEY_ROWS = 20_000
# Windows that are cut into segments at a time. That takes about 90 bytes of memory for each.
PIECE = 1 << 22

_random = np.random.default_rng(7)
BYTES = _random.integers(0, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)
COLUMNS = _random.integers(0, 1 << 64, WIDTH, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15
POWERS = [np.zeros(0, np.uint64)] * 2


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(BASE, exponent, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the base and of its inverse, kept for the next text."""
    if len(POWERS[0]) < n:
        POWERS[:] = [np.multiply.accumulate(np.r_[np.uint64(1), np.full(2 * n, np.uint64(pow(BASE, e, 1 << 64)))]) for e in (1, -1)]
    return POWERS[0], POWERS[1]


def segments(data: bytes) -> tuple[np.ndarray, ...]:
    """key, content, start, low and high of each segment of a text.

    Windows start from ``start`` to ``start + high - low``; low is the column of the
    first one. ``content`` is a hash of all bytes in the segment's windows.
    """
    codes = BYTES[np.frombuffer(data, np.uint8)]
    n_windows = len(data) - LENGTH + 1
    if n_windows < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes, size = codes, 1
    while size < GRAM:
        hashes, size = hashes[:-size] * _power(size) + hashes[size:], 2 * size
    keys, size = _mix(hashes), 1
    # The leftmost smallest hash of the next REACH + 1 places: half a hash above, the place below.
    least = keys & np.uint64(0xFFFFFFFF00000000) | np.arange(len(keys), dtype=np.uint64)
    while size <= REACH:
        step = min(size, REACH + 1 - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    stop = np.r_[start[1:], n_windows]
    anchor = at[start]
    # Hashes of whole segments from a running sum, made independent of where the segment lies.
    forward, inverse = _powers(len(data))
    running = np.r_[np.uint64(0), np.cumsum(codes * inverse[:len(data)], dtype=np.uint64)]
    content = _mix((running[stop + LENGTH - 1] - running[start]) * forward[start] + (stop - start).astype(np.uint64))
    low = start - anchor + REACH
    return keys[anchor].view(np.int64), content.view(np.int64), start, low, low + stop - start - 1


def _segment_rows(docs: DataFrame) -> DataFrame:
    """One row per segment of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, version, text in zip(*(c.to_pylist() for c in batch.columns)):
                for at in range(0, len(text) - LENGTH + 1, PIECE):
                    key, content, start, low, high = segments(text[at:at + PIECE + LENGTH - 1])
                    n = len(key)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, doc)), pa.array(np.full(n, version)), *(pa.array(x.astype(t)) for x, t in (
                            (key, np.int64), (content, np.int64), (start + at, np.int64), (low, np.int32), (high, np.int32)))],
                        ["doc", "version", "key", "content", "start", "low", "high"])

    return docs.mapInArrow(run, "doc long, version long, key long, content long, start long, low int, high int")


def _boundaries(rows: np.ndarray, group: np.ndarray, n_groups: int) -> np.ndarray:
    """For each group, the columns right of the key at which any two of its rows begin to differ."""
    marks = np.zeros((n_groups, rows.shape[1] + 1), bool)
    keyed = np.concatenate([group.astype(">u4").view(np.uint8).reshape(-1, 4), rows], axis=1)
    order = np.lexsort(np.pad(keyed, ((0, 0), (0, -keyed.shape[1] % 8))).view(">u8").T[::-1])
    differs = keyed[order[1:]] != keyed[order[:-1]]
    column = np.where(differs.any(axis=1), differs.argmax(axis=1) - 4, rows.shape[1])
    same_group = column >= 0
    marks[group[order[1:]][same_group], column[same_group]] = True
    return marks


def repeated_windows(group: np.ndarray, age: np.ndarray, low: np.ndarray, high: np.ndarray,
                     texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, first and last column of the windows that an older row of the same group holds.

    Each row is a segment whose windows start in columns ``low`` to ``high``.
    """
    n, n_groups = len(texts), int(group.max()) + 1
    columns = np.arange(WIDTH)
    inside = (columns >= low[:, None]) & (columns < high[:, None] + LENGTH)
    aligned = np.zeros((n, WIDTH), np.uint8)
    aligned[inside] = np.frombuffer(b"".join(texts), np.uint8)
    cuts = np.zeros((n_groups, WIDTH + 1), bool)
    cuts[:, REACH + GRAM:] |= _boundaries(aligned[:, REACH + GRAM:], group, n_groups)
    cuts[:, :REACH + 1] |= _boundaries(aligned[:, REACH - 1::-1], group, n_groups)[:, ::-1]
    cuts[group, low] = cuts[group, high + LENGTH] = True
    row, begin = np.nonzero(cuts[group][:, :WIDTH] & inside)
    last = np.r_[row[1:] != row[:-1], True]
    end = np.where(last, high[row] + LENGTH, np.r_[begin[1:], 0])
    running = np.concatenate([np.zeros((n, 1), np.uint64), np.cumsum(BYTES[aligned] * COLUMNS * inside, axis=1, dtype=np.uint64)], axis=1)
    cell = _mix(_mix(running[row, end] - running[row, begin]) + (group[row] * WIDTH + begin).astype(np.uint64) * np.uint64(BASE))
    # One text of all rows: symbol 0 ends each row.
    place = np.arange(len(row)) + row
    symbols, weights, ages = np.zeros(len(row) + n, np.int64), np.zeros(len(row) + n, np.int64), np.zeros(len(row) + n, np.int64)
    symbols[place] = np.unique(cell, return_inverse=True)[1] + 1
    weights[place] = end - begin
    ages[place] = age[row]
    ages[symbols == 0] = age
    match = np.array(longest_earlier_match(symbols.tolist(), [0, *np.cumsum(weights).tolist()], ages.tolist(), 0))[place]
    to = np.minimum(np.minimum(begin + match - LENGTH, end - 1), high[row])
    found = (to >= begin) & (begin <= high[row])
    return row[found], begin[found], to[found]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows among first segments that share a key; rows come sorted by key."""
    def result(rows: pa.Table) -> pa.RecordBatch:
        key, doc, version, start, low, high = (rows[c].to_numpy() for c in ("key", "doc", "version", "start", "low", "high"))
        group = np.cumsum(np.r_[False, key[1:] != key[:-1]])
        age = np.empty(len(key), np.int64)
        age[np.lexsort((start - low, version, doc))] = np.arange(len(key))
        row, begin, to = repeated_windows(group, age, low, high, rows["bytes"].to_pylist())
        shift = start[row] - low[row]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (doc[row], version[row], begin + shift, to + shift + 1)],
                                          ["doc", "version", "begin", "end"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) > ARRAY_ROWS:
            table = pa.Table.from_batches(waiting)
            key = table["key"].to_numpy()
            cut = int(np.searchsorted(key, key[-1]))  # the last key may go on in the next batch
            if cut:
                yield result(table.slice(0, cut))
                waiting = table.slice(cut).to_batches()
    if sum(b.num_rows for b in waiting):
        yield result(pa.Table.from_batches(waiting))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each segment listed with its document."""
    for batch in batches:
        for doc, version, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
            columns = [[w[c] for w in wanted] for c in ("key", "start", "low", "high")]
            pieces = [text[s:s + h - lo + LENGTH] for _, s, lo, h in zip(*columns)]
            n = len(pieces)
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc] * n, pa.int64()), pa.array([version] * n, pa.int64()), *(pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))), pa.array(pieces, pa.binary())],
                ["doc", "version", "key", "start", "low", "high", "bytes"])


def _copies(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """The windows of all segments in ``rows`` but the first one of each content."""
    copied = firsts.where("n > 1").select("key", "content", F.col("first.doc").alias("d"), F.col("first.version").alias("v"),
                                          F.col("first.start").alias("s"))
    return (rows.join(copied, ["key", "content"])
            .where((F.col("doc") != F.col("d")) | (F.col("version") != F.col("v")) | (F.col("start") != F.col("s")))
            .select("doc", "version", F.col("start").alias("begin"), (F.col("start") + F.col("high") - F.col("low") + 1).alias("end")))


def _under_longer_keys(rows: DataFrame, size: int, more: int) -> DataFrame:
    """Segments that share ``size`` bytes from column ``core``, filed under these and ``more`` bytes beside them.

    Each window holds that many on one side at least. Those that do on the left go there, all others to the right.
    """
    first, last, core = F.col("low"), F.col("high"), F.col("core")

    def side(right: bool, low: Column, high: Column, longer: Column, beside: Column) -> DataFrame:
        added = F.substring("bytes", beside - first + 1, F.lit(more))
        return rows.where(low <= high).select(
            "doc", "version", F.xxhash64("key", F.lit(right), added).alias("key"), (F.col("start") + low - first).alias("start"),
            low.alias("low"), high.alias("high"), F.substring("bytes", low - first + 1, high - low + LENGTH).alias("bytes"),
            longer.alias("core"))

    return (side(False, first, F.least(last, core - more), core - more, core - more)
            .unionByName(side(True, F.greatest(first, core - more + 1), last, core, core + size)))


def split_common_keys(pieces: DataFrame, common: DataFrame, most: int) -> tuple[DataFrame, DataFrame | None]:
    """``pieces`` with at most ``most`` segments under one key, and the repeated windows found on the way.

    ``common`` lists the keys that have more. Their segments get longer keys, and of those that
    become equal only the first stays. When a key is as long as a window, just one can be left.
    """
    done, found, size = [], [], GRAM
    rows = pieces.withColumn("core", F.lit(REACH))
    while common.count():
        side = join_side(common)
        done.append(rows.join(side, "key", "left_anti"))
        more = (LENGTH - size + 1) // 2
        longer = _under_longer_keys(rows.join(side, "key", "left_semi"), size, more)
        size += more
        longer = stored(longer.withColumn("content", F.xxhash64("low", "high", "bytes")), "longer-keys")
        firsts = stored(longer.groupBy("key", "content").agg(
            F.min(F.struct("doc", "version", "start", "low", "high", "bytes", "core")).alias("first"),
            F.count(F.lit(1)).alias("n")), "first-under-longer-keys")
        found.append(_copies(longer, firsts))
        rows = firsts.select("key", "first.*")
        common = stored(rows.groupBy("key").count().where(F.col("count") > most).select("key"), "common-keys")
    return reduce(DataFrame.unionByName, [*done, rows]).drop("core"), reduce(DataFrame.unionByName, found) if found else None


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc, version, begin, end: starts of windows that occur earlier, as half-open ranges; ``docs`` has doc, version, text."""
    rows = stored(_segment_rows(docs), "segments")
    again = stored(rows.groupBy("key").count().where("count > 1").select("key"), "repeated-keys")
    again = stored(rows.join(again, "key", "left_semi"), "repeated-segments")
    where = F.struct("doc", "version", "start", "low", "high")
    firsts = stored(again.groupBy("key", "content").agg(F.min(where).alias("first"), F.count(F.lit(1)).alias("n")), "first-segments")
    copies = _copies(again, firsts)
    mixed = stored(firsts.groupBy("key").count().where("count > 1"), "mixed-keys")
    wanted = stored(firsts.join(mixed, "key", "left_semi").groupBy("first.doc", "first.version").agg(
        F.collect_list(F.struct("key", "first.start", "first.low", "first.high")).alias("wanted")), "wanted-segments")
    cut = (docs.join(join_side(wanted, 200_000, lists="wanted"), ["doc", "version"]).select("doc", "version", "text", "wanted")
           .mapInArrow(_cut, "doc long, version long, key long, start long, low int, high int, bytes binary"))
    pieces, found = split_common_keys(stored(cut, "segment-bytes"), mixed.where(F.col("count") > KEY_ROWS).select("key"), KEY_ROWS)
    n_tasks = max(1, pieces.count() // ARRAY_ROWS)
    partial = (pieces.repartition(n_tasks, "key").sortWithinPartitions("key")
               .mapInArrow(_search, "doc long, version long, begin long, end long"))
    return reduce(DataFrame.unionByName, [copies, partial] + ([found] if found else []))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without all bytes of the listed windows."""
    for batch in batches:
        for row, (text, spans) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
            kept, at, n_removed, n_spans, last = [], 0, 0, 0, -1
            for begin, end in sorted((s["begin"], s["end"] + LENGTH - 1) for s in spans or ()):
                if end > last:
                    n_spans += begin > last
                    n_removed += end - max(begin, last, 0)
                    if begin > last:
                        kept.append(text[at:begin])
                    last = at = end
            kept.append(text[at:])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, 1), pa.array([len(text)], pa.int64()), pa.array([n_removed], pa.int64()),
                 pa.array([n_spans], pa.int64()), pa.array([b"".join(kept)], pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(table: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) of every row.

    A byte goes if any ``LENGTH`` bytes that cover it start earlier too: in a document with
    a smaller id, or further ahead in the same one. Overlaps count, and what is removed
    is judged on the texts as they come. n_spans counts the maximal removed runs. A null
    text is empty. Repeated rows are one document; a row without id stays whole.
    """
    data = F.coalesce(F.col(text_column), F.lit(""))
    texts = table.select(F.col(id_column).cast("long").alias("doc"), data.cast("binary").alias("text"))
    # Only texts that share an id need a version to tell them apart: a hash in every segment would be a fifth of the shuffle.
    version = F.xxhash64("text")
    shared = stored(texts.where("doc IS NOT NULL").groupBy("doc").agg(F.min(version).alias("low"), F.max(version).alias("high"))
                    .where("low != high").select("doc", F.lit(True).alias("shared")), "shared-ids")
    docs = texts.join(join_side(shared), "doc", "left").select(
        "doc", F.when(F.col("shared"), version).otherwise(F.lit(0)).alias("version"), "text")
    spans = stored(repeated_spans(docs.where("doc IS NOT NULL")), "repeated-windows")
    by_doc = stored(spans.groupBy("doc", "version").agg(F.collect_list(F.struct("begin", "end")).alias("spans")), "removals")
    return (docs.join(join_side(by_doc, 200_000, lists="spans"), ["doc", "version"], "left").select("doc", "text", "spans")
            .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
