"""Ranked lexical search: the best documents for each item of a query set.

One pass over the texts keeps each document's length and how often it holds each term
of the query set. Counts over these give the statistics of the whole corpus. A second
pass ranks: it takes the documents in blocks and keeps one bitmap per term with a bit
for each document. For an item, the bitmaps of its terms put the documents into groups
that hold the same terms. No document of a group can score above the sum of its terms'
best scores in the block, so groups are evaluated from the highest such sum down, until
the next one can't reach the results found so far. Each task returns the best
documents of its share, and these are ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.llm.common import stored

# Terms are runs of ASCII letters and digits and of all non-ASCII characters, with A-Z in lower case.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# Long texts are taken apart in pieces of this size.
PIECE_BYTES = 1 << 20
# Bytes of item texts that are searched for together, and cells (terms times documents) of a block.
QUERY_BYTES = 2 << 20
BLOCK_CELLS = 4 << 20
BLOCK_DOCS = 4_096
# Documents that are scored at a time.
STEP = 256


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, in lists of bounded length."""
    start = 0
    while start < len(text):
        piece = text[start:start + PIECE_BYTES].translate(TERM_BYTES)
        if start + PIECE_BYTES < len(text):  # the last term may go on
            piece = piece[:piece.rfind(b" ") + 1] or text[start:].translate(TERM_BYTES).split(b" ", 1)[0]
        yield piece.split()
        start += len(piece)


def _postings(vocabulary: dict[bytes, int]):
    """doc_id, n, terms and counts: a document's number of terms, and which of the vocabulary it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found = [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                n, counts = 0, Counter()
                for part in terms(text or b""):
                    n += len(part)
                    counts.update(filter(vocabulary.__contains__, part))
                lengths.append(n)
                found.append(counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()),
                 pa.array([[vocabulary[t] for t in c] for c in found], pa.list_(pa.int32())),
                 pa.array([list(c.values()) for c in found], pa.list_(pa.int64()))], ["doc_id", "n", "terms", "counts"])

    return run


class _Best:
    """The best documents found so far for one item: highest score first, then the smallest id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a further document must reach."""
        return max(1, self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores[scores > 0]), np.append(self.ids, ids[scores > 0])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def _rank_block(ids: np.ndarray, bitmaps: np.ndarray, values: np.ndarray, most: np.ndarray,
                item_terms: np.ndarray, repeats: np.ndarray, best: _Best) -> None:
    """Adds an item's best documents of one block to ``best``.

    ``bitmaps`` has a row of bits for each term, ``values`` the score of each term in each document, ``most`` its maximum.
    """
    held = np.unpackbits(bitmaps[item_terms], axis=1, count=len(ids))
    masks = np.packbits(held, axis=0).T
    some = np.flatnonzero(masks.any(axis=1))
    if not len(some):
        return
    keys = np.ascontiguousarray(masks[some]).view(f"V{masks.shape[1]}").ravel()
    _, firsts, groups = np.unique(keys, return_index=True, return_inverse=True)
    limits = (most[item_terms] * repeats) @ held[:, some[firsts]].astype(np.int64)
    order = np.argsort(-limits[groups], kind="stable")
    for start in range(0, len(order), STEP):
        if limits[groups[order[start]]] < best.least():
            break
        chosen = some[order[start:start + STEP]]
        best.add(repeats @ values[np.ix_(item_terms, chosen)], ids[chosen])


def _rank(items: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """item, doc_id and score of the ``k`` best documents of a task for each item."""
    size = max(64, min(BLOCK_DOCS, BLOCK_CELLS // max(1, len(weights))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in items]
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                ids, n, terms, counts = batch.slice(start, size).columns
                at = np.repeat(np.arange(len(ids)), np.diff(terms.offsets.to_numpy()))
                term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy()
                m = 100 - 25 + 25 * n.to_numpy() * n_docs // max(1, n_terms)
                values = np.zeros((len(weights), len(ids)), np.int64)
                values[term, at] = weights[term] * (1_000_000_000 * tf // (1_000 * tf + 12 * m[at]))
                bitmaps, most = np.packbits(values > 0, axis=1), values.max(axis=1)
                for (item_terms, repeats), found in zip(items, best):
                    _rank_block(ids.to_numpy(), bitmaps, values, most, item_terms, repeats, found)
        rows = [(np.full(len(b.ids), i), b.ids, b.scores) for i, b in enumerate(best)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], ["item", "doc_id", "score"])

    return run


def _search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark = docs.sparkSession
    rows = [(row.item_id, Counter(t for part in terms(row.text.encode()) for t in part)) for row in items.collect()]
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, counts in rows for t in counts}))}
    found = stored(docs.select("doc_id", "text").mapInArrow(
        _postings(vocabulary), "doc_id long, n long, terms array<int>, counts array<long>"), "postings")
    n_docs, n_terms = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    queries = [(np.array([vocabulary[t] for t in counts], np.int64), np.array(list(counts.values()), np.int64))
               for _, counts in rows]
    ranked = stored(found.where("doc_id IS NOT NULL").mapInArrow(
        _rank(queries, weights, n_docs, n_terms, k), "item long, doc_id long, score long"), "ranked")
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(rows)], "item long, item_id long")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    top = ranked.withColumn("rank", place).where(F.col("rank") <= k)
    return top.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best documents for each item.

    ``docs`` has the columns doc_id and text, ``items`` item_id and text. A document scores
    for each term of the item, repeats included: more for rare terms, for frequent use
    and in short documents. Documents without any of the terms are not returned, and
    equal scores rank by ascending doc_id. A null or empty text has no terms. Documents
    without doc_id count in the statistics but are not returned; rows that repeat a
    doc_id are ranked one by one. Of items that share an id, the smallest text counts.

    Item texts are sent to all tasks, ``QUERY_BYTES`` at a time; each such block of items reads the documents once.
    """
    items = items.where("text IS NOT NULL").groupBy("item_id").agg(F.min("text").alias("text"))
    blocks = 1 + (items.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // QUERY_BYTES
    found = None
    for block in range(blocks):
        part = _search_block(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), k)
        found = part if found is None else found.unionByName(part)
    return found
