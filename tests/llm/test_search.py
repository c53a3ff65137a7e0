import math
import re
from collections import Counter

import pytest

from martflow.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def brute_force(docs, items, k):
    """Scores every document for every item."""
    texts = [(doc_id, Counter(split(text))) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in texts]
    n_docs, total = sum(s > 0 for s in sizes), sum(sizes)
    result = []
    for item_id, text in items:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in texts) + 1))) for t in split(text)}
        scored = []
        for (doc_id, counts), size in zip(texts, sizes):
            m = 100 - 25 + 25 * size * n_docs // total
            score = sum(weights[t] * (1_000_000_000 * counts[t] // (1_000 * counts[t] + 12 * m)) for t in split(text))
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return result


def found(spark, docs, items, k):
    rows = search.search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                         spark.createDataFrame(items, "item_id long, text string"), k)
    return sorted(tuple(r) for r in rows.collect())


@pytest.mark.parametrize("block", [4_096, 64])
@pytest.mark.parametrize("query_bytes", [search.QUERY_BYTES, 60])
def test_ranking_matches_brute_force(spark, monkeypatch, block, query_bytes):
    monkeypatch.setattr(search, "BLOCK_DOCS", block)
    monkeypatch.setattr(search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(search, "STEP", 3)
    # Made-up texts of few words, so that many documents score alike.
    docs = [(i, " ".join(f"w{i * j % 17}" for j in range(i % 23))) for i in range(300)]
    docs += [(None, "w1 w2"), (900, None), (901, ""), (902, "W1-w2_É9 é9"), (903, "w3 " * 5_000), (903, "w3"), (904, "...")]
    items = [(1, "w1 w2 W1"), (2, "É9"), (3, "unknown"), (4, None), (5, ""), (6, " ".join(f"w{i}" for i in range(17)) * 2), (7, "w3, w16!")]
    assert found(spark, docs, items, 5) == brute_force(docs, items, 5)


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(search, "PIECE_BYTES", 8)
    for text in ["one two, three", "a" * 50 + " b", "", " ", "é" * 9 + "-" + "x" * 8, "12345678 9", "1234567 89"]:
        parts = list(search.terms(text.encode()))
        assert [t.decode() for part in parts for t in part] == split(text)


def test_no_documents_or_items(spark):
    assert found(spark, [], [(1, "a")], 3) == []
    assert found(spark, [(1, "a")], [], 3) == []
