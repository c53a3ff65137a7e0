"""Cases near the operators' limits: vectors just above the cosine limit, look-up tasks, and skipped merges."""

import numpy as np
import pytest

from martflow.llm import embeddings, merge_dropout, merge_many, warc
from martflow.llm.jobs import piece_model
from martflow.session import run_dir


@pytest.mark.parametrize("pivots", [embeddings.LEAST_PIVOTS, embeddings.MOST_PIVOTS])
def test_most_pairs_just_above_the_limit_are_found(spark, monkeypatch, pivots):
    """Made-up vectors in random directions, each with a partner at a cosine between 0.95 and 0.96."""
    monkeypatch.setattr(embeddings, "LEAST_PIVOTS", pivots)
    random = np.random.default_rng(1)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    first = unit(random.normal(size=(3_000, 64)))
    aside = random.normal(size=first.shape)
    aside = unit(aside - (aside * first).sum(axis=1, keepdims=True) * first)
    cosine = random.uniform(0.9501, 0.96, size=(3_000, 1))
    second = cosine * first + np.sqrt(1 - cosine ** 2) * aside
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(np.concatenate([first, second]))], "vec_id long, embedding array<double>")
    rows = {r.vec_id: r for r in embeddings.near_vectors(table).collect()}
    found = sum(rows[i].n_links == rows[i + 3_000].n_links == 1 for i in range(3_000))
    assert found >= 0.95 * 3_000


def test_look_up_tasks_follow_the_bytes_read(spark, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 20_000)
    # Made-up pages that hardly compress, about 1 KB each.
    noise = np.random.default_rng(2)
    pages = spark.createDataFrame([(i, f"http://example.com/{i}", noise.bytes(1_000).hex()) for i in range(200)], "page_id long, url string, html string")
    folder = run_dir(spark, "t-archive")
    warc.write_archive(pages, folder)
    found = warc.look_up(spark, folder, pages.select("url"))
    assert 200 * 1_000 // 20_000 <= found.rdd.getNumPartitions() <= 2 * 200 * 1_400 // 20_000
    assert found.count() == 200


def plain_agenda(text, document, vocabulary, dropout, seed):
    """Takes the best candidate of each word in turn and skips those whose number in the document is drawn."""
    pieces, byte_ids = vocabulary
    ranks = {piece: rank for rank, piece in enumerate(pieces)}
    segmenter = merge_dropout.Segmenter(pieces, byte_ids, dropout, seed)
    drawn, number, ids = set(segmenter.skips(text, document)), 0, []
    for word in segmenter.words(" " + text):
        parts, blocked = [(i, i + 1) for i in range(len(word))], set()
        while True:
            pairs = [(ranks[word[a:d]], a, d) for (a, _), (_, d) in zip(parts, parts[1:]) if word[a:d] in ranks]
            pairs = [p for p in pairs if (next(x for x in parts if x[0] == p[1]), p[2]) not in blocked]
            if not pairs:
                break
            _, start, end = min(pairs)
            at = next(i for i, x in enumerate(parts) if x[0] == start)
            if number in drawn:
                blocked.add((parts[at], end))
            else:
                parts[at:at + 2] = [(start, end)]
            number += 1
        for a, b in parts:
            ids += [pieces[word[a:b]]] if word[a:b] in pieces else [byte_ids[x] for x in word[a:b].encode()]
    return ids


@pytest.mark.parametrize("dropout", [0.05, 0.4])
def test_skipped_merges_match_a_plain_agenda(dropout):
    vocabulary = merge_dropout.load_vocabulary(piece_model())
    segmenter = merge_dropout.Segmenter(*vocabulary, dropout, 7)
    texts = ["internationalization and internationalization again, internationalization\n" * 6, "É▁ aaaaaaaaaaa  </s>", "x" * 40]
    for document, text in enumerate(texts * 2):
        assert segmenter.encode(text, document) == plain_agenda(text, document, vocabulary, dropout, 7)


@pytest.mark.parametrize("few", [0, 5])
def test_texts_side_by_side_match_a_plain_agenda(monkeypatch, few):
    monkeypatch.setattr(merge_many, "FEW", few)
    vocabulary = merge_dropout.load_vocabulary(piece_model())
    segmenter = merge_dropout.Segmenter(*vocabulary, 0.3, 7)
    texts = ["internationalization and\n\n  understanding " * n for n in range(9)] + ["É▁ aaaaaaaaaaa 漢字 😀 </s>", "y" * 70 + " end", "the"]
    # By themselves these texts go through the memory of words, which only those that are left at the end may use.
    alone = []
    monkeypatch.setattr(segmenter, "encode_array", lambda text, document: alone.append(text) or np.array(plain_agenda(
        text, document, vocabulary, 0.3, 7) if text else [], np.int32))
    found = merge_many.ManyTexts(segmenter).encode(texts, list(range(len(texts))))
    for document, (text, ids) in enumerate(zip(texts, found)):
        assert ids.tolist() == (plain_agenda(text, document, vocabulary, 0.3, 7) if text else [])
    assert {"", texts[-2]} <= set(alone) and len(alone) <= 4


def test_memory_of_words_is_bounded_and_keeps_those_in_use(monkeypatch):
    monkeypatch.setattr(merge_dropout, "MEMORY_WORDS", 50)
    segmenter = merge_dropout.Segmenter(*merge_dropout.load_vocabulary(piece_model()), 0.1, 0)
    for document in range(100):
        segmenter.encode(" ".join(f"common word{document}x{i}" for i in range(10)), document)
        assert " common" in segmenter.whole or " common" in segmenter.whole.older
    for memory in (segmenter.whole, segmenter.cut):
        assert len(memory) + len(memory.older) <= 2 * (50 + 20)
