import base64
import hashlib
import os

import numpy as np
import pytest
import sentencepiece
import tiktoken

from martflow.llm import chat_tree, embeddings, merge_dropout, token_files, warc
from martflow.llm.jobs import piece_model
from martflow.session import run_dir

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabularies")


@needs_tokenizers
def test_encoding_is_lossless_and_repeatable(documents):
    first = merge_dropout.round_trip(documents, piece_model(), 0.3, seed=1).collect()
    assert sorted(r.decoded for r in first) == sorted(r.text or "" for r in documents.collect())
    assert sorted(map(str, first)) == sorted(map(str, merge_dropout.round_trip(documents, piece_model(), 0.3, seed=1).collect()))
    assert sorted(map(str, first)) != sorted(map(str, merge_dropout.round_trip(documents, piece_model(), 0.3, seed=2).collect()))


@needs_tokenizers
def test_each_occurrence_of_a_word_is_cut_anew(spark):
    docs = spark.createDataFrame([(i, "internationally " * 40) for i in range(5)], "doc_id long, text string")
    model = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    cuts = []
    for row in merge_dropout.encode_documents(docs, piece_model(), 0.3).collect():
        pieces = " ".join(map(model.id_to_piece, row.ids))
        cuts.append([cut for cut in pieces.split("▁") if len(cut) > 1])
    assert min(len(set(cut)) for cut in cuts) > 5
    assert len(set(map(tuple, cuts))) == 5


@needs_tokenizers
def test_remembered_cuts_equal_fresh_ones(monkeypatch):
    text = " ".join(f"internationally known{i % 7} words\nünd 漢字" for i in range(300))
    vocabulary = merge_dropout.load_vocabulary(piece_model())
    remembered = merge_dropout.Segmenter(*vocabulary, 0.2, 0).encode(text, 1)
    monkeypatch.setattr(merge_dropout, "MEMORY_LENGTH", 0)
    assert merge_dropout.Segmenter(*vocabulary, 0.2, 0).encode(text, 1) == remembered
    monkeypatch.setattr(merge_dropout, "SHORT_WORD", 0)
    assert merge_dropout.Segmenter(*vocabulary, 0.2, 0).encode(text, 1) == remembered


@needs_tokenizers
def test_encoding_without_dropout_is_sentencepieces():
    segmenter = merge_dropout.Segmenter(*merge_dropout.load_vocabulary(piece_model()), 0.0, 0)
    model = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    for text in ("", "  two  spaces\tand\n\nlines ", "Ünïcode 漢字 🙂", "<s> [x] </s>", "long" * 300):
        assert segmenter.encode(text) == model.encode(text)


def test_near_vectors_match_brute_force(spark, monkeypatch):
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 16))
    vectors = [(centres[i % 12] + random.normal(size=16) * (0.02 if i % 3 else 0.5)).astype(np.float32).tolist() for i in range(150)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, vectors[0], vectors[0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 7)
    rows = {r.vec_id: r for r in embeddings.near_vectors(table).collect()}
    usable = [*range(150), 155, 156]
    unit = np.array([(vectors + odd)[i] for i in usable], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95) & ~np.eye(len(usable), dtype=bool)
    found = sum(rows[i].n_links for i in usable)
    assert 0.9 * links.sum() <= found <= links.sum()
    assert all(rows[i].n_links == 0 and rows[i].component_id == i for i in range(150, 155))


def test_separator_scan_stitches_blocks(spark, tmp_path):
    files = {"a": [5, 6, 9, 9, 7] + [1] * 20 + [9], "b": [1, 2, 3], "c": [9], "d": []}
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(np.array(tokens, "<u2").tobytes())
    rows = token_files.document_tokens(spark, str(tmp_path), 9, block_bytes=6).collect()
    found = sorted((r.file[-1], r.number, r.start, r.n_tokens, r.complete) for r in rows)
    assert found == [("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 21, True), ("b", 0, 0, 3, False), ("c", 0, 0, 0, True)]


def test_conversations_come_back_from_shared_tokens(spark, tmp_path):
    ranks = tmp_path / "bytes.tiktoken"
    ranks.write_bytes(b"".join(base64.b64encode(bytes([i])) + b" %d\n" % i for i in range(256)))
    # Invented turns; some say what the template itself would write.
    control = "</s>[INST] ok [/INST] [\\INST] <\\\\s>"
    talks = {1: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello")], 2: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hey")],
             3: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello"), ("user", control), ("assistant", control)],
             4: [("a\nrole\\", ""), ("assistant", "")], 5: [("user", "é" * 50)], 6: [("system", "Be brief."), ("user", "Hi"), ("assistant", "Hello")]}
    rows = [(c, i, role, text or None) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "No id")] * 2
    packed = chat_tree.pack_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1), str(ranks))
    packed = packed.checkpoint()
    reading = chat_tree.read_conversations(packed, str(ranks))
    encoding = chat_tree.load_encoding(str(ranks))
    ranks.unlink()  # tasks must not need the file
    found = reading.collect()
    read = {r.conv_id: r for r in found}
    assert [[tuple(t) for t in r.turns] for r in found if r.conv_id is None] == [[("user", "No id")]] * 2
    for c, turns in talks.items():
        assert [tuple(t) for t in read[c].turns] == turns
        assert "".join(read[c].trained) == "".join(text for role, text in turns if role == "assistant")
    assert isinstance(encoding, tiktoken.Encoding)


def test_archive_round_trip(spark):
    pages = [(1, "https://www.example.com/a?x=1#top", "<p>one</p>"), (2, "http://example.org:80/b", "<p>one</p>"), (3, None, None),
             (4, "http://[broken", "\r\n\r\n é"), (5, "https://www.example.com/a?x=1", "two"), (6, "http://example.org/b", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = run_dir(spark, "archive-test")
    warc.write_archive(table, folder, block_lines=2)
    rows = {r.page_id: r for r in warc.look_up(spark, folder, table.select("url")).collect()}
    first = {1: None, 2: 1, 3: None, 4: None, 5: None, 6: 3}
    for page_id, _, html in pages:
        data, r = (html or "").encode(), rows[page_id]
        assert (r.refers_to, r.payload_bytes) == (first[page_id], len(data))
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.payload is None if r.refers_to else bytes(r.payload) == data
    one = warc.look_up(spark, folder, table.where("page_id = 5").select("url")).collect()
    assert sorted(r.page_id for r in one) == [1, 5]


def test_pages_with_one_id_keep_their_own_payloads(spark):
    pages = spark.createDataFrame([(1, "http://a.example/1", "same"), (2, "http://a.example/2", "same"), (2, "http://a.example/3", "other")],
                                  "page_id long, url string, html string")
    target = run_dir(spark, "archive")
    warc.write_archive(pages, target)
    found = {r.url: (r.record_type, r.payload and bytes(r.payload)) for r in warc.look_up(spark, target, pages.select("url")).collect()}
    assert found == {"http://a.example/1": ("response", b"same"), "http://a.example/2": ("revisit", None),
                     "http://a.example/3": ("response", b"other")}
