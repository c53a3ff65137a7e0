import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from martflow.llm import line_dedup, mixing, outliers, repeats, simhash
from martflow.llm.suffix_array import suffix_array

SPACES = " \t\n\x0b\x0c\r"


def texts(documents):
    return {r.doc_id: r.text or "" for r in documents.where("doc_id IS NOT NULL").collect()}


def test_line_dedup_keeps_each_line_in_its_first_document(documents):
    found = texts(documents)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(SPACES).translate(lower)
    holders = defaultdict(set)
    for doc, text in found.items():
        for line in text.split("\n"):
            holders[key(line)].add(doc)
    rows = line_dedup.dedup_lines(documents).collect()
    assert len(rows) == documents.count()
    for r in rows:
        if r.doc_id is not None:
            lines = found[r.doc_id].split("\n")
            kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == r.doc_id]
            assert (r.text or "", r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_hot_lines_are_found_without_a_window(documents, monkeypatch):
    expected = sorted(map(str, line_dedup.dedup_lines(documents).collect()))
    monkeypatch.setattr(line_dedup, "HOT_LEAST", 3)
    assert sorted(map(str, line_dedup.dedup_lines(documents).collect())) == expected


def test_repeated_passages_match_brute_force(documents):
    assert removed_as_by_brute_force(documents) > 1000


@pytest.mark.parametrize("length", [40, 70, 95, 99, 130])
def test_strings_in_many_surroundings_are_split(spark, monkeypatch, length):
    # Made-up texts: one string between others that come in few and in many forms.
    common = "".join(chr(97 + i * i % 23) for i in range(length))
    before = [f"{i % 7} was said before " * 3 for i in range(60)]
    after = [f" and {i % 5} thereafter" * 4 + str(i) for i in range(60)]
    rows = [(i, f"{i}{b}{common}{a}") for i, (b, a) in enumerate(zip(before, after))]
    docs = spark.createDataFrame(rows + [(99, (common + "!") * 9), (98, common + common)], "doc_id long, text string").coalesce(2)
    sizes, search = [], repeats.split_common_keys

    def split(*args):
        pieces, found = search(*args)
        assert found is not None
        sizes.extend(r["count"] for r in pieces.groupBy("key").count().collect())
        return pieces, found

    monkeypatch.setattr(repeats, "split_common_keys", split)
    monkeypatch.setattr(repeats, "KEY_ROWS", 4)
    assert removed_as_by_brute_force(docs) > 500
    assert max(sizes) <= 4


def test_long_texts_are_cut_in_pieces(documents, monkeypatch):
    texts = documents.where("doc_id < 40").selectExpr("doc_id AS doc", "0L AS version", "CAST(text AS binary) AS text")
    whole = repeats._segment_rows(texts).count()
    monkeypatch.setattr(repeats, "PIECE", 150)
    assert repeats._segment_rows(texts).count() > whole
    assert removed_as_by_brute_force(documents) > 1000


def removed_as_by_brute_force(documents):
    """Compares every row with a search for each window of its text; returns the number of bytes removed."""
    found = {doc: text.encode() for doc, text in texts(documents).items()}
    seen, expected = set(), {}
    for doc in sorted(found):
        data = found[doc]
        gone = set()
        for i in range(len(data) - repeats.LENGTH + 1):
            window = data[i:i + repeats.LENGTH]
            if window in seen:
                gone.update(range(i, i + repeats.LENGTH))
            seen.add(window)
        expected[doc] = (len(data), len(gone), sum(i - 1 not in gone for i in gone), bytes(c for i, c in enumerate(data) if i not in gone))
    rows = [r for r in repeats.remove_repeats(documents).collect() if r.doc_id is not None]
    for r in rows:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == expected[r.doc_id]
    return sum(r.n_removed for r in rows)


@pytest.mark.parametrize("text", [[], [1], [2, 1, 2, 1, 2], [0] * 9, [3, 1, 2, 3, 1, 2, 3, 1, 0, 3, 1, 2]])
def test_suffix_array_is_sorted(text):
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_fingerprint_groups_match_brute_force(documents):
    rows = simhash.near_duplicates(documents).where("doc_id IS NOT NULL").collect()
    group = {r.doc_id: r.doc_id for r in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if ((a.fingerprint ^ b.fingerprint) & (1 << 64) - 1).bit_count() <= 3:
                    group[a.doc_id] = min(group[a.doc_id], group[b.doc_id])
        if all(group[group[d]] == group[d] for d in group):
            break
    assert {r.doc_id: r.component_id for r in rows} == group
    assert group[41] == group[40] and group[43] == group[42]


def test_long_lists_give_the_same_groups(spark):
    marks = spark.createDataFrame([(sum(1 << 3 * j for j in range(i)),) for i in range(12)] + [(-1,), (-8,)], "mark long")
    whole = simhash.near_fingerprints(marks)
    split = simhash.near_fingerprints(marks, list_rows=1)
    parts = lambda pairs: sorted(map(tuple, simhash.connected_components(pairs.selectExpr("m1 AS a", "m2 AS b")).collect()))
    assert parts(whole) == parts(split)


def test_text_statistics_and_rules(documents):
    rows = [r for r in outliers.judge(documents).collect() if r.doc_id is not None]
    found = texts(documents)
    for r in rows:
        words = found[r.doc_id].translate(str.maketrans(SPACES, " " * 6)).split(" ")
        words = [w for w in words if w]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in found[r.doc_id].split("\n") if x.strip(SPACES)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert {r.doc_id for r in rows if r.kept} >= set(range(1, 40))


def test_small_sources_are_judged_by_their_own_documents(spark):
    # Made-up texts: prose without symbols, a source with about 8% symbols, and junk that is half symbols.
    text = lambda i, marks, mark="&": " ".join(f"w{i}x{j}" + mark * (j < marks) for j in range(60))
    rows = [(i, text(i, 0), "en", f"prose{i % 12}") for i in range(600)]
    rows += [(i, text(i, 40 + i % 5), "en", "code") for i in range(1000, 1030)]
    rows += [(2000, text(2000, 42), "en", "single"), (3000, text(3000, 60, "#$%&|<>*"), "en", "prose1")]
    judged = outliers.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").coalesce(2))
    assert [r.doc_id for r in judged.where("NOT kept").collect()] == [3000]


def test_mix_takes_each_sources_share(documents):
    sized = documents.withColumn("size", mixing.word_count(F.col("text")))
    curriculum = mixing.cyclic_curriculum(documents.select("source").distinct(), (3, 1, 2))
    rows = mixing.plan_mix(sized, curriculum).collect()
    assert len(rows) == documents.count()
    taken, largest, target = Counter(), Counter(), {}
    for r in rows:
        source = r.row.source
        taken[source] += r.tokens * len(r.moments)
        largest[source] = max(largest[source], r.tokens)
        target[source] = r.target
        assert len(r.moments) <= 2 and all(0 <= m <= 1 for m in r.moments) and r.target <= 2 * r.source_size + 1e-6
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.tokens for r in rows))
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    mixed = mixing.mix(sized, curriculum)
    assert mixed.columns == sized.columns and mixed.count() == sum(len(r.moments) for r in rows)


def test_rows_with_null_or_repeated_ids_are_judged_each(spark):
    # Made-up texts: distinct prose, and lines of symbols that the rules reject.
    prose = lambda i: " ".join(f"w{i}x{j * j % 89}" for j in range(80))
    junk = "# % <> ** && $$ || " * 60
    rows = [(i, prose(i), "en", "a", i) for i in range(20)] + [
        (None, prose(50), "en", "a", 0), (None, junk, "en", "a", 0), (3, junk, "en", "a", 0), (None, prose(51), None, "en", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _rejected long").coalesce(2)
    kept = outliers.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(r[1] for r in rows if r[1] != junk)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    # Made-up texts, some of them several times: with a null id, with the same id, and as whole rows.
    text = lambda i: " ".join(f"w{i}x{j * j % 89}" for j in range(80))
    rows = [(5, text(1), 1), (7, text(1), 0), (None, text(1), 0), (5, text(2), 0), (None, text(3), 2), (None, text(3), 1),
            (8, text(4), 3), (8, text(4), 3), (8, text(4), 4), (9, None, 0), (None, "", 0), (10, text(5), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row long").coalesce(2)
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    expected = [(5, text(1), 1), (5, text(2), 0), (None, text(3), 1), (8, text(4), 3), (9, None, 0), (10, text(5), None)]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, expected))
    assert simhash.keep_first(docs.limit(0)).count() == 0


@pytest.mark.parametrize("operator", [line_dedup.dedup_lines, simhash.near_duplicates, outliers.judge, repeats.remove_repeats])
def test_empty_tables_give_empty_results(documents, operator):
    assert operator(documents.limit(0)).count() == 0


def test_removed_text_is_hashed_as_it_is_kept(documents):
    row = repeats.remove_repeats(documents.where("doc_id = 45")).select(F.sha2("kept", 256)).first()
    assert row[0] != hashlib.sha256(b"").hexdigest()
