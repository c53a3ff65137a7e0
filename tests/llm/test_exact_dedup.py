import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martflow.llm import exact_dedup, jobs
from oracle import assert_same_rows

# Made-up texts: equal but for case, equal beginnings, non-ASCII capitals, white space that counts, null and empty.
TEXTS = ["Same text", "same TEXT", "same text ", "É", "é", None, "", "x" * 40 + "a", "X" * 40 + "A", "x" * 40 + "b", "long " * 50_000]


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.fixture(params=[exact_dedup.HOT_LEAST, 2], ids=["sorted", "hot"])
def table(request, spark, monkeypatch):
    """Rows with ids in no order; with a low limit most groups count as hot."""
    monkeypatch.setattr(exact_dedup, "HOT_LEAST", request.param)
    rows = [(i * 37 % 101, TEXTS[i * i % len(TEXTS)], i) for i in range(90)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, hash long").repartition(5)


@pytest.mark.parametrize("keep", ["first", "last"])
def test_copies_match_brute_force(table, keep):
    rows, docs = table
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[lower(text)].append(doc_id)
    best = {"first": min, "last": max}[keep]
    expected = {i: (text, best(ids), len(ids), i == best(ids)) for text, ids in groups.items() for i in ids}
    found = exact_dedup.find_copies(docs, keep).collect()
    assert {r.id: (r.content, r.keep_id, r.group_size, r.kept) for r in found} == expected
    assert len(found) == len(rows)
    kept = exact_dedup.drop_copies(docs, keep)
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {r for r in rows if expected[r[0]][3]}


def test_rows_without_id_and_repeated_rows(table, spark):
    docs = spark.createDataFrame([(None, "a"), (None, "A"), (None, "b"), (4, "B"), (4, "b"), (7, "b"), (None, None)], "doc_id long, text string")
    found = sorted((r.content, str(r.id), str(r.keep_id), r.group_size, r.kept) for r in exact_dedup.find_copies(docs).collect())
    assert found == [("", "None", "None", 1, True), ("a", "None", "None", 2, True), ("a", "None", "None", 2, True),
                     ("b", "4", "4", 4, True), ("b", "4", "4", 4, True), ("b", "7", "4", 4, False), ("b", "None", "4", 4, False)]
    left = exact_dedup.drop_copies(docs).collect()
    assert sorted((lower(r.text), str(r.doc_id)) for r in left) == [("", "None"), ("a", "None"), ("b", "4")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.find_copies(docs).collect() == [] and exact_dedup.drop_copies(docs).collect() == []


def test_job_matches_sql(spark, folder):
    assert_same_rows(jobs.exact_copies(spark, folder), exact_dedup.EXACT_COPIES_SQL, folder)


def test_digest_is_of_the_normalised_text(spark, data_root):
    folder = f"{data_root}/sf0.001"
    row = jobs.exact_copies(spark, folder).where("kept").orderBy("doc_id").first()
    text = jobs.corpus_table(spark, folder, "documents").where(F.col("doc_id") == row.doc_id).first().text
    assert row.text_sha256 == hashlib.sha256(lower(text).encode()).hexdigest()


def test_sorting_needs_no_python_and_one_text_shuffle(spark, data_root):
    found = exact_dedup.find_copies(jobs.corpus_table(spark, f"{data_root}/sf0.001", "documents"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(lead" in plan and plan.count("Exchange rangepartitioning") == 1
    assert "Python" not in plan and "Arrow" not in plan and "Exchange hashpartitioning(lead" not in plan
