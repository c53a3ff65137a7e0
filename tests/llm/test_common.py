"""Joining rows to what is known about their group, with and without groups that hold a large share of the rows."""

import pytest
from pyspark.sql import functions as F

from martflow.llm import common, simhash


@pytest.mark.parametrize("least", [common.HOT_LEAST, 1])
def test_rows_meet_their_groups(spark, monkeypatch, least):
    monkeypatch.setattr(common, "HOT_LEAST", least)
    rows = spark.range(300).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"))
    groups = rows.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    found = common.join_groups(rows, groups, ["key"], "n")
    assert sorted((r.id, r.first) for r in found.collect()) == [(i, i if i % 3 else 0) for i in range(300)]
    assert found.columns == ["key", "id", "first"]


@pytest.mark.parametrize("least", [common.HOT_LEAST, 1])
def test_near_duplicates_with_many_copies_and_missing_ids(spark, monkeypatch, least):
    monkeypatch.setattr(common, "HOT_LEAST", least)
    text = lambda n: " ".join(f"w{n}x{i}" for i in range(30))
    rows = [(i, text(0)) for i in range(5, 15)] + [(20, text(1)), (None, text(0)), (None, text(2)), (21, None), (22, ""),
                                                   (30, text(3)), (30, text(4)), (31, text(4))]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    firsts = {**{i: 5 for i in range(5, 15)}, 20: 20, None: None, 21: 21, 22: 21, 30: 30, 31: 30}
    assert all(r.component_id == firsts[r.doc_id] for r in found)
