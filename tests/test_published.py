"""Reports refreshed by period equal full reports, and corrected or repriced facts equal their SQL."""

import pytest
from pyspark.sql import functions as F

from martflow.operators import corrections, load, prices, published
from martflow.session import run_dir
from martflow.sources.tables import read_facts, read_table
from oracle import assert_same_rows, normalized


def _inputs(spark, folder):
    return [read_table(spark, folder, t) for t in ("order_lines", "products_data", "customers_data")]


@pytest.fixture
def warehouse(spark, folder):
    """A copy of the stored facts and the reports published over it."""
    out = run_dir(spark, "t-published")
    load.write_facts(read_table(spark, folder, "warehouse_facts"), f"{out}/facts")
    published.publish_reports(read_facts(spark, f"{out}/facts"), f"{out}/reports")
    return f"{out}/facts", f"{out}/reports"


def _assert_reports_are_full(spark, facts, reports, quarters):
    full = read_facts(spark, facts).where(F.struct(F.year("order_date"), F.quarter("order_date")).isin(
        [F.struct(F.lit(y), F.lit(q)) for y, q in quarters]))
    for stored, fresh in ((published.published_months(spark, reports), published.monthly_revenue(full)),
                          (published.published_growth(spark, reports), published.with_growth(published.quarterly_revenue(full)))):
        assert normalized(stored.select(*fresh.columns).collect()) == normalized(fresh.collect())


def test_refresh_equals_full_reports_and_reruns_change_nothing(spark, folder, warehouse):
    facts, reports = warehouse
    quarters = [tuple(r) for r in published.published_growth(spark, reports).select("year", "quarter").distinct().collect()]
    files = lambda: {f for name in ("monthly", "growth") for f in spark.read.parquet(f"{reports}/{name}").inputFiles()}
    before = files()
    assert assert_same_rows(published.load_and_refresh(spark, *_inputs(spark, folder), facts, reports),
                            published.REFRESHED_GROWTH_SQL, folder) > 0
    _assert_reports_are_full(spark, facts, reports, quarters)
    after = files()
    assert before < after
    assert published.load_and_refresh(spark, *_inputs(spark, folder), facts, reports).collect() == []
    assert files() == after


def test_a_run_that_died_before_the_refresh_is_made_good(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    out = run_dir(spark, "t-died")
    facts, reports = f"{out}/facts", f"{out}/reports"
    load.write_facts(read_table(spark, folder, "warehouse_facts"), facts)
    published.publish_reports(read_facts(spark, facts), reports)
    with monkeypatch.context() as patch:
        patch.setattr(published, "refresh_reports", lambda *args: None)
        published.load_and_refresh(spark, *_inputs(spark, folder), facts, reports)
    assert_same_rows(published.load_and_refresh(spark, *_inputs(spark, folder), facts, reports),
                     published.REFRESHED_GROWTH_SQL, folder)


@pytest.mark.parametrize("broadcast_rows", [2_000_000, 1])
def test_sales_at_price_in_force(spark, folder, broadcast_rows):
    found = prices.sales_at_price_in_force(read_table(spark, folder, "warehouse_facts"), read_table(spark, folder, "products_data"), broadcast_rows)
    assert_same_rows(found, prices.SALES_AT_PRICE_IN_FORCE_SQL, folder)


def test_corrections_change_only_what_differs(spark, folder):
    out = run_dir(spark, "t-corrections")
    lines = _inputs(spark, folder)[0]
    load.write_facts(read_table(spark, folder, "warehouse_facts"), f"{out}/facts")
    loaded = load.load_facts(spark, *_inputs(spark, folder), f"{out}/facts")
    found = corrections.correct_quantities(spark, loaded, lines, f"{out}/corrected")
    assert assert_same_rows(found, corrections.CORRECTED_QUANTITIES_SQL, folder) > 0
    corrected = read_facts(spark, f"{out}/corrected")
    assert corrected.count() == loaded.count()
    assert corrected.exceptAll(loaded).count() == found.count()
    assert corrections.correct_quantities(spark, corrected, lines, f"{out}/again", broadcast_rows=1).count() == 0


def test_many_lines_leave_the_facts_in_place(spark, data_root):
    folder = f"{data_root}/sf0.001"
    facts, lines = (read_table(spark, folder, t) for t in ("warehouse_facts", "order_lines"))
    out = run_dir(spark, "t-corrections-large")
    want = corrections.correct_quantities(spark, facts, lines, f"{out}/small")
    few = max(want.count(), 1)
    assert few < lines.count()
    found = corrections.correct_quantities(spark, facts, lines, f"{out}/large", broadcast_rows=few)
    assert normalized(found.collect()) == normalized(want.collect())
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    large, small = (spark.read.parquet(f"{out}/{t}") for t in ("large", "small"))
    assert large.exceptAll(small).isEmpty() and large.count() == facts.count()
