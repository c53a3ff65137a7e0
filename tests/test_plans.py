"""Physical plans: built-in expressions only, no cartesian products, filters and projections reach Parquet."""

import pytest

from martflow.operators import enrich, load, master, reports
from martflow.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
CARTESIAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("broadcast_rows", [2_000_000, 1])
def test_large_stored_tables_get_the_order_id_ranges(spark, data_root, monkeypatch, broadcast_rows):
    from martflow.operators import keys
    monkeypatch.setattr(keys, "RANGE_PRUNING_BYTES", 0)
    folder = f"{data_root}/sf0.001"
    lines = read_table(spark, folder, "order_lines")
    df = load.new_facts(lines, read_table(spark, folder, "products_data"), read_table(spark, folder, "customers_data"),
                        read_table(spark, folder, "warehouse_facts"), broadcast_rows=broadcast_rows)
    scan = [line for line in _plan(df).split("\n") if "FileScan parquet" in line and "warehouse_facts" in line]
    assert scan and all("GreaterThanOrEqual(order_id," in s and "LessThanOrEqual(order_id," in s for s in scan)


def test_year_reports_open_only_their_year(spark, folder):
    from martflow.operators import reports
    from martflow.session import run_dir
    from martflow.sources.tables import read_facts
    path = f"{run_dir(spark, 't-year')}/facts"
    load.write_facts(read_table(spark, folder, "warehouse_facts"), path, mode="errorifexists")
    report = reports.store_quarterly_growth(read_facts(spark, path, 2020), 2020)
    assert "(order_year" in _plan(report).split("PartitionFilters: [")[1].split("]")[0]
    assert sorted(report.collect(), key=str) == sorted(reports.store_quarterly_growth(read_facts(spark, path), 2020).collect(), key=str)
