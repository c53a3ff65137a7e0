"""A fact table in buckets takes loads without moving its stored rows."""

import re

import pytest

from martflow.operators import bucketed, load
from martflow.session import run_dir
from martflow.sources.tables import read_table
from oracle import assert_same_rows


def _inputs(spark, folder):
    return [read_table(spark, folder, t) for t in ("order_lines", "products_data", "customers_data")]


def _table(spark, folder, keys=("order_id", "product_id"), buckets=6):
    out = run_dir(spark, "t-buckets")
    name = f"t_facts_{out[-12:]}"
    bucketed.create_table(read_table(spark, folder, "warehouse_facts"), name, buckets, keys, f"{out}/facts")
    return name


@pytest.mark.parametrize("broadcast_rows", [2_000_000, 1])
@pytest.mark.parametrize("keys, sql", [(["order_id", "product_id"], load.LOAD_FACTS_SQL), (["order_id"], load.LOAD_FACTS_ORDER_KEY_SQL)])
def test_load_equals_sql_and_a_rerun_adds_nothing(spark, folder, broadcast_rows, keys, sql):
    table = _table(spark, folder, keys)
    loaded = bucketed.load_table(spark, *_inputs(spark, folder), table, broadcast_rows)
    n = assert_same_rows(loaded, sql, folder)
    assert bucketed.load_table(spark, *_inputs(spark, folder), table, broadcast_rows).count() == n


def _exchanges_above_scan(plan, table_folder):
    """The exchange operators on the way from the plan's root to the scan of a table."""
    path = []
    for line in plan.split("\n"):
        depth = len(re.match(r"[\s:+\-|]*", line).group())
        path = [(d, text) for d, text in path if d < depth] + [(depth, line)]
        if "FileScan" in line and table_folder in line:
            # Exchanges above the join with the new lines move only what is left of those.
            joins = [i for i, (_, text) in enumerate(path) if "Join" in text]
            return [text for _, text in path[joins[-1]:] if "Exchange" in text]
    raise AssertionError("the plan does not read the table")


@pytest.mark.parametrize("buckets", [6, 8, 20])
def test_large_loads_leave_stored_rows_in_their_buckets(spark, data_root, buckets):
    folder = f"{data_root}/sf0.001"
    table = _table(spark, folder, buckets=buckets)
    added = bucketed.facts_to_add(spark, *_inputs(spark, folder), table, broadcast_rows=1)
    assert _exchanges_above_scan(added._jdf.queryExecution().executedPlan().toString(), table) == []
    # The same load into the same rows without buckets shuffles them.
    plain = load.new_facts(*_inputs(spark, folder), read_table(spark, folder, "warehouse_facts"), broadcast_rows=1)
    assert _exchanges_above_scan(plain._jdf.queryExecution().executedPlan().toString(), "warehouse_facts") != []


def test_tables_without_buckets_are_refused(spark):
    name = f"t_plain_{run_dir(spark, 't-plain')[-12:]}"
    spark.range(3).createOrReplaceTempView(name)
    with pytest.raises(ValueError, match="not stored in buckets"):
        bucketed.bucketing(spark, name)
