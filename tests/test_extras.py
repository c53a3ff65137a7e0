"""Approximate and mining queries against brute-force answers computed in plain Python."""

import collections
import itertools
import math

import duckdb
import pytest

from martflow.operators import baskets, sketches
from martflow.sources.tables import read_table


def _facts_rows(folder, sql):
    return duckdb.sql(sql.replace("FACTS", f"read_parquet('{folder}/warehouse_facts.parquet')")).fetchall()


def test_distinct_customer_estimates(spark, folder):
    exact = {(s, y): n for s, y, n in _facts_rows(folder, """
        SELECT store_id, year(order_date), count(DISTINCT CASE WHEN customer_id <> 0 THEN customer_id END)
        FROM FACTS WHERE order_date IS NOT NULL GROUP BY ALL""")}
    got = {(r.store_id, r.year): r.customers_estimate
           for r in sketches.approx_distinct_customers_by_store(read_table(spark, folder, "warehouse_facts")).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        if n <= 100:
            assert abs(got[key] - n) <= 1, (key, got[key], n)
        else:
            assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_sale_quantiles_are_within_rank_error(spark, folder):
    values = collections.defaultdict(list)
    for s, v in _facts_rows(folder, "SELECT store_id, total_sale FROM FACTS WHERE total_sale IS NOT NULL"):
        values[s].append(v)
    rows = sketches.approx_sale_quantiles_by_store(read_table(spark, folder, "warehouse_facts")).collect()
    assert {r.store_id for r in rows} == set(values)
    for r in rows:
        xs = sorted(values[r.store_id])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(i / n - q) for i in positions) <= 0.01, (r.store_id, q)


def test_heavy_hitters(spark, folder):
    counts = dict(_facts_rows(folder, "SELECT product_id, count(*) FROM FACTS GROUP BY ALL"))
    n = sum(counts.values())
    got = {r.product_id: r.lines_estimate
           for r in sketches.approx_top_products(read_table(spark, folder, "warehouse_facts")).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got and abs(got[p] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert p not in got


def _baskets(folder):
    out = collections.defaultdict(set)
    for o, p in _facts_rows(folder, "SELECT order_id, product_id FROM FACTS WHERE product_id IS NOT NULL"):
        out[o].add(p)
    return list(out.values())


def _apriori(bs, min_count):
    frequent = {}
    level = {frozenset([p]) for b in bs for p in b}
    while level:
        counts = {s: sum(1 for b in bs if s <= b) for s in level}
        kept = {s: c for s, c in counts.items() if c >= min_count}
        frequent.update(kept)
        keys = list(kept)
        level = {a | b for a, b in itertools.combinations(keys, 2) if len(a | b) == len(a) + 1}
        level = {s for s in level if all(s - {x} in kept for x in s)}
    return frequent


@pytest.mark.parametrize("min_support", [0.01, 0.003])
def test_frequent_itemsets_and_rules(spark, folder, min_support):
    bs = _baskets(folder)
    want = _apriori(bs, math.ceil(min_support * len(bs)))
    facts = read_table(spark, folder, "warehouse_facts")
    got = {frozenset(r["items"]): r["orders"] for r in baskets.frequent_itemsets(facts, min_support).collect()}
    assert got == want
    n = len(bs)
    rules = baskets.association_rules(facts, min_support, 0.3).collect()
    expected = set()
    for s, c in want.items():
        if len(s) >= 2:
            for y in s:
                conf = c / want[s - {y}]
                if conf >= 0.3:
                    expected.add((tuple(sorted(s - {y})), y))
    assert {(tuple(r.antecedent), r.consequent) for r in rules} == expected
    for r in rules:
        s = frozenset(r.antecedent) | {r.consequent}
        assert math.isclose(r.support, want[s] / n)
        assert math.isclose(r.lift, r.confidence / (want[frozenset([r.consequent])] / n))


def test_components_match_union_find(spark, folder):
    pairs = _facts_rows(folder, """SELECT a.product_id, b.product_id, count(*) FROM FACTS a JOIN FACTS b
        ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL HAVING count(*) >= 3""")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b, _ in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.product_id: (r.component_id, r.component_size)
           for r in baskets.co_purchase_components(read_table(spark, folder, "warehouse_facts"), 3).collect()}
    assert got == want and got
