"""Level changes and purchase sequences against brute force."""

import datetime as dt
from itertools import combinations, product

import numpy as np
import pytest

from martflow.operators.levels import lasting_revenue_changes, level_changes
from martflow.operators.sequences import purchase_sequences
from martflow.sources.tables import read_table

DAY = dt.date(2023, 1, 1)


def cheapest_cuts(series, least):
    """Tries every set of cuts."""
    spread = lambda part: ((part - part.mean()) ** 2).sum()
    total = spread(series)
    found = []
    for number in range(len(series) // least):
        for cuts in combinations(range(least, len(series)), number):
            parts = np.split(series, cuts)
            if min(map(len, parts)) >= least:
                found.append((round(sum(map(spread, parts)) + number * total / least, 6), number, cuts))
    return list(min(found)[2])


@pytest.mark.parametrize("seed", range(12))
def test_cuts_are_the_cheapest(seed):
    chance = np.random.default_rng(seed)
    series = np.repeat(chance.integers(0, 4, 4) * 10.0, [5, 3, 6, 4]) + chance.integers(0, 5, 18)
    assert level_changes(series, 3) == cheapest_cuts(series, 3)


def test_level_series_and_spikes_have_no_change():
    assert level_changes(np.zeros(50), 5) == []
    spike = np.full(400, 20.0)
    spike[200] = 1e6
    assert level_changes(spike, 90) == []


def test_planted_shift_is_found_on_its_day(spark):
    # Made-up sales: product 1 doubles on day 200, product 2 has one great day, product 3 stops selling on day 150.
    rows = [(p, DAY + dt.timedelta(d), v) for d in range(400)
            for p, v in ((1, 10 if d < 200 else 20), (2, 900 if d == 77 else 5), (3, 8 if d < 150 else None)) if v]
    facts = spark.createDataFrame(rows + [(1, None, 1_000)], "product_id long, order_date date, total_sale int")
    found = sorted(tuple(r) for r in lasting_revenue_changes(facts.repartition(3)).collect())
    assert found == [(1, DAY + dt.timedelta(200), 10.0, 20.0), (3, DAY + dt.timedelta(150), 8.0, 0.0)]
    assert lasting_revenue_changes(facts.limit(0)).collect() == []


def followers(histories, sequence):
    """Customers who buy the products of ``sequence`` on ever later days."""
    def follows(days):
        at = iter(sorted(days))
        return all(any(p in days[day] for day in at) for p in sequence)
    return sum(follows(days) for days in histories.values())


def test_sequences_match_brute_force(spark):
    chance = np.random.default_rng(3)
    rows = [(int(c), DAY + dt.timedelta(int(d)), int(p)) for c, d, p in
            zip(chance.integers(0, 21, 260), chance.integers(0, 8, 260), 1 + chance.zipf(1.6, 260) % 5)]
    facts = spark.createDataFrame(rows + [(1, None, 1), (30, DAY, 1)], "customer_id long, order_date date, product_id long")
    histories = {}
    for c, day, p in rows + [(30, DAY, 1)]:
        if c:
            histories.setdefault(c, {}).setdefault(day, set()).add(p)
    least, expected = 0.3 * len(histories), {}
    for size in range(2, 6):
        for sequence in product(range(1, 6), repeat=size):
            n = followers(histories, sequence)
            if n >= least - 1e-9:
                expected[sequence] = (n, n / followers(histories, sequence[:-1]))
    found = {tuple(r.products): (r.customers, r.confidence) for r in purchase_sequences(facts, 0.3).collect()}
    assert {s: v for s, v in found.items() if len(s) < 6} == expected and expected


def test_sequences_of_stored_facts(spark, folder):
    found = purchase_sequences(read_table(spark, folder, "warehouse_facts")).collect()
    assert all(0 < r.confidence <= 1 and len(r.products) > 1 for r in found)
