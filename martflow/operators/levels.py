"""Days on which a product's daily revenue moved to a lasting new level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGES = "product_id long, change_date date, mean_before double, mean_after double"
# Costs that differ by less than this share of the whole series' cost are equal.
TOLERANCE = 1e-12


def level_changes(series: np.ndarray, least: int) -> list[int]:
    """The positions at which the cheapest set of cuts divides ``series`` into sections of at least ``least`` values.

    A set costs the squared distances of all values from their section's mean, plus, for each
    cut, those of the uncut series divided by ``least``. Of equally cheap sets the one with the
    fewest cuts counts, then the one with the earliest. The search goes once through the series
    and keeps the cheapest division of each beginning.
    """
    n, values = len(series), series - series.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values ** 2))
    total = squares[-1]
    cheapest = np.full(n + 1, np.inf)  # no section ends before ``least``
    cheapest[0] = -total / least  # the first section needs no cut
    cuts: list[tuple[int, ...]] = [()] * (n + 1)
    lengths = np.arange(n, 0, -1.0)
    for end in range(least, n + 1):
        starts = slice(0, end - least + 1)
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / lengths[n - end:][starts]
        costs = cheapest[starts] + spread
        cheapest[end] = costs.min() + total / least
        equal = np.flatnonzero(costs <= costs.min() + TOLERANCE * total)
        cuts[end] = min(((*cuts[s], int(s)) if s else () for s in equal), key=lambda c: (len(c), c))
    return list(cuts[n])


def lasting_revenue_changes(facts: DataFrame, least_days: int = 90) -> DataFrame:
    """One row per lasting change of a product's daily revenue, with the mean of the level before and after it.

    Facts without a date are left out, and a day without sales counts as 0. A level lasts at
    least ``least_days``, so a single spike is never a change. Revenue is summed per day before
    the shuffle: a task holds one value per day of one product at a time.
    """
    daily = (facts.where("order_date IS NOT NULL").groupBy("product_id", "order_date")
             .agg(F.coalesce(F.sum("total_sale").cast("double"), F.lit(0.0)).alias("revenue")))
    first, last = facts.agg(F.min("order_date"), F.max("order_date")).first()
    days = (last - first).days + 1 if first else 0

    def changes(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(days)
        series[[(d - first).days for d in rows["order_date"]]] = rows["revenue"]
        cuts = level_changes(series, least_days) if days >= least_days else []
        means = [part.mean() for part in np.split(series, cuts)]
        return pd.DataFrame({"product_id": rows["product_id"].iloc[0], "change_date": pd.Series([first + dt.timedelta(c) for c in cuts], dtype="object"),
                             "mean_before": means[:-1], "mean_after": means[1:]})

    # The rows are few but the search is long, so the products are dealt to a fixed number of tasks.
    tasks = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return daily.repartition(tasks, "product_id").groupBy("product_id").applyInPandas(changes, CHANGES)
