"""Rating periods against all divisions of made-up months, and a planted change."""

from __future__ import annotations

import datetime
import math
from itertools import combinations

import numpy as np
import pytest

from reviewlens.operators.shifts import cheapest_periods, rating_periods
from reviewlens.plans.queries import build_interactions


def _best(months: list[list[int]], least: int, price: float) -> list[int]:
    """The cheapest of all divisions, with the same rules for ties."""
    everyone = np.concatenate(months)
    found = []
    for size in range(len(months)):
        for cuts in combinations(range(1, len(months)), size):
            edges = [0, *cuts, len(months)]
            periods = [np.concatenate(months[a:b]) for a, b in zip(edges, edges[1:])]
            if size and min(map(len, periods)) < least:
                continue
            cost = sum(((p - p.mean()) ** 2).sum() for p in periods) + size * price * everyone.var() * math.log(len(everyone))
            found.append((cost, size, edges[:-1]))
    least_cost = min(cost for cost, _, _ in found)
    return min((size, starts) for cost, size, starts in found if cost <= least_cost * (1 + 1e-9) + 1e-12)[1]


@pytest.mark.parametrize("seed", range(40))
def test_cheapest_of_all_divisions(seed):
    rng = np.random.default_rng(seed)
    means = np.repeat(rng.integers(1, 6, 4), 2)
    months = [np.clip(m + rng.integers(-1, 2, rng.integers(1, 9)), 1, 5).tolist() for m in means]
    if seed % 4 == 0:  # months that are all alike tie in many ways
        months = [[3, 4]] * 4 + [[1, 2]] * 4
    sums = ([len(m) for m in months], [sum(m) for m in months], [sum(x * x for x in m) for m in months])
    for price in (0.1, 1.0, 3.0):
        assert cheapest_periods(*sums, 4, price) == _best(months, 4, price)


def test_a_planted_change_is_found_and_reviews_add_up(spark, data_root):
    day = lambda m, i: datetime.date(2020 + m // 12, m % 12 + 1, 1 + i)
    rows = [("a", day(m, i), 5 if m < 14 else 2 + i % 2) for m in range(24) for i in range(6)]
    rows += [("b", day(0, 0), 4), ("b", day(9, 0), 4), ("c", day(1, 1), 9)]
    made = spark.createDataFrame(rows, "product_id string, review_date date, rating int")
    got = sorted(tuple(r) for r in rating_periods(made).collect())
    assert got == [
        ("a", day(0, 0), day(13, 0), 84, 5.0),
        ("a", day(14, 0), day(23, 0), 60, 2.5),
        ("b", day(0, 0), day(9, 0), 2, 4.0),
    ]
    interactions = build_interactions(spark, f"{data_root}/odd")
    total = rating_periods(interactions).selectExpr("sum(n_reviews)").first()[0]
    assert total == interactions.where("rating BETWEEN 1 AND 5").count()
