"""Months in which a product's ratings lastingly rose or fell.

A product's reviews are divided by time into the periods whose means explain
the ratings best, with a price on each further period. Only monthly sums reach
the search, so its work depends on a product's months, not on its reviews.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.columns import DATE, ITEM, RATING
from reviewlens.functions.rounding import mean_half_up

_TIE = 1e-9


def cheapest_periods(count: list[int], total: list[int], squares: list[int], least: int, price: float) -> list[int]:
    """First month of each period of the cheapest division of the months.

    A division costs the squared distances from its periods' means, plus
    ``price * v * ln(n)`` for each period after the first, where ``v`` is the
    variance of all ``n`` ratings. Each of several periods has ``least``
    reviews. Of equally cheap divisions the one with fewer periods counts,
    then the one whose first differing period starts earlier.
    """
    # Sums of whole numbers of any size, so that equal costs come out equal.
    n, s, q = (np.array([0, *np.cumsum(np.array(x, object))], object) for x in (count, total, squares))
    months, all_ = len(count), n[-1]
    extra = price * ((all_ * q[-1] - s[-1] ** 2) / all_**2) * math.log(all_)
    cost, starts = np.full(months + 1, np.inf), [()] * (months + 1)
    for end in range(1, months + 1):
        size, own = n[end] - n[:end], s[end] - s[:end]
        apart = ((size * (q[end] - q[:end]) - own**2) / size).astype(float)
        before = np.append(0, cost[1:end] + extra)
        before[(size < least).astype(bool)] = np.inf
        if end == months:
            before[0] = 0  # a single period may be of any size
        found = before + apart
        cost[end] = found.min()
        if np.isfinite(cost[end]):
            alike = np.flatnonzero(found <= cost[end] * (1 + _TIE))
            starts[end] = min(((*starts[i], int(i)) for i in alike), key=lambda x: (len(x), x))
    return list(starts[-1])


def rating_periods(interactions: DataFrame, least: int = 20, price: float = 3.0) -> DataFrame:
    """Per product the periods between lasting changes, each with its months, reviews and mean rating."""
    months = (
        interactions.where(F.col(RATING).between(1, 5))
        .groupBy(ITEM, F.trunc(DATE, "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(RATING).alias("s"), F.sum(F.col(RATING) * F.col(RATING)).alias("q"))
    )
    products = months.groupBy(ITEM).agg(F.sort_array(F.collect_list(F.struct("month", "n", "s", "q"))).alias("months"))

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, *columns in zip(*(batch[c] for c in (ITEM, "month", "n", "s", "q"))):
                month, n, s, q = (list(c) for c in columns)
                first = cheapest_periods(n, s, q, least, price)
                for a, b in zip(first, [*first[1:], len(n)]):
                    rows.append((item, month[a], month[b - 1], sum(n[a:b]), sum(s[a:b])))
            yield pd.DataFrame(rows, columns=[ITEM, "from_month", "to_month", "n_reviews", "total"])

    columns = [F.col(f"months.{c}").alias(c) for c in ("month", "n", "s", "q")]
    schema = f"{ITEM} string, from_month date, to_month date, n_reviews long, total long"
    found = products.select(ITEM, *columns).mapInPandas(divide, schema)
    average = mean_half_up(F.col("total"), F.col("n_reviews"), 3).alias("avg_rating")
    return found.select(ITEM, "from_month", "to_month", "n_reviews", average)
