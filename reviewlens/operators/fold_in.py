"""Factors for reviewers that a fitted model does not know, without fitting it again.

Item factors stay as they are. A new reviewer's factor then solves a small
least-squares problem of its own: the items' shared Gram matrix plus a term for
each product they reviewed (Hu, Koren and Volinsky, 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.columns import ALS_ALPHA, ALS_REG, ITEM_IDX, RATING, USER_IDX

_ROWS = 2048  # reviews whose outer products are held at a time


@dataclass(frozen=True)
class Factors:
    """User and item factors with the columns ``id`` and ``features``, usable wherever a fitted model's are."""

    userFactors: DataFrame
    itemFactors: DataFrame

    @property
    def rank(self) -> int:
        """How many numbers a factor has."""
        return len(self.itemFactors.first().features)


def gram_matrix(factors: DataFrame) -> np.ndarray:
    """Sum of each factor's outer product with itself, added up inside the tasks first."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0)
        for batch in batches:
            if len(batch):
                y = np.stack(batch["features"].to_numpy()).astype(float)
                total = y.T @ y + (total if total.size else 0)
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    sums = factors.select("features").mapInPandas(add, "place int, value double").groupBy("place").agg(F.sum("value"))
    values = [value for _, value in sorted(sums.collect())]  # rank x rank numbers
    size = int(len(values) ** 0.5)
    return np.array(values).reshape(size, size)


def fold_in(items: DataFrame, reviews: DataFrame, reg: float = ALS_REG, alpha: float = ALS_ALPHA) -> DataFrame:
    """``id`` and ``features``: the factor of each ``user_idx`` with at least one reviewed item that has a factor.

    A reviewed item counts as liked with weight ``1 + alpha * rating``, any
    other as not liked with weight 1; ``reg`` times the number of reviewed
    items keeps the factor small. A reviewer's rows are read one after
    another into one small matrix, so their number is no matter.
    """
    shared = gram_matrix(items)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(shared)
        user, left, right, count = None, np.zeros((1, size, size)), np.zeros((1, size)), np.zeros(1)

        def solved(users, left, right, count) -> pd.DataFrame:
            found = np.linalg.solve(left + shared + reg * count[:, None, None] * np.eye(size), right[:, :, None])[:, :, 0]
            return pd.DataFrame({"id": np.asarray(users, np.int32), "features": list(found.astype(np.float32))})

        for batch in batches:
            for part in (batch.iloc[at : at + _ROWS] for at in range(0, len(batch), _ROWS)):
                y = np.stack(part["features"].to_numpy()).astype(float)
                weight = alpha * part[RATING].to_numpy(float)
                users = part[USER_IDX].to_numpy()
                first = np.flatnonzero(np.append(True, users[1:] != users[:-1]))
                lefts = np.add.reduceat(weight[:, None, None] * y[:, :, None] * y[:, None, :], first)
                rights = np.add.reduceat((1 + weight)[:, None] * y, first)
                counts = np.diff(np.append(first, len(users))).astype(float)
                if users[0] == user:
                    lefts[0] += left[0]
                    rights[0] += right[0]
                    counts[0] += count[0]
                elif user is not None:
                    yield solved([user], left, right, count)
                # The last reviewer may go on in the next rows.
                if len(first) > 1:
                    yield solved(users[first[:-1]], lefts[:-1], rights[:-1], counts[:-1])
                user, left, right, count = users[-1], lefts[-1:], rights[-1:], counts[-1:]
        if user is not None:
            yield solved([user], left, right, count)

    rows = reviews.join(items.withColumnRenamed("id", ITEM_IDX), ITEM_IDX).select(USER_IDX, RATING, "features")
    return rows.repartition(USER_IDX).sortWithinPartitions(USER_IDX).mapInPandas(solve, "id int, features array<float>")
