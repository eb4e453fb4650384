"""Why a product is recommended: the parts that a reviewer's own reviews have in its score.

A reviewer's factor is a weighted sum over the products they reviewed, so a
score splits exactly into one part for each of them (Hu, Koren and Volinsky,
2008, section 5).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.columns import ALS_ALPHA, ALS_REG, ITEM, RATING, USER
from reviewlens.operators.fold_in import gram_matrix


def explain(
    recommendations: DataFrame, reviews: DataFrame, factors: DataFrame, reg: float = ALS_REG, alpha: float = ALS_ALPHA
) -> DataFrame:
    """Recommendations with the own product that adds most to the score, its part and the sum of all parts.

    ``factors`` holds ``product_id`` and ``features``. Own products are those
    rated above 0; ties go to the smaller id. Without any, the added columns
    are null. A reviewer has one review for each product, so what a task holds
    of one reviewer is bounded by the catalog.
    """
    shared = gram_matrix(factors)
    size = len(shared)

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [USER, "rank", "because_product_id", "part", "parts_sum"]
        for batch in batches:
            # One table for all reviewers of a batch: making one for each takes far longer than the sums.
            columns = [[] for _ in names]
            for user, ranks, wanted, own, ratings, vectors in batch.itertuples(index=False):
                best = part = total = [None] * len(ranks)
                if own is not None:
                    y = np.asarray(vectors, float).reshape(-1, size)
                    weight = alpha * np.asarray(ratings, float)[:, None]
                    matrix = shared + y.T @ (weight * y) + reg * len(y) * np.eye(size)
                    shares = (1 + weight) * (y @ np.linalg.solve(matrix, np.asarray(wanted, float).reshape(-1, size).T))
                    # Equal products may differ in the last digits of a sum.
                    first = np.argmax(np.round(shares, 12), axis=0)
                    best, part, total = own[first], shares[first, np.arange(len(ranks))], shares.sum(axis=0)
                for column, values in zip(columns, ([user] * len(ranks), ranks, best, part, total)):
                    column.extend(values)
            yield pd.DataFrame(dict(zip(names, columns))).astype({"part": float, "parts_sum": float})

    def gathered(rows: DataFrame, *columns: str) -> DataFrame:
        """One row for each reviewer with their rows' columns as arrays, in the order of the first."""
        packed = rows.groupBy(USER).agg(F.sort_array(F.collect_list(F.struct(*columns, "features"))).alias("rows"))
        return packed.select(USER, *[F.col(f"rows.{c}").alias(c) for c in columns], F.flatten("rows.features").alias("features"))

    wanted = gathered(recommendations.join(factors, ITEM), "rank").withColumnRenamed("features", "wanted")
    own = gathered(reviews.where(F.col(RATING) > 0).select(USER, ITEM, RATING).join(factors, ITEM), ITEM, RATING)
    found = wanted.join(own, USER, "left").select(USER, "rank", "wanted", ITEM, RATING, "features")
    schema = f"{USER} string, rank int, because_product_id string, part double, parts_sum double"
    return recommendations.join(found.mapInPandas(parts, schema), [USER, "rank"], "left")
