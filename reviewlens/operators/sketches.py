"""Approximate answers in bounded memory: distinct counts, quantiles, heavy hitters.

Distinct counts use HyperLogLog++ and quantiles Greenwald-Khanna summaries,
both built into Spark and merged across partitions. Heavy hitters use the
Misra-Gries summary (mergeable, Agarwal et al. 2012): each partition keeps at
most ``k`` counters while streaming its Arrow batches, the summaries are
summed, and every count is an underestimate by at most ``N / (k + 1)``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.columns import DATE, ITEM, RATING, USER
from reviewlens.operators.reports import user_activity


def approx_distinct_reviewers_by_month(interactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reviewers per month (relative standard deviation ``rsd``)."""
    return interactions.groupBy(F.trunc(DATE, "month").alias("month")).agg(
        F.approx_count_distinct(USER, rsd).cast("double").alias("n_reviewers_est")
    )


def approx_median_rating(interactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per product: an approximate median rating (rank error 1/accuracy) and the exact count."""
    return interactions.groupBy(ITEM).agg(
        F.percentile_approx(RATING, 0.5, accuracy).cast("int").alias("median_rating"),
        F.count(F.lit(1)).alias("n_reviews"),
    )


def approx_activity_quantiles(
    interactions: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 100_000
) -> DataFrame:
    """Approximate quantiles of reviews per reviewer, with the exact maximum on every row."""
    users = user_activity(interactions)
    summary = users.agg(
        F.percentile_approx("user_review_count", list(quantiles), accuracy).alias("__values"),
        F.max("user_review_count").alias("max_value"),
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    zipped = summary.select(F.arrays_zip(qs.alias("q"), F.col("__values").alias("value")).alias("__z"), "max_value")
    rows = zipped.select(F.explode("__z").alias("__r"), "max_value")
    return rows.select(
        F.col("__r.q").alias("q"), F.col("__r.value").cast("long").alias("value"), F.col("max_value").cast("long")
    )


def _misra_gries(column: str, k: int):
    def summarize(batches):
        """Misra-Gries counters of one partition."""
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch[column].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({"key": counters.index.astype(str), "n": counters.values.astype("int64")})
        yield out

    return summarize


def heavy_hitters(df: DataFrame, column: str = ITEM, support: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Values holding at least ``support`` of all rows, with counts low by at most ``error`` of all rows.

    Values below ``support - error`` of the rows are never reported: a value
    is kept when its estimate reaches ``support - error``, and estimates never
    exceed true counts. One pass over ``df``; each task holds at most
    ``ceil(1 / error)`` counters plus one Arrow batch.
    """
    k = math.ceil(1 / error)
    summaries = df.select(F.col(column).cast("string").alias(column)).filter(F.col(column).isNotNull())
    partial = summaries.mapInPandas(_misra_gries(column, k), "key string, n long")
    merged = partial.groupBy("key").agg(F.sum("n").alias("n_est"))
    least = (support - error) * summaries.count()
    return merged.filter(F.col("n_est") >= F.lit(least)).select(F.col("key").alias(column), F.col("n_est").cast("long").alias("n_est"))
