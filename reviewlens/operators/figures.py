"""The counts and means that the reports publish, and which of them changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.columns import DATE, ITEM, RATING, USER, USER_COUNT, USER_SEGMENT
from reviewlens.functions.buckets import activity_bucket
from reviewlens.functions.rounding import mean_half_up

KEY = ["output", "skin_type", "item"]


def published_figures(interactions: DataFrame) -> DataFrame:
    """``output``, ``skin_type``, ``item``, ``n``, ``total``: every published count with its sum of ratings.

    Figures without a mean have no ``total``. Each task adds up its rows first.
    """

    def figure(output: str, item, segment=F.lit(None).cast("string"), total=F.col(RATING)):
        return F.struct(
            F.lit(output).alias("output"), segment.alias("skin_type"), item.cast("string").alias("item"), total.alias("total")
        )

    no_mean = F.lit(None).cast("int")
    figures = [
        figure("reviews_by_month", F.trunc(DATE, "month")),
        figure("rating_distribution", F.col(RATING), total=no_mean),
        figure("product_summary", F.col(ITEM)),
        figure("product_skin_stats", F.col(ITEM), F.col(USER_SEGMENT)),
    ]
    rows = interactions.select(F.inline(F.array(*figures))).where("output != 'product_skin_stats' OR skin_type IS NOT NULL")
    reviewers = interactions.groupBy(USER).agg(F.max(USER_COUNT).alias("n"))
    activity = figure("customer_activity", activity_bucket("n"), total=no_mean)
    rows = rows.unionByName(reviewers.select(F.inline(F.array(activity))))
    return rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("total"))


def changed_figures(before: DataFrame, replaced: DataFrame, renewed: DataFrame) -> DataFrame:
    """Figures whose count or rounded mean changes when some reviewers' rows are renewed.

    ``before`` holds all earlier interactions, ``replaced`` those of them that
    make way for ``renewed``. Both must hold every row of their reviewers.
    """
    earlier = published_figures(before).select(*KEY, "n", "total", F.lit(0).alias("dn"), F.lit(0).alias("dtotal"))
    parts = [
        published_figures(rows).select(
            *KEY, F.lit(0).alias("n"), F.lit(0).alias("total"), (sign * F.col("n")).alias("dn"), (sign * F.col("total")).alias("dtotal")
        )
        for rows, sign in ((replaced, -1), (renewed, 1))
    ]
    sums = earlier.unionByName(parts[0]).unionByName(parts[1]).groupBy(*KEY)
    sums = sums.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n", "total", "dn", "dtotal")])
    has_mean = ~F.col("output").isin("rating_distribution", "customer_activity")
    n_after, total_after = F.col("n") + F.col("dn"), F.col("total") + F.col("dtotal")
    return sums.select(
        *KEY,
        F.col("n").alias("n_before"),
        n_after.alias("n_after"),
        F.when(has_mean, mean_half_up(F.col("total"), F.col("n"), 3)).alias("avg_before"),
        F.when(has_mean, mean_half_up(total_after, n_after, 3)).alias("avg_after"),
    ).where("n_before != n_after OR NOT avg_before <=> avg_after")
