"""What was known before the day of each review.

Features for training must not look ahead. Reviews are first added up by day,
so the running totals of a product or reviewer go over their days, however many
reviews a day has, and are then looked up by each review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.columns import DATE, ITEM, RATING, SEGMENT, USER


def _totals_before(reviews: DataFrame, key: str, name: str) -> DataFrame:
    """Per key and day: number and mean rating of the reviews of earlier days."""
    days = reviews.groupBy(key, DATE).agg(F.count(F.lit(1)).alias("n"), F.sum(RATING).alias("total"))
    earlier = Window.partitionBy(key).orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    n, total = F.sum("n").over(earlier), F.sum("total").over(earlier)
    return days.select(key, DATE, F.coalesce(n, F.lit(0)).alias(f"{name}_n_before"), (total / n).alias(f"{name}_avg_before"))


def _segment_before(reviews: DataFrame) -> DataFrame:
    """Per reviewer and day: the skin type given most often on earlier days, ties to the smallest."""
    answers = reviews.where(F.col(SEGMENT).isNotNull()).groupBy(USER, SEGMENT, DATE).agg(F.count(F.lit(1)).alias("n"))
    # Every answer of a reviewer on each of their days, given that day or not.
    days = reviews.select(USER, DATE).distinct().join(answers.select(USER, SEGMENT).distinct(), USER)
    earlier = Window.partitionBy(USER, SEGMENT).orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    counted = days.join(answers, [USER, SEGMENT, DATE], "left").withColumn("n", F.sum("n").over(earlier))
    most = F.min(F.when(F.col("n") > 0, F.struct((-F.col("n")).alias("n"), SEGMENT)))
    return counted.groupBy(USER, DATE).agg(most[SEGMENT].alias("skin_type_before"))


def point_in_time_features(reviews: DataFrame) -> DataFrame:
    """Each review with what earlier days tell of its product and its reviewer.

    Takes one row for each reviewer, product and day. Reviews of the same day
    count for nothing. Means and skin type are null where nothing earlier
    gives a value.
    """
    return (
        reviews.select(USER, ITEM, DATE, RATING)
        .join(_totals_before(reviews, ITEM, "product"), [ITEM, DATE])
        .join(_totals_before(reviews, USER, "author"), [USER, DATE])
        .join(_segment_before(reviews), [USER, DATE], "left")
        .select(
            *(USER, ITEM, DATE, RATING),
            *("product_n_before", "product_avg_before", "author_n_before", "author_avg_before", "skin_type_before"),
        )
    )
