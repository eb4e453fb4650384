"""Interactions: one row per (reviewer, product), the newest review kept.

Deduplication and the per-reviewer features are aggregations, not windows:
each map task pre-aggregates its rows before the shuffle, so a pair repeated
millions of times, or one reviewer with a large share of all rows, never
lands whole in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.columns import DATE, FLAG, ITEM, RATING, SEGMENT, TONE, USER, USER_COUNT, USER_SEGMENT


def _newest_first_key() -> list:
    """Sort key whose minimum is the review to keep for a pair.

    Latest date, then higher rating, then higher flag, then smaller skin
    type, then smaller skin tone; NULLs last at every step.
    """
    return [
        F.col(DATE).isNull().alias("k0"),
        (-F.unix_date(F.col(DATE))).alias("k1"),
        F.col(RATING).isNull().alias("k2"),
        (-F.col(RATING).cast("long")).alias("k3"),
        F.col(FLAG).isNull().alias("k4"),
        (-F.col(FLAG)).alias("k5"),
        F.col(SEGMENT).isNull().alias("k6"),
        F.col(SEGMENT).alias("k7"),
        F.col(TONE).isNull().alias("k8"),
        F.col(TONE).alias("k9"),
    ]


def _values_of_key(reviews: DataFrame) -> list:
    """The kept review's values, worked out from its sort key so that each is shuffled once."""
    values = {
        RATING: -F.col("best.k3"),
        FLAG: -F.col("best.k5"),
        DATE: F.date_from_unix_date(-F.col("best.k1")),
        SEGMENT: F.col("best.k7"),
        TONE: F.col("best.k9"),
    }
    return [value.cast(reviews.schema[name].dataType).alias(name) for name, value in values.items()]


def keep_latest(reviews: DataFrame, by_day: bool = False) -> DataFrame:
    """The newest review of each (reviewer, product); fully equal rows are interchangeable.

    ``by_day`` keeps one review for each day instead, by the same rules.
    """
    best = F.min(F.struct(*_newest_first_key())).alias("best")
    day = [F.col(DATE).alias("day")] if by_day else []
    return reviews.groupBy(USER, ITEM, *day).agg(best).select(USER, ITEM, *_values_of_key(reviews))


def user_features(interactions: DataFrame) -> DataFrame:
    """Per reviewer: number of interactions and most frequent non-NULL skin type.

    Ties in the mode go to the smallest value; a reviewer who never answered
    has NULL. The mode's buffer holds one counter per distinct skin type.
    """
    return interactions.groupBy(USER).agg(
        F.count(F.lit(1)).alias(USER_COUNT),
        F.mode(SEGMENT, deterministic=True).alias(USER_SEGMENT),
    )


def with_user_features(interactions: DataFrame, features: DataFrame) -> DataFrame:
    """Deduplicated interactions with the reviewer's activity and segment on every row.

    Pass stored tables: adaptive execution splits the rows of a very active
    reviewer only where no aggregate stands between shuffle and join.
    """
    joined = interactions.join(features, USER)
    return joined.select(USER, ITEM, RATING, FLAG, DATE, SEGMENT, TONE, USER_COUNT, USER_SEGMENT)


def build_interactions(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews and add the reviewer's features, in one plan."""
    kept = keep_latest(reviews)
    return with_user_features(kept, user_features(kept))


def repeated_reviews(reviews: DataFrame) -> DataFrame:
    """Each later day on which a reviewer reviewed a product again, with the change since the day before it.

    All reviews of a pair on one day count as one, with their highest rating.
    A pair's days are few, so the window over them is small.
    """
    days = reviews.groupBy(USER, ITEM, DATE).agg(F.max(RATING).alias(RATING))
    earlier = Window.partitionBy(USER, ITEM).orderBy(DATE)
    compared = days.select(
        "*",
        F.lag(DATE).over(earlier).alias("previous_review_date"),
        F.lag(RATING).over(earlier).alias("previous_rating"),
    )
    change = (F.col(RATING) - F.col("previous_rating")).cast("long").alias("rating_change")
    columns = [USER, ITEM, DATE, RATING, "previous_review_date", "previous_rating", change]
    return compared.where("previous_review_date IS NOT NULL").select(*columns)
