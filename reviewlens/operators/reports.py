"""Summary tables over the interactions and product statistics.

Each report is an aggregate followed by a sort; the sort is part of the
report, applied when it is written. Aggregates are sums and counts, so
reports over months, ratings or buckets pre-aggregate on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.columns import DATE, ITEM, RATING, USER, USER_COUNT, USER_SEGMENT
from reviewlens.functions.buckets import activity_bucket
from reviewlens.functions.rounding import mean_half_up


def top_items_by_segment(segment_stats: DataFrame, item_features: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most reviewed products of each segment with catalog details and the segment's figures."""
    top = segment_stats.filter(F.col("popularity_rank") <= n)
    names = item_features.select(ITEM, "brand_name", "product_name", "secondary_category", "price_usd")
    return top.join(names, ITEM).select(
        F.col(USER_SEGMENT).alias("skin_type"),
        "popularity_rank",
        "brand_name",
        "product_name",
        "secondary_category",
        "price_usd",
        "n_reviews",
        "avg_rating",
    )


TOP_ITEMS_ORDER = ["skin_type", "popularity_rank", "brand_name", "product_name", "price_usd"]


def monthly_trend(interactions: DataFrame) -> DataFrame:
    """Interactions and mean rating per calendar month (first day); empty months are absent."""
    sums = interactions.groupBy(F.trunc(DATE, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum(RATING).alias("__sum")
    )
    return sums.select("month", "n_reviews", mean_half_up(F.col("__sum"), F.col("n_reviews"), 3).alias("avg_rating"))


def monthly_trend_by_segment(interactions: DataFrame) -> DataFrame:
    """Interactions and mean rating per month and reviewer segment, NULL its own group."""
    sums = interactions.groupBy(F.trunc(DATE, "month").alias("month"), USER_SEGMENT).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum(RATING).alias("__sum")
    )
    return sums.select(
        "month", USER_SEGMENT, "n_reviews", mean_half_up(F.col("__sum"), F.col("n_reviews"), 3).alias("avg_rating")
    )


def monthly_active(interactions: DataFrame) -> DataFrame:
    """Distinct reviewers and distinct products per month, exactly."""
    return interactions.groupBy(F.trunc(DATE, "month").alias("month")).agg(
        F.count_distinct(USER).alias("n_reviewers"), F.count_distinct(ITEM).alias("n_products")
    )


def rating_distribution(interactions: DataFrame) -> DataFrame:
    """Interactions per rating value present."""
    return interactions.groupBy(RATING).agg(F.count(F.lit(1)).alias("n_reviews"))


def user_activity(interactions: DataFrame) -> DataFrame:
    """One row per reviewer with their interaction count."""
    return interactions.groupBy(USER).agg(F.count(F.lit(1)).alias(USER_COUNT))


def activity_distribution(interactions: DataFrame) -> DataFrame:
    """Reviewers per activity bucket; ``sort_order`` is the smallest count seen in the bucket."""
    users = user_activity(interactions)
    return users.groupBy(activity_bucket(USER_COUNT).alias("reviews_per_customer")).agg(
        F.count(F.lit(1)).alias("n_customers"), F.min(USER_COUNT).alias("sort_order")
    )


def item_summary(item_features: DataFrame) -> DataFrame:
    """One row per product-features row, catalog details then review statistics."""
    return item_features.select(
        ITEM,
        "brand_name",
        "product_name",
        "secondary_category",
        "price_usd",
        "n_reviews",
        "avg_rating",
        "pct_recommended",
    )


def item_summary_order() -> list:
    """Most reviewed first, then product id; repeated listings in a fixed order."""
    return [
        F.col("n_reviews").desc(),
        F.col(ITEM).asc(),
        F.col("price_usd").asc_nulls_last(),
        F.col("brand_name").asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
    ]


def user_profiles(interactions: DataFrame) -> DataFrame:
    """One row per reviewer: activity, segment, bucket, first and last day, mean rating."""
    sums = interactions.groupBy(USER).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.max(USER_SEGMENT).alias(USER_SEGMENT),
        F.min(DATE).alias("first_review_date"),
        F.max(DATE).alias("last_review_date"),
        F.sum(RATING).alias("__sum"),
    )
    return sums.select(
        USER,
        "n_reviews",
        USER_SEGMENT,
        activity_bucket("n_reviews").alias("activity_bucket"),
        "first_review_date",
        "last_review_date",
        mean_half_up(F.col("__sum"), F.col("n_reviews"), 3).alias("avg_rating"),
    )
