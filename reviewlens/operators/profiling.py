"""Data-quality counts returned as tables: audits of ingest, deduplication and the split."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.columns import DATE, FLAG, ITEM, ITEM_IDX, RATING, SEGMENT, TONE, USER, USER_SEGMENT
from reviewlens.functions.buckets import activity_bucket
from reviewlens.operators.reports import user_activity


def one_row(values: dict[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Combine scalar aggregates of several tables into one row of bigint columns.

    Each entry is a table and an aggregate expression over it. The scalars
    are unioned as (name, value) rows and pivoted, so no join is needed.
    """
    parts = [df.agg(expr.cast("long").alias("__v")).select(F.lit(name).alias("__k"), "__v") for name, (df, expr) in values.items()]
    long = reduce(DataFrame.unionByName, parts)
    return long.agg(*[F.max(F.when(F.col("__k") == name, F.col("__v"))).alias(name) for name in values])


def count_all() -> Column:
    """Row count as an aggregate expression."""
    return F.count(F.lit(1))


def ingest_audit(raw_reviews: DataFrame, reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw review lines, clean review rows and catalog rows."""
    return one_row(
        {
            "raw_reviews": (raw_reviews, count_all()),
            "clean_reviews": (reviews, count_all()),
            "catalog_rows": (catalog, count_all()),
        }
    )


def value_counts(df: DataFrame, column: str, count_name: str = "n_reviews") -> DataFrame:
    """Frequency of each value of ``column``, NULL its own group."""
    return df.groupBy(column).agg(count_all().alias(count_name))


def interaction_audit(interactions: DataFrame) -> DataFrame:
    """Interactions, distinct reviewers and distinct reviewed products."""
    return interactions.agg(
        count_all().alias("n_interactions"),
        F.count_distinct(USER).alias("n_users"),
        F.count_distinct(ITEM).alias("n_items"),
    )


def activity_counts(interactions: DataFrame) -> DataFrame:
    """Reviewers per activity bucket."""
    users = user_activity(interactions)
    return users.groupBy(activity_bucket("user_review_count").alias("reviews_per_customer")).agg(
        count_all().alias("n_customers")
    )


def segment_leaders(segment_stats: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` products per segment with catalog brand and name; unlisted products drop out."""
    names = products.select(ITEM, "brand_name", "product_name")
    top = segment_stats.filter(F.col("popularity_rank") <= n)
    return top.join(names, ITEM).select(
        USER_SEGMENT, "popularity_rank", "brand_name", "product_name", "n_reviews", "avg_rating"
    )


def dedup_audit(reviews: DataFrame) -> DataFrame:
    """How much deduplication removed.

    Counting identical rows, then rows and variants per pair, then totals
    gives all five figures from one chain of partial aggregates: a pair's
    exact repeats are its rows minus its distinct variants.
    """
    variants = reviews.groupBy(USER, ITEM, RATING, FLAG, DATE, SEGMENT, TONE).agg(count_all().alias("__copies"))
    pairs = variants.groupBy(USER, ITEM).agg(F.sum("__copies").alias("__rows"), count_all().alias("__variants"))
    totals = pairs.agg(
        F.sum("__rows").alias("n_reviews"),
        count_all().alias("n_interactions"),
        F.count_if(F.col("__rows") >= 2).alias("n_repeated_pairs"),
        F.sum(F.col("__rows") - F.col("__variants")).alias("n_exact_repeats"),
    )
    return totals.select(
        F.coalesce(F.col("n_reviews"), F.lit(0)).cast("long").alias("n_reviews"),
        F.col("n_interactions").cast("long"),
        (F.coalesce(F.col("n_reviews"), F.lit(0)) - F.col("n_interactions")).cast("long").alias("n_removed"),
        F.col("n_repeated_pairs").cast("long"),
        F.coalesce(F.col("n_exact_repeats"), F.lit(0)).cast("long").alias("n_exact_repeats"),
    )


def split_audit(split: DataFrame) -> DataFrame:
    """Train and test rows, test rows without a segment, and test rows whose item is never in train."""
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    cold = test.join(train.select(ITEM_IDX).distinct(), ITEM_IDX, "left_anti")
    return one_row(
        {
            "train_rows": (train, count_all()),
            "test_rows": (test, count_all()),
            "test_users_without_segment": (test, F.count_if(F.col(USER_SEGMENT).isNull())),
            "test_items_not_in_train": (cold, count_all()),
        }
    )
