"""Ingest: typed review and product rows from raw text, with quarantine and profiling.

A review line survives when its reviewer, product, rating and date are all
readable; everything else about it is carried as is. Catalog listings are
typed but never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.columns import DATE, FLAG, ITEM, RATING, SEGMENT, TONE, USER
from reviewlens.functions.parse import calendar_date, decimal_number, whole_number


def conform_reviews(raw: DataFrame) -> DataFrame:
    """Typed review columns; unreadable values become NULL."""
    return raw.select(
        F.col(USER),
        F.col(ITEM),
        whole_number(RATING).alias(RATING),
        decimal_number(FLAG).alias(FLAG),
        calendar_date("submission_time").alias(DATE),
        F.col(SEGMENT),
        F.col(TONE),
    )


def require_review_fields(reviews: DataFrame) -> DataFrame:
    """Drop rows lacking reviewer, product, rating or date. Ratings are not range-checked."""
    return reviews.dropna(subset=[USER, ITEM, RATING, DATE])


def ingest_reviews(raw: DataFrame) -> DataFrame:
    """The reviews table: typed rows of every readable review line, repeats kept."""
    return require_review_fields(conform_reviews(raw))


def rejection_reason(raw: DataFrame):
    """First failing check of a raw review line, NULL if it survives ingest."""
    return (
        F.when(F.col(USER).isNull(), "missing_author")
        .when(F.col(ITEM).isNull(), "missing_product")
        .when(whole_number(RATING).isNull(), "bad_rating")
        .when(calendar_date("submission_time").isNull(), "bad_date")
    )


def rejected_reviews(raw: DataFrame) -> DataFrame:
    """Quarantine: the raw lines ingest drops, each with the first reason it fails."""
    return raw.select(
        USER, ITEM, RATING, "submission_time", rejection_reason(raw).alias("reason")
    ).filter(F.col("reason").isNotNull())


def conform_catalog(raw: DataFrame) -> DataFrame:
    """The products table: one typed row per listing, repeated ids kept."""
    return raw.select(
        "product_id",
        "product_name",
        "brand_name",
        "primary_category",
        "secondary_category",
        decimal_number("price_usd").alias("price_usd"),
        whole_number("loves_count").alias("loves_count"),
    )


def review_field_profile(raw: DataFrame) -> DataFrame:
    """Missing and unreadable counts of the three typed review fields, in one pass."""
    rating = whole_number(RATING)
    checks = {
        "rating": (F.col(RATING), rating, (rating < 1) | (rating > 5)),
        "is_recommended": (F.col(FLAG), decimal_number(FLAG), F.lit(False)),
        "submission_time": (F.col("submission_time"), calendar_date("submission_time"), F.lit(False)),
    }
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for name, (text, typed, out_of_range) in checks.items():
        aggs += [
            F.count_if(text.isNull()).alias(f"{name}__null"),
            F.count_if(text.isNotNull() & typed.isNull()).alias(f"{name}__unreadable"),
            F.count_if(typed.isNotNull() & out_of_range).alias(f"{name}__range"),
        ]
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                F.col("n_rows").alias("n_rows"),
                F.col(f"{name}__null").alias("n_null"),
                F.col(f"{name}__unreadable").alias("n_unreadable"),
                F.col(f"{name}__range").alias("n_out_of_range"),
            )
            for name in checks
        ]
    )
    return wide.select(F.inline(rows))


def catalog_duplicate_ids(products: DataFrame) -> DataFrame:
    """Product ids listed more than once, with their number of listings and distinct prices."""
    return (
        products.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n_listings"), F.count_distinct("price_usd").alias("n_prices"))
        .filter(F.col("n_listings") >= 2)
    )
