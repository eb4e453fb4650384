"""Offline splits of the interactions into train and test.

Leave-last-out holds out each active reviewer's newest interaction. The
cutoff split is stricter: everything before a day is train, and test is each
returning reviewer's first interaction from that day on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.columns import DATE, DEFAULT_CUTOFF, ITEM, MIN_REVIEWS, RATING, USER, USER_COUNT, USER_SEGMENT
from reviewlens.operators.numbering import number_rows


# Reviewers with more interactions than this are numbered without a per-reviewer window.
HOT_REVIEWER_ROWS = 10_000


def with_recency(interactions: DataFrame, hot_rows: int = HOT_REVIEWER_ROWS) -> DataFrame:
    """Number each reviewer's interactions from 1 = newest; same-day ties go to the smaller product id.

    Every row carries its reviewer's interaction count, so hot reviewers are
    split off without an extra pass. Ordinary reviewers are numbered with a
    per-reviewer window, whose groups are bounded by ``hot_rows``; the hot
    ones with the range-partitioned numbering, which spreads each of them
    over many tasks.
    """
    order = [F.col(DATE).desc(), F.col(ITEM).asc()]
    hot = F.col(USER_COUNT) > hot_rows
    ordinary = interactions.filter(~hot).withColumn(
        "recency", F.row_number().over(Window.partitionBy(USER).orderBy(*order)).cast("long")
    )
    heavy = number_rows(interactions.filter(hot), order, within=[USER], name="recency")
    both = ordinary.unionByName(heavy.select(*ordinary.columns))
    return both.withColumn("recency", F.col("recency").cast("int"))


def leave_last_out_flag(min_reviews: int = MIN_REVIEWS):
    """'test' for the newest interaction of a reviewer with at least ``min_reviews``, else 'train'."""
    is_test = (F.col("recency") == 1) & (F.col(USER_COUNT) >= min_reviews)
    return F.when(is_test, "test").otherwise("train")


def leave_last_out(interactions: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Interactions with ``recency`` and ``split``; light reviewers stay in train."""
    return with_recency(interactions).withColumn("split", leave_last_out_flag(min_reviews))


def split_by_cutoff(interactions: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Train before ``cutoff``; test is each returning reviewer's earliest interaction on or after it.

    Ties on the earliest day go to the smaller product id. Other interactions
    on or after the cutoff belong to neither part. The earliest interaction
    is a partial aggregate, so a very active reviewer costs nothing extra.
    """
    day = F.to_date(F.lit(cutoff))
    columns = [USER, ITEM, RATING, DATE, USER_SEGMENT]
    train = interactions.filter(F.col(DATE) < day).select(*columns)
    later = interactions.filter(F.col(DATE) >= day)
    first = later.groupBy(USER).agg(
        F.min(F.struct(F.col(DATE), F.col(ITEM), F.col(RATING), F.col(USER_SEGMENT))).alias("first")
    )
    returning = train.select(USER).distinct()
    test = first.join(returning, USER, "left_semi").select(
        USER,
        F.col(f"first.{ITEM}").alias(ITEM),
        F.col(f"first.{RATING}").alias(RATING),
        F.col(f"first.{DATE}").alias(DATE),
        F.col(f"first.{USER_SEGMENT}").alias(USER_SEGMENT),
    )
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))
