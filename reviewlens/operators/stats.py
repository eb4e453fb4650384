"""Per-product and per-(segment, product) review statistics.

All statistics are sums and counts, aggregated partially on the map side, so
the busiest product costs one partial row per map task. Means are rounded
exactly from those sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.columns import FLAG, ITEM, RATING, USER_SEGMENT
from reviewlens.functions.rounding import mean_half_up, mean_of_doubles_half_up
from reviewlens.operators.numbering import number_rows


def item_stats(interactions: DataFrame) -> DataFrame:
    """Per product: interactions, mean rating and share recommended (over non-NULL flags)."""
    sums = interactions.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(RATING).alias("__rating_sum"),
        F.sum(FLAG).alias("__flag_sum"),
        F.count(FLAG).alias("__flag_n"),
    )
    return sums.select(
        ITEM,
        "n_reviews",
        mean_half_up(F.col("__rating_sum"), F.col("n_reviews"), 3).alias("avg_rating"),
        mean_of_doubles_half_up(F.col("__flag_sum"), F.col("__flag_n"), 3).alias("pct_recommended"),
    )


def enrich_items(stats: DataFrame, products: DataFrame) -> DataFrame:
    """Attach catalog listings: k listings give k rows, unknown products keep NULLs.

    The catalog is joined without a hint; adaptive execution broadcasts it
    when its runtime size is small and shuffles it otherwise.
    """
    catalog = products.select(
        ITEM,
        "product_name",
        "brand_name",
        "primary_category",
        "secondary_category",
        "price_usd",
        "loves_count",
    )
    return stats.join(catalog, ITEM, "left")


def segment_item_stats(interactions: DataFrame) -> DataFrame:
    """Per (reviewer segment, product): interactions, mean rating and popularity rank.

    The segment is the reviewer's ``user_skin_type``; reviewers without one
    are left out. Ranks run 1.. within a segment by count descending, then
    product id, with no gaps. There are few segments, so ranks are computed
    with the range-partitioned numbering rather than a per-segment window.
    """
    sums = (
        interactions.filter(F.col(USER_SEGMENT).isNotNull())
        .groupBy(USER_SEGMENT, ITEM)
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum(RATING).alias("__rating_sum"))
    )
    stats = sums.select(
        USER_SEGMENT,
        ITEM,
        "n_reviews",
        mean_half_up(F.col("__rating_sum"), F.col("n_reviews"), 3).alias("avg_rating"),
    )
    return rank_in_segment(stats)


def rank_in_segment(stats: DataFrame) -> DataFrame:
    """Add ``popularity_rank``: 1.. within each segment by n_reviews descending, then product id.

    Every row is kept and ranks have no gaps or repeats.
    """
    ranked = number_rows(
        stats,
        [F.col("n_reviews").desc(), F.col(ITEM).asc()],
        within=[USER_SEGMENT],
        name="popularity_rank",
    )
    return ranked.select(
        USER_SEGMENT, ITEM, "n_reviews", "avg_rating", F.col("popularity_rank").cast("int").alias("popularity_rank")
    )


def orphan_products(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Reviewed product ids that no catalog listing carries.

    Interactions are unique per (reviewer, product), so a product's number
    of distinct reviewers equals its number of interactions.
    """
    per_item = interactions.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n_interactions"))
    listed = products.select(ITEM).distinct()
    orphans = per_item.join(listed, ITEM, "left_anti")
    return orphans.select(ITEM, "n_interactions", F.col("n_interactions").alias("n_users"))


def rating_histogram(interactions: DataFrame) -> DataFrame:
    """Per product: interactions at each star 1..5, and outside that range."""
    stars = [F.count_if(F.col(RATING) == s).alias(f"n_{s}") for s in range(1, 6)]
    other = F.count_if((F.col(RATING) < 1) | (F.col(RATING) > 5)).alias("n_other")
    return interactions.groupBy(ITEM).agg(*stars, other)




def segment_lift(interactions: DataFrame, digits: int = 4) -> DataFrame:
    """How much more often a segment reviews a product than everyone does.

    Over interactions whose reviewer has a segment: ``segment_share`` is the
    product's share of the segment's interactions, ``overall_share`` its
    share of all of them, and ``lift`` their ratio. Lift above 1 marks a
    product the segment favours; it explains when a segment baseline can
    beat the global one. All figures come from partial aggregates; the
    per-segment totals are one row per segment.
    """
    known = interactions.filter(F.col(USER_SEGMENT).isNotNull())
    pairs = known.groupBy(USER_SEGMENT, ITEM).agg(F.count(F.lit(1)).alias("n_reviews"))
    per_segment = pairs.groupBy(USER_SEGMENT).agg(F.sum("n_reviews").alias("__segment_n"))
    # One row per segment, so the grand total is a window over a handful of rows.
    per_segment = per_segment.withColumn("__total", F.sum("__segment_n").over(Window.partitionBy()))
    per_item = pairs.groupBy(ITEM).agg(F.sum("n_reviews").alias("__item_n"))
    with_total = pairs.join(per_segment, USER_SEGMENT).join(per_item, ITEM)
    segment_share = F.col("n_reviews") / F.col("__segment_n")
    overall_share = F.col("__item_n") / F.col("__total")
    return with_total.select(
        USER_SEGMENT,
        ITEM,
        "n_reviews",
        F.round(segment_share, digits).alias("segment_share"),
        F.round(overall_share, digits).alias("overall_share"),
        F.round(segment_share / overall_share, digits).alias("lift"),
    )
