"""Products that share reviewers, and products reviewed one after another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.columns import DATE, ITEM, TOP_K, USER


def shared_reviewers(interactions: DataFrame) -> DataFrame:
    """``x``, ``y``: each two products with common reviewers, both ways round, and how many.

    ``n_either`` counts the reviewers of one product or the other,
    ``n_same_day`` those who reviewed both on one day. Pass a stored table:
    the rows of a very active reviewer are then split over several tasks, and
    each task adds up the pairs that it makes before they are shuffled.
    """
    one = interactions.select(USER, F.col(ITEM).alias("a"), F.col(DATE).alias("day_a"))
    other = interactions.select(USER, F.col(ITEM).alias("b"), F.col(DATE).alias("day_b"))
    both = one.join(other, USER).where("a < b").groupBy("a", "b")
    both = both.agg(F.count(F.lit(1)).alias("n_both"), F.count_if(F.col("day_a") == F.col("day_b")).alias("n_same_day"))
    counts = ["n_both", "n_same_day"]
    ways = F.explode(F.array(*[F.struct(F.col(x).alias("x"), F.col(y).alias("y")) for x, y in ("ab", "ba")]))
    pairs = both.select(ways.alias("way"), *counts).select("way.*", *counts)
    reviewers = interactions.groupBy(ITEM).agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs.join(reviewers.select(F.col(ITEM).alias("x"), F.col("n").alias("n_x")), "x")
    pairs = pairs.join(reviewers.select(F.col(ITEM).alias("y"), F.col("n").alias("n_y")), "y")
    return pairs.select("x", "y", "n_both", (F.col("n_x") + F.col("n_y") - F.col("n_both")).alias("n_either"), "n_same_day")


def _best(pairs: DataFrame, score: Column, name: str, k: int, *columns: str | Column) -> DataFrame:
    """The ``k`` products ``y`` with the highest score for each product ``x``, ties to the smaller id."""
    order = Window.partitionBy("x").orderBy(F.desc("score"), "y")
    ranked = pairs.withColumn("score", score).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("x").alias(ITEM), F.col("rank").cast("int").alias("rank"), F.col("y").alias(name), *columns)


def also_reviewed(interactions: DataFrame, k: int = TOP_K) -> DataFrame:
    """For each product, the ``k`` products that most share its reviewers.

    ``score`` is the share of the reviewers of either product who reviewed
    both; ties go to the smaller product id. ``n_same_day`` counts those who
    reviewed both on one day.
    """
    pairs = shared_reviewers(interactions)
    score = F.col("n_both") / F.col("n_either")
    return _best(pairs, score, "also_product_id", k, "score", "n_both", "n_same_day")


def next_items(interactions: DataFrame, within: int = 7, k: int = TOP_K) -> DataFrame:
    """For each product, the ``k`` products its reviewers most often go on to review within some days.

    ``n_next`` counts the reviewers who reviewed the next product 1 to
    ``within`` days later, ``avg_days`` is how many days later on average, and
    ``score`` is their share of the reviewers of either product.

    Reviews meet by reviewer and stretch of ``within`` days. A review looks
    into its own stretch and the one after it, so all that is in reach meets
    once, and nothing further away than two stretches is compared.
    """
    day = F.unix_date(DATE)
    stretch = F.floor(day / within)
    first = interactions.select(
        USER, F.col(ITEM).alias("x"), day.alias("day"), F.explode(F.array(stretch, stretch + 1)).alias("stretch")
    )
    later = interactions.select(USER, F.col(ITEM).alias("y"), day.alias("later"), stretch.alias("stretch"))
    days = F.col("later") - F.col("day")
    followed = first.join(later, [USER, "stretch"]).where(days.between(1, within)).groupBy("x", "y")
    followed = followed.agg(F.count(F.lit(1)).alias("n_next"), F.avg(days).alias("avg_days"))
    pairs = followed.join(shared_reviewers(interactions), ["x", "y"])
    score = F.col("n_next") / F.col("n_either")
    return _best(pairs, score, "next_product_id", k, "n_next", "score", "avg_days")
