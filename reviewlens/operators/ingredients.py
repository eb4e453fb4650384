"""What products are made of: ratings by ingredient, and cheaper products with like ingredients."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.columns import ITEM, RATING, TOP_K, USER_SEGMENT

_SPACE = r"\s\p{Z}"


def ingredients(catalog: DataFrame) -> DataFrame:
    """``product_id``, ``ingredient``: each different ingredient of a product, from all its listings.

    Parts are separated by a comma with white space after it, so that
    '1,2-hexanediol' stays one part. Case and surrounding white space, commas
    and full stops don't matter.
    """
    parts = catalog.select(ITEM, F.explode(F.split("ingredients", f",[{_SPACE}]+")).alias("part"))
    trimmed = F.regexp_replace(F.lower("part"), f"^[{_SPACE},.]+|[{_SPACE},.]+$", "")
    return parts.select(ITEM, trimmed.alias("ingredient")).where("ingredient != ''").distinct()


def ratings_by_ingredient(interactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per reviewer segment and ingredient: mean rating of products with it, and of all others.

    Reviews are added up by segment and product before ingredients are joined,
    so the join is no larger than the catalog however many reviews there are.
    """
    contents = ingredients(catalog)
    sums = interactions.where(F.col(USER_SEGMENT).isNotNull()).groupBy(USER_SEGMENT, ITEM)
    sums = sums.agg(F.count(F.lit(1)).alias("n"), F.sum(RATING).alias("total"))
    sums = sums.join(contents.select(ITEM).distinct(), ITEM, "left_semi")
    overall = sums.groupBy(USER_SEGMENT).agg(F.sum("n").alias("all_n"), F.sum("total").alias("all_total"))
    found = sums.join(contents, ITEM).groupBy(USER_SEGMENT, "ingredient").agg(
        F.count(F.lit(1)).alias("n_products"), F.sum("n").alias("n_reviews"), F.sum("total").alias("total")
    )
    others = F.col("all_n") - F.col("n_reviews")
    return found.join(overall, USER_SEGMENT).select(
        USER_SEGMENT,
        "ingredient",
        "n_products",
        "n_reviews",
        (F.col("total") / F.col("n_reviews")).alias("avg_rating"),
        F.when(others > 0, (F.col("all_total") - F.col("total")) / others).alias("avg_rating_without"),
    )


def cheaper_alternatives(catalog: DataFrame, products: DataFrame, k: int = TOP_K) -> DataFrame:
    """For each product, the ``k`` cheaper products of a shared category with the likest ingredients.

    ``catalog`` holds the listings as exported, ``products`` the same ones
    typed. ``likeness`` is the share of the ingredients of either product that
    both have; ties go to the lower price, then to the smaller id. A product's
    price is its lowest. Products meet once, in the first category they share,
    and each task keeps only the best of those it compares.
    """
    price = F.col("price_usd")
    finite = F.when(~F.isnan(price) & (F.abs(price) < float("inf")), price)
    category = F.struct("primary_category", "secondary_category")
    whole = F.col("primary_category").isNotNull() & F.col("secondary_category").isNotNull()
    listed = products.groupBy(ITEM).agg(
        F.min(finite).alias("price"), F.collect_set(F.when(whole, category)).alias("categories")
    )
    contents = ingredients(catalog).groupBy(ITEM).agg(F.collect_set("ingredient").alias("contents"))
    known = listed.where("price IS NOT NULL").join(contents, ITEM)
    known = known.select("*", F.explode("categories").alias("category"))
    one = known.select("category", *[F.col(c).alias(f"{c}_1") for c in (ITEM, "price", "categories", "contents")])
    other = known.select("category", *[F.col(c).alias(f"{c}_2") for c in (ITEM, "price", "categories", "contents")])
    pairs = one.join(other, "category").where("price_2 < price_1")
    pairs = pairs.where(F.array_min(F.array_intersect("categories_1", "categories_2")) == F.col("category"))
    pairs = pairs.withColumn("both", F.size(F.array_intersect("contents_1", "contents_2"))).where("both > 0")
    either = F.size("contents_1") + F.size("contents_2") - F.col("both")
    pairs = pairs.select(f"{ITEM}_1", f"{ITEM}_2", "price_1", "price_2", (F.col("both") / either).alias("likeness"))
    order = Window.partitionBy(f"{ITEM}_1").orderBy(F.desc("likeness"), "price_2", f"{ITEM}_2")
    best = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select(
        F.col(f"{ITEM}_1").alias(ITEM),
        F.col("rank").cast("int").alias("rank"),
        F.col(f"{ITEM}_2").alias("alternative_id"),
        "likeness",
        F.round(F.col("price_1") - F.col("price_2"), 2).alias("saving"),
    )
