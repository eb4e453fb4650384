"""Words that set reviews against a product apart from reviews for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.columns import FLAG, ITEM, TOP_K, USER
from reviewlens.functions.parse import decimal_number
from reviewlens.operators.clean import rejection_reason
from reviewlens.operators.search import words_of


def complaint_words(raw: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` words of each product that are most typical of reviews that don't recommend it.

    ``score`` is the share of those reviews that hold the word less its share
    of the reviews that recommend the product. Only words with a score above 0
    count; ties go to the word in more reviews against, then to the smaller
    word. Repeated review lines count once. Products without both kinds of
    reviews have no rows.

    Words are counted inside the tasks first, so a product with a large share
    of all reviews is no burden.
    """
    reviews = raw.where(rejection_reason(raw).isNull() & F.col("review_text").isNotNull())
    reviews = reviews.select(USER, ITEM, decimal_number(FLAG).alias(FLAG), "review_text").where(F.col(FLAG).isin(0.0, 1.0))
    reviews = reviews.distinct()
    against, in_favour = F.count_if(F.col(FLAG) == 0), F.count_if(F.col(FLAG) == 1)
    totals = reviews.groupBy(ITEM).agg(against.alias("all_against"), in_favour.alias("all_for"))
    words = reviews.select(ITEM, FLAG, F.explode(F.array_distinct(words_of("review_text"))).alias("word"))
    counts = words.groupBy(ITEM, "word").agg(against.alias("n_against"), in_favour.alias("n_for")).where("n_against > 0")
    counts = counts.join(totals.where("all_against > 0 AND all_for > 0"), ITEM)

    def product_of(left: str, right: str):
        return F.col(left).cast("decimal(19,0)") * F.col(right).cast("decimal(18,0)")

    # Over the common denominator, equal shares are equal numbers.
    lead = product_of("n_against", "all_for") - product_of("n_for", "all_against")
    counts = counts.withColumn("lead", lead).where("lead > 0")
    order = Window.partitionBy(ITEM).orderBy(F.desc("lead"), F.desc("n_against"), "word")
    best = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    score = F.col("lead").cast("double") / product_of("all_against", "all_for").cast("double")
    return best.select(ITEM, F.col("rank").cast("int").alias("rank"), "word", score.alias("score"), "n_against", "n_for")
