"""How many different reviewers product categories reach, from small mergeable summaries.

One distinct-count sketch (HyperLogLog) is kept for each category and month.
The sketch of any longer time is the union of its months', so questions about
years or other spans never read reviews again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.columns import DATE, ITEM, USER

_LOG_REGISTERS = 14  # 16,384 registers: a standard error below 1%


def monthly_reach(interactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """``secondary_category``, ``month`` and ``reviewers``, the sketch of who reviewed in it.

    A review belongs to every category under which its product is listed; to
    none (null) if a listing has none or the catalog lacks the product.
    """
    listed = catalog.select(ITEM, "secondary_category").distinct()
    rows = interactions.select(USER, ITEM, F.trunc(DATE, "month").alias("month")).join(listed, ITEM, "left")
    return rows.groupBy("secondary_category", "month").agg(F.hll_sketch_agg(USER, _LOG_REGISTERS).alias("reviewers"))


def reach(summaries: DataFrame, *by: str) -> DataFrame:
    """Estimated number of different reviewers over the given summaries, for each value of ``by``."""
    return summaries.groupBy(*by).agg(
        F.hll_sketch_estimate(F.hll_union_agg("reviewers")).cast("double").alias("n_reviewers_est")
    )


def reach_by_period(summaries: DataFrame) -> DataFrame:
    """Reviewers per month, per year and overall, for each category and for all together."""
    starts = {"month": F.col("month"), "year": F.trunc("month", "year"), "all": F.lit(None).cast("date")}
    periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), d.alias("period_start")) for p, d in starts.items()]))
    scopes = F.explode(F.array(
        F.struct(F.lit(False).alias("all_categories"), F.col("secondary_category").alias("category")),
        F.struct(F.lit(True).alias("all_categories"), F.lit(None).cast("string").alias("category")),
    ))
    rows = summaries.select("reviewers", periods.alias("p"), "secondary_category").select("reviewers", "p.*", scopes.alias("s"))
    found = reach(rows.select("reviewers", "period", "period_start", "s.*"), "all_categories", "category", "period", "period_start")
    return found.withColumnRenamed("category", "secondary_category")
