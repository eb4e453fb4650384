"""Distinct reviewers of categories from stored sketches, against exact counts."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from reviewlens.operators.reach import monthly_reach, reach
from reviewlens.plans.queries import build_interactions, category_reach
from reviewlens.plans.reference_sql import INTERACTIONS_SQL


def test_estimates_lie_near_the_exact_numbers(spark, data_root):
    folder = f"{data_root}/odd"
    got = {tuple(r)[:4]: r.n_reviewers_est for r in category_reach(spark, folder).collect()}
    con = duckdb.connect()
    for view in ("review_rows", "product_catalog"):
        con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{folder}/{view}.parquet')")
    exact = con.execute(
        f"""WITH {INTERACTIONS_SQL},
        listed AS (SELECT DISTINCT product_id, secondary_category FROM product_catalog),
        dated AS (SELECT author_id, secondary_category, review_date FROM interactions LEFT JOIN listed USING (product_id)),
        spans AS (
          SELECT *, 'month' AS period, CAST(date_trunc('month', review_date) AS DATE) AS period_start FROM dated UNION ALL
          SELECT *, 'year', CAST(date_trunc('year', review_date) AS DATE) FROM dated UNION ALL
          SELECT *, 'all', NULL FROM dated
        )
        SELECT false, secondary_category, period, period_start, count(DISTINCT author_id) FROM spans GROUP BY ALL UNION ALL
        SELECT true, NULL, period, period_start, count(DISTINCT author_id) FROM spans GROUP BY ALL"""
    ).fetchall()
    assert set(got) == {row[:4] for row in exact}
    assert all(abs(got[row[:4]] / row[4] - 1) <= 0.05 for row in exact)


def test_any_span_comes_from_the_stored_sketches(spark, data_root):
    interactions = build_interactions(spark, f"{data_root}/odd")
    catalog = spark.createDataFrame([], "product_id string, secondary_category string")
    some = monthly_reach(interactions, catalog).where("month BETWEEN '2015-02-01' AND '2019-05-01'")
    inside = interactions.where((F.col("review_date") >= "2015-02-01") & (F.col("review_date") < "2019-06-01"))
    exact = inside.select("author_id").distinct().count()
    assert abs(reach(some).first()[0] / exact - 1) <= 0.05
