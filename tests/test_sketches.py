"""Approximate operators stay within their stated error bounds."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from reviewlens.operators.sketches import approx_activity_quantiles, heavy_hitters


def test_heavy_hitters_bounds(spark):
    rng = random.Random(11)
    # Skewed made-up ids: one item a third of all rows, a long tail behind it.
    values = ["hot"] * 3000 + [f"w{rng.randint(0, 30)}" for _ in range(3000)] + [f"t{rng.randint(0, 5000)}" for _ in range(3000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "product_id string").repartition(6)
    got = dict(heavy_hitters(df, "product_id", support=0.01, error=0.0005).collect())
    exact = Counter(values)
    n = len(values)
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if count < 0.005 * n:
            assert key not in got
    for key, est in got.items():
        assert exact[key] - 0.001 * n <= est <= exact[key]


def test_activity_quantiles(spark):
    counts = [1] * 600 + [2] * 200 + [3] * 100 + list(range(4, 104))
    rows = [(f"u{i}", f"p{j}") for i, c in enumerate(counts) for j in range(c)]
    df = spark.createDataFrame(rows, "author_id string, product_id string")
    got = {r.q: (r.value, r.max_value) for r in approx_activity_quantiles(df).collect()}
    n = len(counts)
    for q, (value, top) in got.items():
        assert top == max(counts)
        assert sum(c <= value for c in counts) / n >= q - 0.001
        assert sum(c < value for c in counts) / n <= q + 0.001


def test_approx_distinct_close(spark, data_root):
    from reviewlens.plans import queries

    folder = f"{data_root}/sf0.01"
    est = {r.month: r.n_reviewers_est for r in queries.approx_distinct_reviewers_by_month(spark, folder).collect()}
    exact = {r.month: r.n_reviewers for r in queries.monthly_active_reviewers(spark, folder).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_median_is_a_median(spark, data_root):
    from reviewlens.plans import queries

    folder = f"{data_root}/odd"
    medians = queries.approx_median_rating_by_product(spark, folder)
    ratings = queries.build_interactions(spark, folder).groupBy("product_id").agg(F.collect_list("rating").alias("r"))
    for row in medians.join(ratings, "product_id").collect():
        n = len(row.r)
        assert row.n_reviews == n
        assert sum(x <= row.median_rating for x in row.r) >= 0.49 * n
        assert sum(x >= row.median_rating for x in row.r) >= 0.49 * n


def test_heavy_hitters_on_interactions(spark, data_root):
    from reviewlens.plans import queries

    folder = f"{data_root}/sf0.01"
    got = dict(queries.approx_product_review_counts(spark, folder).collect())
    exact = dict(queries.build_interactions(spark, folder).groupBy("product_id").count().collect())
    n = sum(exact.values())
    for product, count in exact.items():
        if count >= 0.01 * n:
            assert product in got
        if count < 0.005 * n:
            assert product not in got
    for product, est in got.items():
        assert exact[product] - 0.001 * n <= est <= exact[product]


def test_activity_quantiles_on_interactions(spark, data_root):
    from reviewlens.plans import queries

    folder = f"{data_root}/odd"
    counts = [r[1] for r in queries.build_interactions(spark, folder).groupBy("author_id").count().collect()]
    n = len(counts)
    for row in queries.approx_user_activity_quantiles(spark, folder).collect():
        assert row.max_value == max(counts)
        assert sum(c <= row.value for c in counts) / n >= row.q - 0.001
        assert sum(c < row.value for c in counts) / n <= row.q + 0.001
