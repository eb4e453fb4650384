"""Parts of a recommendation's score against a direct solve."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlens.operators.explain import explain


def test_parts_equal_a_direct_solve_and_add_up_to_the_score(spark):
    rng = np.random.default_rng(5)
    y = rng.normal(size=(12, 4)).astype(np.float32)
    y[3] = y[2]  # two products that can't be told apart
    names = [f"p{i:02d}" for i in range(12)]
    own = {"a": [(0, 5), (4, 2)], "b": [(3, 4), (2, 4)], "c": [(5, 0)]}
    reviews = spark.createDataFrame(
        [(user, names[i], r) for user, rows in own.items() for i, r in rows], "author_id string, product_id string, rating int"
    )
    factors = spark.createDataFrame([(n, v.tolist()) for n, v in zip(names, y)], "product_id string, features array<float>")
    asked = [(user, rank, names[item], 0.5) for user in "abcd" for rank, item in ((1, 7), (2, 9))]
    recommended = spark.createDataFrame(asked, "author_id string, rank int, product_id string, score float")
    rows = explain(recommended, reviews, factors, 0.1, 10).collect()
    assert len(rows) == 8
    y = y.astype(float)
    for row in rows:
        rated = [(i, r) for i, r in own.get(row.author_id, []) if r > 0]
        if not rated:
            assert (row.because_product_id, row.part, row.parts_sum) == (None, None, None)
            continue
        matrix = y.T @ y + sum(10 * r * np.outer(y[i], y[i]) for i, r in rated) + 0.1 * len(rated) * np.eye(4)
        wanted = y[names.index(row.product_id)]
        parts = {names[i]: (1 + 10 * r) * wanted @ np.linalg.inv(matrix) @ y[i] for i, r in rated}
        factor = np.linalg.solve(matrix, sum((1 + 10 * r) * y[i] for i, r in rated))
        assert row.parts_sum == pytest.approx(sum(parts.values())) == pytest.approx(wanted @ factor)
        assert row.part == pytest.approx(max(parts.values())) == pytest.approx(parts[row.because_product_id])
        if row.author_id == "b":
            assert row.because_product_id == "p02"


def test_served_scores_are_explained(spark, data_root):
    from reviewlens.plans.queries import explain_recommendations

    rows = explain_recommendations(spark, f"{data_root}/sf0.001").where("parts_sum IS NOT NULL").collect()
    assert rows and sum(abs(r.parts_sum - r.score) > 0.01 for r in rows) <= len(rows) // 100
