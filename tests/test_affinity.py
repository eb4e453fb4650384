"""Products that share reviewers, on made-up reviews."""

from __future__ import annotations

from reviewlens.operators.affinity import also_reviewed


def test_shared_reviewers_ties_and_loners(spark):
    rows = [("u", "A", 1), ("u", "B", 1), ("u", "C", 2), ("v", "A", 1), ("v", "B", 2), ("w", "D", 1)]
    reviews = spark.createDataFrame(rows, "author_id string, product_id string, day int")
    reviews = reviews.selectExpr("author_id", "product_id", "date_from_unix_date(day) AS review_date")
    got = {(r[0], r[1]): tuple(r[2:]) for r in also_reviewed(reviews).collect()}
    assert got == {
        ("A", 1): ("B", 1.0, 2, 1),
        ("A", 2): ("C", 0.5, 1, 0),
        ("B", 1): ("A", 1.0, 2, 1),
        ("B", 2): ("C", 0.5, 1, 0),
        ("C", 1): ("A", 0.5, 1, 0),
        ("C", 2): ("B", 0.5, 1, 0),
    }
    assert [r.also_product_id for r in also_reviewed(reviews, 1).where("product_id = 'C'").collect()] == ["A"]


def test_no_reviews(spark):
    empty = spark.createDataFrame([], "author_id string, product_id string, review_date date")
    assert also_reviewed(empty).count() == 0
