"""The newest review of each reviewer and product, and what is shuffled to find it."""

from __future__ import annotations

from datetime import date

from reviewlens.operators.interactions import keep_latest

SCHEMA = "author_id string, product_id string, rating int, is_recommended double, review_date date, skin_type string, skin_tone string"


def test_keeps_every_value_of_the_newest_review(spark):
    newest = [
        ("a", "p", 4, 1.0, date(2021, 5, 2), "dry", None),
        ("a", "q", 2, None, date(1969, 12, 30), None, "fair"),
        (None, "p", None, 0.0, None, "", "deep"),
    ]
    older = [("a", "p", 5, 0.0, date(2021, 5, 1), "oily", "fair"), ("a", "q", 1, 1.0, date(1969, 12, 30), "dry", "fair")]
    kept = keep_latest(spark.createDataFrame(older + newest, SCHEMA))
    assert {tuple(row) for row in kept.select(*SCHEMA.split()[::2]).collect()} == set(newest)
    assert [kept.schema[name].dataType.simpleString() for name in ("rating", "is_recommended", "review_date")] == ["int", "double", "date"]


def test_each_value_is_shuffled_once(spark):
    kept = keep_latest(spark.createDataFrame([], SCHEMA))
    best = next(line for line in kept._jdf.queryExecution().analyzed().toString().splitlines() if "min(struct(" in line)
    # Once to tell whether it is missing, once as the value.
    assert best.count("skin_type#") == best.count("skin_tone#") == 2
