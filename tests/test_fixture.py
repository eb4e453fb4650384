"""A ten-row history with hand-worked answers for every stage.

u1 reviews P1 twice (the older review is superseded), tests on P4 (same day
as P5, smaller id wins the tie), u2 is a light user, u3 never gives a skin
type, and u1's segment list is too short to be topped up.
"""

from __future__ import annotations

import datetime

import pytest
from reviewlens.operators.encoding import encode_ids, id_dictionary
from reviewlens.operators.interactions import build_interactions
from reviewlens.operators.reports import activity_distribution, monthly_trend, rating_distribution
from reviewlens.operators.split import leave_last_out
from reviewlens.operators.stats import item_stats

D = datetime.date
# A made-up ten-row review history.
ROWS = [
    ("u1", "P1", 2, 0.0, D(2023, 1, 1), "oily", None),
    ("u1", "P1", 5, 1.0, D(2023, 1, 5), "dry", None),
    ("u1", "P2", 4, 1.0, D(2023, 1, 6), "dry", None),
    ("u1", "P3", 3, None, D(2023, 1, 7), None, None),
    ("u1", "P4", 5, 1.0, D(2023, 2, 1), "oily", None),
    ("u1", "P5", 4, 1.0, D(2023, 2, 1), "dry", None),
    ("u2", "P1", 4, 1.0, D(2023, 1, 10), "oily", None),
    ("u2", "P4", 1, 0.0, D(2023, 1, 11), "oily", None),
    ("u3", "P6", 5, None, D(2023, 2, 3), None, None),
    ("u4", "P6", 3, 0.0, D(2023, 2, 4), "dry", None),
]
SCHEMA = (
    "author_id string, product_id string, rating int, is_recommended double, review_date date, "
    "skin_type string, skin_tone string"
)


@pytest.fixture(scope="module")
def interactions(spark):
    return build_interactions(spark.createDataFrame(ROWS, SCHEMA)).cache()


@pytest.fixture(scope="module")
def split(interactions):
    users = id_dictionary(interactions, "author_id")
    items = id_dictionary(interactions, "product_id")
    return encode_ids(leave_last_out(interactions, 5), users, items).cache()


def test_dedup_keeps_newest(interactions):
    assert interactions.count() == 9
    kept = interactions.filter("author_id = 'u1' AND product_id = 'P1'").first()
    assert (kept.rating, kept.review_date) == (5, D(2023, 1, 5))


def test_user_features(interactions):
    got = {r.author_id: (r.user_review_count, r.user_skin_type) for r in interactions.collect()}
    assert got == {"u1": (5, "dry"), "u2": (2, "oily"), "u3": (1, None), "u4": (1, "dry")}


def test_item_stats(interactions):
    got = {r.product_id: (r.n_reviews, r.avg_rating, r.pct_recommended) for r in item_stats(interactions).collect()}
    assert got == {
        "P1": (2, 4.5, 1.0),
        "P2": (1, 4.0, 1.0),
        "P3": (1, 3.0, None),
        "P4": (2, 3.0, 0.5),
        "P5": (1, 4.0, 1.0),
        "P6": (2, 4.0, 0.0),
    }


def test_leave_last_out(split):
    test = [(r.author_id, r.product_id) for r in split.filter("split = 'test'").collect()]
    assert test == [("u1", "P4")]
    assert split.filter("split = 'train'").count() == 8


def test_item_index_order(split):
    got = dict(split.select("product_id", "item_idx").distinct().collect())
    assert got == {"P1": 0, "P4": 1, "P6": 2, "P2": 3, "P3": 4, "P5": 5}


def _lists(recs, split):
    names = split.select("item_idx", "product_id").distinct()
    rows = recs.join(names, "item_idx").orderBy("rank").collect()
    return [r.product_id for r in rows]


def test_reports(interactions):
    trend = {r.month: (r.n_reviews, r.avg_rating) for r in monthly_trend(interactions).collect()}
    assert trend == {D(2023, 1, 1): (5, 3.4), D(2023, 2, 1): (4, 4.25)}
    ratings = dict(rating_distribution(interactions).collect())
    assert ratings == {1: 1, 3: 2, 4: 3, 5: 3}
    activity = {r.reviews_per_customer: (r.n_customers, r.sort_order) for r in activity_distribution(interactions).collect()}
    assert activity == {"1": (2, 1), "2": (1, 2), "5-9": (1, 5)}
