"""Matrix factorisation on planted clusters, and the laws of its recommendations."""

from __future__ import annotations

import hashlib
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from reviewlens.operators import als
from reviewlens.testing import spark_rows


def _order(seed: str) -> int:
    return int(hashlib.sha1(seed.encode()).hexdigest(), 16)


@pytest.fixture(scope="module")
def planted(spark):
    """400 made-up users and 200 items in 10 clusters; each user reviews 12 of their cluster's 20 items."""
    rows = []
    for user in range(400):
        cluster = user % 10
        items = sorted(range(cluster * 20, cluster * 20 + 20), key=lambda i: _order(f"{user}-{i}"))[:12]
        for day, item in enumerate(items):
            rows.append((user, item, 1 + _order(f"r{user}-{item}") % 5, day, "test" if day == 11 else "train"))
    df = spark.createDataFrame(rows, "user_idx int, item_idx int, rating int, day int, split string").cache()
    train, test = df.filter("split = 'train'"), df.filter("split = 'test'")
    model = als.fit_als(train, rank=10)
    return model, train, test


def test_scores_are_dot_products_and_unseen(planted):
    model, train, test = planted
    recs = als.recommend_als(model, test, train)
    users = model.userFactors.select(F.col("id").alias("user_idx"), F.col("features").alias("u"))
    items = model.itemFactors.select(F.col("id").alias("item_idx"), F.col("features").alias("v"))
    checked = recs.join(users, "user_idx").join(items, "item_idx").collect()
    for row in checked:
        assert abs(sum(a * b for a, b in zip(row.u, row.v)) - row.score) < 1e-4
    assert recs.join(train, ["user_idx", "item_idx"], "left_semi").count() == 0
    ranks = recs.groupBy("user_idx").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r.m == r.n for r in ranks)


def test_save_and_reload(planted, spark, scratch_dir):
    model, train, test = planted
    als.save_model(model, scratch_dir + "/model")
    again = als.load_model(spark.newSession(), scratch_dir + "/model")
    assert sorted(als.factor_table(model).collect()) == sorted(als.factor_table(again).collect())
    first = als.recommend_als(model, test, train).collect()
    second = als.recommend_als(again, test, train).collect()
    assert sorted(first) == sorted(second)


def test_factors_of_other_users_are_not_shuffled(planted, spark):
    model, train, test = planted
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = als.als_candidates(model, test.where("user_idx < 9"), train)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "BroadcastHashJoin" in plan
    assert found.select("user_idx").distinct().count() == 9


def test_all_users_unseen_top_k(planted):
    model, train, test = planted
    recs = als.recommend_all_unseen(model, train, k=10)
    assert recs.join(train, ["user_idx", "item_idx"], "left_semi").count() == 0
    per_user = recs.groupBy("user_idx").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("m")).collect()
    assert len(per_user) == 400
    assert all(r.n == 10 and r.m == 10 for r in per_user)
    window_ok = recs.alias("a").join(recs.alias("b"), ["user_idx"]).filter("a.rank < b.rank AND a.score < b.score")
    assert window_ok.count() == 0


def test_item_blocks_change_nothing(planted, monkeypatch):
    model, train, test = planted
    for recommend in (lambda: als.recommend_als(model, test, train), lambda: als.recommend_all_unseen(model, train)):
        monkeypatch.undo()
        whole = spark_rows(recommend().select("user_idx", "rank", "item_idx"))
        monkeypatch.setattr(als, "ITEMS_PER_BLOCK", 37)
        assert spark_rows(recommend().select("user_idx", "rank", "item_idx")) == whole


def test_ties_go_to_the_smaller_item_across_blocks(spark, monkeypatch):
    class Model:
        """A made-up model in which every item scores the same."""

        userFactors = spark.createDataFrame([(0, [1.0, 1.0])], "id int, features array<float>")
        itemFactors = spark.createDataFrame([(i, [1.0, 1.0]) for i in range(7)], "id int, features array<float>")

    monkeypatch.setattr(als, "ITEMS_PER_BLOCK", 2)
    train = spark.createDataFrame([(0, 1), (0, 4)], "user_idx int, item_idx int")
    got = als.recommend_all_unseen(Model, train, k=3).collect()
    assert sorted((r.rank, r.item_idx) for r in got) == [(1, 0), (2, 2), (3, 3)]
    got = als.recommend_als(Model, train, train, k=3, n=4).collect()
    assert sorted((r.rank, r.item_idx) for r in got) == [(1, 0), (2, 2), (3, 3)]


def test_block_pairs_stay_bounded():
    assert als.block_counts(0) == (10, 10)
    assert als.block_counts(50_000_000) == (100, 10)
    assert als.block_counts(10**12) == (1000, 10)


def test_best_items_equal_a_full_comparison():
    """Made-up factors of very different sizes, for more items than are scored at a time."""
    random = np.random.default_rng(1)
    items = (random.normal(size=(5000, 8)) * random.exponential(size=(5000, 1)) ** 2).astype(np.float32)
    users = random.normal(size=(60, 8)).astype(np.float32)
    sizes = np.linalg.norm(items, axis=1)
    order = np.argsort(-sizes)
    scores = users.astype(float) @ items.T.astype(float)
    seen = [np.argsort(-row)[:5:2] for row in scores]
    shared = SimpleNamespace(value=(order, items[order], sizes[order]))
    batch = pd.DataFrame({"user_idx": range(60), "features": list(users), "__seen": seen})
    for unseen_only in (True, False):
        (found,) = als._score_block(shared, 10, unseen_only)([batch])
        for user, rows in found.groupby("user_idx"):
            best = [i for i in np.argsort(-scores[user]) if not (unseen_only and i in seen[user])][:10]
            assert rows["item_idx"].tolist() == best
            assert rows["seen"].tolist() == [i in seen[user] for i in best]
            unseen = rows[~rows["seen"]]
            assert unseen["rank"].tolist() == list(range(1, len(unseen) + 1))


def test_lists_are_ready_without_a_sort_of_all_candidates(planted, capsys):
    model, train, test = planted
    als.recommend_als(model, test, train).explain()
    assert "Window" not in capsys.readouterr().out
