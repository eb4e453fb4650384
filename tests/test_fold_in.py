"""New reviewers' factors against a direct solve, and tuning on held-out train rows."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlens.operators import fold_in as fold
from reviewlens.plans import jobs
from reviewlens.plans.queries import tune_factor_model, workspace
from reviewlens.store import SAVED_MODEL
from reviewlens.streaming import jobs as feed_jobs
from reviewlens.streaming.queries import recommend_new_reviewers


def test_factors_equal_a_direct_solve(spark, monkeypatch):
    monkeypatch.setattr(fold, "_ROWS", 3)  # reviewers run across slices
    rng = np.random.default_rng(4)
    y = rng.normal(size=(40, 6))
    rows = [(user, item, int(1 + (user * item) % 5)) for user in range(9) for item in range(user, 40, 7 - user % 6)]
    rows += [(9, 900, 5)]  # an item without a factor
    items = spark.createDataFrame([(i, y[i].tolist()) for i in range(40)], "id int, features array<float>")
    reviews = spark.createDataFrame(rows, "user_idx int, item_idx int, rating int")
    got = {r.id: np.array(r.features) for r in fold.fold_in(items, reviews, 0.1, 10).collect()}
    assert sorted(got) == list(range(9))
    y = y.astype(np.float32).astype(float)
    for user, factor in got.items():
        weight, liked = np.ones(40), np.zeros(40)
        own = [(item, rating) for u, item, rating in rows if u == user]
        for item, rating in own:
            weight[item], liked[item] = 1 + 10 * rating, 1
        want = np.linalg.solve(y.T @ (weight[:, None] * y) + 0.1 * len(own) * np.eye(6), y.T @ (weight * liked))
        assert factor == pytest.approx(want, abs=1e-5)


def test_new_reviewers_get_unseen_products_without_a_new_fit(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = recommend_new_reviewers(spark, folder).collect()
    _, store = workspace(spark, folder)
    fitted = store.current(jobs.MODEL, SAVED_MODEL)
    assert sorted(map(tuple, recommend_new_reviewers(spark, folder).collect())) == sorted(map(tuple, rows))
    assert store.current(jobs.MODEL, SAVED_MODEL) == fitted
    new = feed_jobs.new_reviewers(feed_jobs.feed_reviews(spark, store), store.read(jobs.REVIEWS))
    merged = feed_jobs.merged_interactions(spark, store, store.read(jobs.INTERACTIONS)).join(new, "author_id", "left_semi")
    known = jobs.load_model(spark, store).itemFactors.count()
    items = {r["id"] for r in store.read(jobs.ITEM_IDS).collect()}
    seen: dict[str, set] = {}
    for r in merged.collect():
        seen.setdefault(r.author_id, set()).add(r.product_id)
    lists: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r.author_id, r.rank)):
        lists.setdefault(r.author_id, []).append(r)
    assert set(lists) <= {u for u, own in seen.items() if own & items}
    for user, own in lists.items():
        assert [r.rank for r in own] == list(range(1, len(own) + 1)) and len(own) <= min(10, known)
        assert not {r.product_id for r in own} & seen[user]
        assert all(a.score >= b.score for a, b in zip(own, own[1:]))


def test_tuning_holds_out_each_active_reviewers_newest_train_row(spark):
    rows = [("a", i, 10 - i, "train") for i in range(5)] + [("b", i, i + 1, "train") for i in range(4)]
    train = spark.createDataFrame(rows, "user_idx string, item_idx int, recency int, split string")
    parts = {(r.user_idx, r.item_idx): r.part for r in jobs.tuning_split(train).collect()}
    assert {pair for pair, part in parts.items() if part == "valid"} == {("a", 4)} and len(parts) == 9


def test_tuning_reads_no_test_row_and_keeps_the_default_model(spark, data_root):
    folder = f"{data_root}/sf0.001"
    _, store = workspace(spark, folder)
    before = store.current(jobs.MODEL, SAVED_MODEL)
    rows = tune_factor_model(spark, folder).collect()
    assert len(rows) == 8 and sum(r.is_best for r in rows) == 1
    assert all(0 <= r.ndcg_at_10 <= r.recall_at_10 <= 1 for r in rows)
    best = next(r for r in rows if r.is_best)
    assert best.ndcg_at_10 == max(r.ndcg_at_10 for r in rows)
    used = store.read(jobs.TUNING_SPLIT).select("user_idx", "item_idx")
    assert used.join(jobs.read_test(store), ["user_idx", "item_idx"], "left_semi").isEmpty()
    assert used.count() == jobs.read_train(store).count()
    assert store.current(jobs.MODEL, SAVED_MODEL) == before
    assert jobs.load_model(spark, store, jobs.TUNED_MODEL).rank == best["rank"]
