"""Least squares without shuffled factors: the same model however reviews are dealt out."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlens.operators import als, alternating


def _factors(frame) -> dict[int, np.ndarray]:
    return {row.id: np.array(row.features, float) for row in frame.collect()}


@pytest.fixture(scope="module")
def train(spark):
    """Made-up ratings: everyone reviewed item 0, two reviewers have many reviews, item 7 has none."""
    rows = [(user, 0, 1 + user % 5) for user in range(300)]
    rows += [(user, 1 + user % 6, 5) for user in range(300)] + [(user, 8 + i, 1 + i % 5) for user in (0, 1) for i in range(30)]
    return spark.createDataFrame(rows, "user_idx int, item_idx int, rating int").cache()


def test_active_reviewers_and_shared_items_change_nothing(train, monkeypatch):
    scores = []
    for few in (1000, 1):
        monkeypatch.setattr(alternating, "FEW", few)
        model = als.fit_als(train, rank=4, max_iter=3)
        users, items = _factors(model.userFactors), _factors(model.itemFactors)
        assert set(users) == set(range(300)) and set(items) == set(range(38)) - {7}
        scores.append(np.array([users[u] for u in range(300)]) @ np.array([items[i] for i in sorted(items)]).T)
    assert scores[0] == pytest.approx(scores[1], abs=1e-4)


def test_each_reviewers_factor_solves_their_least_squares(train):
    model = als.fit_als(train, rank=4, max_iter=2)
    users, items = _factors(model.userFactors), _factors(model.itemFactors)
    y = np.array([items.get(i, np.zeros(4)) for i in range(38)])
    for user in (0, 2, 299):
        weight, liked, n = np.ones(38), np.zeros(38), 0
        for row in train.where(f"user_idx = {user}").collect():
            weight[row.item_idx], liked[row.item_idx], n = 1 + 10 * row.rating, 1, n + 1
        want = np.linalg.solve(y.T @ (weight[:, None] * y) + 0.1 * n * np.eye(4), y.T @ (weight * liked))
        assert users[user] == pytest.approx(want, abs=1e-4)


def test_no_factor_is_shuffled(train, capsys):
    als.fit_als(train, rank=4, max_iter=1).userFactors.explain()
    plan = capsys.readouterr().out
    assert plan.index("MapInArrow") < plan.index("Exchange")  # printed from the last step to the first
