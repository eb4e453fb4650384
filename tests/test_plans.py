"""Physical plans stay scalable: no cross products, no Python rows, partial aggregation."""

from __future__ import annotations

from reviewlens.operators.interactions import build_interactions
from reviewlens.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_and_user_features_aggregate_partially(spark, data_root):
    plan = _plan(build_interactions(queries._reviews(spark, f"{data_root}/sf0.01")))
    assert "partial_min" in plan
    assert "partial_mode" in plan
    assert "Window" not in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_scan_prunes_columns(spark, data_root):
    df = queries.raw_rating_counts(spark, f"{data_root}/sf0.01")
    plan = _plan(df)
    assert "review_text" not in plan
