"""Weighted samples: exact sizes, repeatable, and with the chances of successive draws."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from reviewlens.operators.sampling import weighted_sample

WEIGHTS = [1, 1, 2, 3, 5, 8, 20]


def _chances(weights: list[int], size: int) -> list[float]:
    """Chance of each row to be among the first ``size``, picked one after another by weight."""
    chance = [0.0] * len(weights)

    def draw(left: frozenset, p: float, size: int) -> None:
        total = sum(weights[i] for i in left)
        for i in left:
            own = p * weights[i] / total
            chance[i] += own
            if size > 1:
                draw(left - {i}, own, size - 1)

    draw(frozenset(range(len(weights))), 1.0, size)
    return chance


def test_chances_over_a_thousand_seeds(spark):
    rows = spark.createDataFrame([(f"r{i}", w) for i, w in enumerate(WEIGHTS)], "id string, weight long")
    seeds = spark.range(1000).select(F.col("id").cast("int").alias("seed"))
    drawn = weighted_sample(seeds.crossJoin(rows), "id", "weight", 3, ["seed"], F.col("seed"))
    count = Counter(r.id for r in drawn.collect())
    assert sum(count.values()) == 3000
    assert all(abs(count[f"r{i}"] / 1000 - p) < 0.05 for i, p in enumerate(_chances(WEIGHTS, 3)))


def test_sizes_and_repeats(spark):
    rows = spark.range(900).select(
        F.concat(F.lit("u"), "id").alias("id"), (F.col("id") % 7 + 1).alias("weight"),
        F.when(F.col("id") < 500, "dry").when(F.col("id") < 520, "oily").alias("segment"),
    )
    draw = lambda df, seed: {(r.segment, r.id) for r in weighted_sample(df, "id", "weight", 50, ["segment"], seed).collect()}
    first = draw(rows, 42)
    assert Counter(segment for segment, _ in first) == {"dry": 50, "oily": 20, None: 50}
    assert draw(rows.repartition(7, "weight"), 42) == first
    assert draw(rows, 43) != first
    plan = weighted_sample(rows, "id", "weight", 50, ["segment"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2  # tasks pass on their own first rows only
