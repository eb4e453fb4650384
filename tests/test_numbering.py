"""Range-partitioned row numbering equals row_number() over a window."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewlens.operators.numbering import number_rows
from reviewlens.testing import spark_rows


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        # One group holds a third of the rows; NULL is a group of its own.
        group = "hot" if i % 3 == 0 else rng.choice(["a", "b", "c", None, f"g{rng.randint(0, 40)}"])
        out.append((group, rng.randint(0, 5), f"id{i:05d}"))
    return out


def test_matches_window_row_number(spark):
    df = spark.createDataFrame(_rows(7, 3000), "g string, score int, id string")
    order = [F.col("score").desc(), F.col("id").asc()]
    ours = number_rows(df, order, within=["g"], name="rn", num_partitions=7)
    window = Window.partitionBy("g").orderBy(*order)
    brute = df.withColumn("rn", F.row_number().over(window).cast("long"))
    assert spark_rows(ours) == spark_rows(brute)


def test_global_numbering_is_dense(spark):
    df = spark.createDataFrame(_rows(3, 1000), "g string, score int, id string")
    ours = number_rows(df, [F.col("id").asc()], name="rn", num_partitions=5)
    got = sorted((r.id, r.rn) for r in ours.collect())
    assert got == [(f"id{i:05d}", i + 1) for i in range(1000)]


def test_empty_input(spark):
    df = spark.createDataFrame([], "g string, score int, id string")
    assert number_rows(df, [F.col("id").asc()], within=["g"]).count() == 0

GROUPS = st.one_of(st.none(), st.sampled_from(["a", "b", "hot", "é", ""]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(GROUPS, st.integers(-3, 3), st.integers(0, 10_000)), max_size=60, unique_by=lambda r: r[2]),
    parts=st.integers(1, 6),
)
def test_numbering_property(spark, rows, parts):
    df = spark.createDataFrame([(g, s, f"id{i:05d}") for g, s, i in rows], "g string, score int, id string")
    order = [F.col("score").desc(), F.col("id").asc()]
    ours = number_rows(df, order, within=["g"], name="rn", num_partitions=parts)
    brute = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("long"))
    assert spark_rows(ours) == spark_rows(brute)


def test_recency_splits_hot_reviewers(spark):
    from reviewlens.operators.split import with_recency

    rng = random.Random(5)
    rows = []
    for user, n in (("busy", 40), ("calm", 3), ("mid", 7)):
        for j in range(n):
            rows.append((user, f"P{rng.randint(0, 10**6):07d}-{j}", f"2023-0{1 + j % 9}-1{j % 9}", n))
    df = spark.createDataFrame(rows, "author_id string, product_id string, d string, user_review_count long")
    df = df.withColumn("review_date", F.to_date("d")).drop("d")
    order = [F.col("review_date").desc(), F.col("product_id").asc()]
    brute = df.withColumn("recency", F.row_number().over(Window.partitionBy("author_id").orderBy(*order)))
    for threshold in (5, 1000):
        assert spark_rows(with_recency(df, hot_rows=threshold)) == spark_rows(brute)
