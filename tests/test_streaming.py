"""Feed streams give the same tables whatever the micro-batches and restarts."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewlens.columns import FEED_SCHEMA
from reviewlens.plans.reference_sql import REFERENCE_SQL
from reviewlens.store import Store
from reviewlens.streaming import jobs
from reviewlens.streaming.feed import read_feed_stream
from reviewlens.streaming.queries import hourly_counts_from_landing
from reviewlens.testing import duckdb_rows, first_difference, spark_rows

PARTS = 4


@pytest.fixture(scope="module")
def sliced(spark, data_root):
    """The odd feed cut into arrival-ordered slices of received_at."""
    feed = spark.read.schema(FEED_SCHEMA).parquet(f"{data_root}/odd/review_feed.parquet")
    order = Window.orderBy("received_at", "event_id")
    return feed.withColumn("__slice", F.ntile(PARTS).over(order)).cache()


def _land(sliced, folder: str, parts) -> None:
    for i in parts:
        sliced.filter(F.col("__slice") == i).drop("__slice").coalesce(1).write.mode("append").parquet(folder)


def _expected(data_root: str, name: str):
    return duckdb_rows(REFERENCE_SQL[name], f"{data_root}/odd")[1]


def _ingest(spark, store, landing, per_trigger=1):
    generation = jobs.feed_generation(spark, store, landing)
    jobs.ingest_feed(spark, store, read_feed_stream(spark, landing, per_trigger), generation=generation)


def _assert_all(spark, store, data_root, interactions):
    """Every table derived from the feed is what the whole feed gives."""
    reviews = jobs.feed_reviews(spark, store)
    tables = {
        "stream_feed_ingest": reviews,
        "stream_rejected_events": jobs.feed_quarantine(spark, store),
        "stream_interactions_upsert": jobs.merged_interactions(spark, store, interactions),
        "stream_daily_product_counts": jobs.daily_product_counts(reviews),
        "stream_segment_top_products": jobs.segment_top_products(reviews),
        "stream_reviewer_sessions": jobs.reviewer_sessions(spark, store),
    }
    for name, table in tables.items():
        assert first_difference(spark_rows(table), _expected(data_root, name)) is None, name


@pytest.fixture(scope="module")
def interactions(spark, data_root):
    from reviewlens.plans import queries

    return queries._interactions(spark, f"{data_root}/odd")


@pytest.mark.parametrize("order", [(1, 2, 3, 4), (4, 3, 2, 1)], ids=["oldest first", "newest first"])
def test_arrival_order_and_restarts_change_nothing(spark, data_root, sliced, scratch_dir, interactions, order):
    landing, store = scratch_dir + "/landing", Store(spark, scratch_dir + "/store")
    _land(sliced, landing, order[:2])
    _ingest(spark, store, landing)
    jobs.merged_interactions(spark, store, interactions)
    # More files land, and the stream and the merge go on from where they were.
    _land(sliced, landing, order[2:])
    _ingest(spark, store, landing)
    _assert_all(spark, store, data_root, interactions)


def test_replaced_file_is_new_input(spark, data_root, sliced, scratch_dir, interactions):
    parts = [scratch_dir + "/part", scratch_dir + "/whole"]
    _land(sliced, parts[0], [2])
    _land(sliced, parts[1], [1])
    for i in (2, 3, 4):
        _land(sliced, parts[1], [i])
    spark.read.parquet(parts[1]).coalesce(1).write.parquet(parts[1] + "-one")
    os.mkdir(scratch_dir + "/feed")
    feed, store = scratch_dir + "/feed/feed.parquet", Store(spark, scratch_dir + "/store")
    shutil.copy(glob.glob(parts[0] + "/*.parquet")[0], feed)
    _ingest(spark, store, feed)
    assert jobs.feed_reviews(spark, store).count() < len(_expected(data_root, "stream_feed_ingest"))
    shutil.copy(glob.glob(parts[1] + "-one/*.parquet")[0], feed)
    _ingest(spark, store, feed)
    _assert_all(spark, store, data_root, interactions)


def test_rerun_applies_nothing_twice(spark, data_root, scratch_dir):
    store = Store(spark, scratch_dir + "/store")
    feed = f"{data_root}/odd/review_feed.parquet"
    _ingest(spark, store, feed)
    before = spark_rows(jobs.feed_reviews(spark, store))
    _ingest(spark, store, feed)
    assert spark_rows(jobs.feed_reviews(spark, store)) == before


def test_upsert_matches_reference(spark, data_root):
    from reviewlens.streaming import queries

    got = spark_rows(queries.stream_interactions_upsert(spark, f"{data_root}/odd"))
    assert first_difference(got, _expected(data_root, "stream_interactions_upsert")) is None


def test_hours_close_once_and_files_follow_the_rows(spark, scratch_dir):
    """Made-up events in three deliveries; the session asks for many more partitions than they need."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "100")
    landing, store = scratch_dir + "/landing", Store(session, scratch_dir + "/store")
    deliveries = [
        [(1, "A", 5, "2023-04-01 10:05:00"), (2, "A", 4, "2023-04-01 10:59:00"), (3, "B", 0, "2023-04-20 00:00:00")],
        # Event 1 comes again; 5 lets the hours of 1 April close after this delivery, so that 4 still counts.
        [(1, "A", 5, "2023-04-01 10:05:00"), (4, "A", 3, "2023-04-01 10:30:00"), (5, "B", 5, "2023-04-03 11:00:00")],
        [(6, "A", 3, "2023-04-01 10:40:00"), (7, "B", 1, "2023-04-03 11:59:59"), (8, "C", 1, "2023-04-05 12:00:00")],
    ]
    seen = []
    for events in deliveries:
        rows = session.createDataFrame(events, "event_id long, product_id string, rating int, time string")
        rows = rows.withColumn("review_time", F.to_timestamp("time"))
        rows.select(*[F.col(c.name).cast(c.dataType) if c.name in rows.columns else F.lit(None).cast(c.dataType).alias(c.name) for c in FEED_SCHEMA]).coalesce(1).write.mode("append").parquet(landing)
        counts = hourly_counts_from_landing(session, landing, store)
        seen.append(sorted((r.product_id, str(r.window_start), r.n_reviews) for r in counts.collect()))
    april_first = ("A", "2023-04-01 10:00:00", 3)
    assert seen == [[], [april_first], [april_first, ("B", "2023-04-03 11:00:00", 2)]]
    assert sum(len(files) for _, _, files in os.walk(store.root)) < 100
