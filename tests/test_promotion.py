"""Promotion of a newer factor model, and reports brought up to date with the feed."""

from __future__ import annotations

import datetime

from reviewlens.plans import jobs
from reviewlens.plans import promotion
from reviewlens.plans.pipeline import first_missing_stage
from reviewlens.plans.queries import run_end_to_end, workspace
from reviewlens.sources.csv import read_report
from reviewlens.store import SAVED_MODEL, Store
from reviewlens.streaming import jobs as feed_jobs
from reviewlens.streaming.queries import promote_factor_model, refresh_reports_from_feed
from reviewlens.testing import spark_rows


def test_first_product_without_a_past_row_is_tested(spark):
    day = datetime.datetime(2023, 6, 2)
    rows = [("a", "p1", day, 1), ("a", "p3", day, 3), ("a", "p2", day, 2), ("b", "p1", day, 4)]
    reviews = spark.createDataFrame(rows, "author_id string, product_id string, review_time timestamp, event_id long")
    past = spark.createDataFrame([("a", "p1"), ("b", "p1")], "author_id string, product_id string")
    assert [tuple(r) for r in promotion.first_new_products(reviews, past).collect()] == [("a", "p2")]


def test_the_better_model_is_served_and_the_default_stays(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = {r.model: r for r in promote_factor_model(spark, folder).collect()}
    _, store = workspace(spark, folder)
    default = store.current(jobs.MODEL, SAVED_MODEL)
    wins = (rows["new"].ndcg_at_10 or 0) > (rows["current"].ndcg_at_10 or 0)
    assert (rows["new"].is_served, rows["current"].is_served) == (wins, not wins)
    assert rows["new"].n_test == rows["current"].n_test == store.read(promotion.TEST).count() > 0
    past, test = store.read(promotion.PAST), store.read(promotion.TEST)
    assert past.join(test, ["author_id", "product_id"], "left_semi").isEmpty()
    model, users, items = promotion.served_model(spark, store)
    assert users.count() == (past.select("author_id").distinct().count() if wins else store.read(jobs.USER_IDS).count())
    assert model.itemFactors.join(items, model.itemFactors.id == items.idx, "left_anti").isEmpty()
    assert store.current(jobs.MODEL, SAVED_MODEL) == default


def test_reports_follow_the_feed_until_the_pipeline_runs_again(spark, data_root):
    folder = f"{data_root}/sf0.001"
    manifest = spark_rows(run_end_to_end(spark, folder))
    _, store = workspace(spark, folder)
    changed = refresh_reports_from_feed(spark, folder).collect()
    assert spark_rows(refresh_reports_from_feed(spark, folder)) == spark_rows(spark.createDataFrame(changed))
    months = {r.item: r.n_after for r in changed if r.output == "reviews_by_month"}
    written = {r.month: int(r.n_reviews) for r in read_report(spark, jobs.report_path(store, "reviews_by_month")).collect()}
    assert months and {month: written.get(month, 0) for month in months} == months
    sums = {
        output: sum(r.n_after - r.n_before for r in changed if r.output == output)
        for output in ("reviews_by_month", "rating_distribution", "product_summary")
    }
    assert len(set(sums.values())) == 1
    assert first_missing_stage(store) == "export"
    assert spark_rows(run_end_to_end(spark, folder)) == manifest
    assert first_missing_stage(store) is None


def test_a_batch_rewrites_only_the_parts_of_its_reviewers(spark, scratch_dir):
    store = Store(spark, scratch_dir + "/store")
    day = datetime.date(2023, 1, 1)
    interactions = spark.createDataFrame(
        [(str(i), "p", 3, 1.0, day, None, None) for i in range(200)],
        "author_id string, product_id string, rating int, is_recommended double, review_date date, skin_type string, skin_tone string",
    )
    feed_jobs.merged_interactions(spark, store, interactions).count()
    before = store.parts(feed_jobs.MERGED, feed_jobs.PART)
    time = datetime.datetime(2023, 4, 1)
    event = (1, "7", "p", 5, 0.0, None, None, time, time, time.date(), None, time.date())
    folder = f"{store.path(feed_jobs.FEED_EVENTS)}/batch_id=0"
    spark.createDataFrame([event], feed_jobs.EVENT_SCHEMA).write.partitionBy("received_day").parquet(folder)
    merged = {r.author_id: r for r in feed_jobs.merged_interactions(spark, store, interactions).collect()}
    assert len(merged) == 200 and (merged["7"].rating, merged["7"].source, merged["8"].source) == (5, "feed", "files")
    after = store.parts(feed_jobs.MERGED, feed_jobs.PART)
    assert set(after) == set(before) and sum(after[p] != before[p] for p in before) == 1
