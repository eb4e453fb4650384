"""Named streaming queries over a folder of raw export tables.

Each query runs its streaming job over the ``review_feed`` available in the
folder (resuming from the job's checkpoint in the store, so a second call
processes nothing twice) and returns the table the job keeps current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.columns import ITEM, ITEM_IDX, RATING, USER, USER_IDX
from reviewlens.operators.als import recommend_all_unseen
from reviewlens.operators.encoding import decode_ids, encode_ids, id_dictionary
from reviewlens.operators.figures import changed_figures
from reviewlens.operators.fold_in import Factors, fold_in
from reviewlens.operators.interactions import user_features, with_user_features
from reviewlens.operators.stats import enrich_items, item_stats
from reviewlens.plans import jobs as batch_jobs
from reviewlens.plans.pipeline import require
from reviewlens.plans.promotion import parted, promote_step
from reviewlens.plans.queries import workspace
from reviewlens.store import Store
from reviewlens.streaming import jobs
from reviewlens.streaming.feed import read_feed_stream

REFRESHED_FEATURES = "product_features_refreshed"


def _ingested(spark: SparkSession, data_dir: str, needs: str | None = None) -> Store:
    """The folder's store once all of its feed is ingested and the table ``needs`` exists."""
    inputs, store = workspace(spark, data_dir)
    if needs:
        require(spark, store, inputs, needs)
    path = inputs.feed[0]
    generation = jobs.feed_generation(spark, store, path)
    jobs.ingest_feed(spark, store, read_feed_stream(spark, path), generation=generation)
    return store


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid feed events appended to the stored events."""
    return jobs.feed_reviews(spark, _ingested(spark, data_dir))


def stream_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct feed events that cannot become reviews, with the reason."""
    return jobs.feed_quarantine(spark, _ingested(spark, data_dir))


def stream_interactions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored interactions with every accepted feed review merged in."""
    store = _ingested(spark, data_dir, batch_jobs.INTERACTIONS)
    return jobs.merged_interactions(spark, store, store.read(batch_jobs.INTERACTIONS))


def refresh_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product statistics over the merged interactions; replaces the stored statistics."""
    store = _ingested(spark, data_dir, batch_jobs.INTERACTIONS)
    merged = jobs.merged_interactions(spark, store, store.read(batch_jobs.INTERACTIONS))
    return store.write(item_stats(merged), REFRESHED_FEATURES)


def stream_daily_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean rating of feed reviews per product and UTC day."""
    return jobs.daily_product_counts(jobs.feed_reviews(spark, _ingested(spark, data_dir)))


def stream_segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current top 10 products per skin type by distinct feed events."""
    return jobs.segment_top_products(jobs.feed_reviews(spark, _ingested(spark, data_dir)))


def stream_new_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed reviewers with no review in the exported files, with first review time and events."""
    store = _ingested(spark, data_dir, batch_jobs.REVIEWS)
    return jobs.new_reviewers(jobs.feed_reviews(spark, store), store.read(batch_jobs.REVIEWS))


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reviewer's feed reviews grouped into sittings, current with the feed."""
    return jobs.reviewer_sessions(spark, _ingested(spark, data_dir))


def recommend_new_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen products for each reviewer who is new in the feed, by the saved model's item factors."""
    store = _ingested(spark, data_dir, batch_jobs.MODEL)
    new = jobs.new_reviewers(jobs.feed_reviews(spark, store), store.read(batch_jobs.REVIEWS))
    merged = jobs.merged_interactions(spark, store, store.read(batch_jobs.INTERACTIONS))
    rows = merged.join(new, USER, "left_semi").select(USER, ITEM, RATING)
    users = store.write(id_dictionary(rows, USER), "folded_in/ids")
    items = store.read(batch_jobs.ITEM_IDS)
    rows = store.write(encode_ids(rows, users, items).select(USER_IDX, ITEM_IDX, RATING), "folded_in/reviews")
    known = batch_jobs.load_model(spark, store).itemFactors
    factors = Factors(store.write(fold_in(known, rows), "folded_in/factors"), known)
    return decode_ids(recommend_all_unseen(factors, rows), users, items).select(USER, "rank", ITEM, "score")


def promote_factor_model(spark: SparkSession, data_dir: str, cutoff: str = "2023-06-01") -> DataFrame:
    """Scores of the saved model and of one that also learned from the feed before a day, on reviews since.

    The new model is served from then on if its NDCG is higher.
    """
    store = _ingested(spark, data_dir, batch_jobs.MODEL)
    early, later = parted(jobs.feed_reviews(spark, store), cutoff)
    return promote_step(store, jobs.merge_reviews(store.read(batch_jobs.INTERACTIONS), early), later)


def refresh_reports_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published count or mean that the feed's reviews change; replaces the five reports.

    Activity and skin type are worked out again for reviewers in the feed
    alone, and so are the changes. All other rows are taken over as they are.
    """
    store = _ingested(spark, data_dir, batch_jobs.INTERACTIONS)
    require(spark, store, workspace(spark, data_dir)[0], batch_jobs.PRODUCTS)
    before = store.read(batch_jobs.INTERACTIONS)
    touched = store.write(jobs.feed_reviews(spark, store).select(USER).distinct(), "refreshed/reviewers")
    merged = jobs.merged_interactions(spark, store, before).drop("source")
    rows = store.write(merged.join(touched, USER, "left_semi"), "refreshed/rows")
    features = store.write(user_features(rows), "refreshed/user_features")
    renewed = store.write(with_user_features(rows, features), "refreshed/renewed")

    state = Store(spark, store.path("refreshed/tables"))
    after = state.write(before.join(touched, USER, "left_anti").unionByName(renewed), batch_jobs.INTERACTIONS)
    state.write(enrich_items(item_stats(after), store.read(batch_jobs.PRODUCTS)), batch_jobs.PRODUCT_FEATURES)
    batch_jobs.segment_stats_step(state)
    batch_jobs.write_reports(store, state)
    return changed_figures(before, before.join(touched, USER, "left_semi"), renewed)


def hourly_counts_from_landing(spark: SparkSession, landing: str, store: Store, delay: str = "2 days") -> DataFrame:
    """Hourly counts per product over the feed files that have landed in a folder so far.

    Call it after each delivery. Hours that ended ``delay`` before the latest
    review time are then final: they are written once, and later events of
    theirs are dropped.
    """
    jobs.hourly_counts_with_watermark(spark, store, read_feed_stream(spark, landing), delay)
    return jobs.read_hourly_counts(spark, store)
