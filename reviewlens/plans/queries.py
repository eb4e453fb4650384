"""Named queries over a folder of raw export tables.

Each query takes a session and the folder holding ``review_rows``,
``product_catalog`` and ``review_feed``, or the CSV exports, and returns a
DataFrame. Queries that
describe a stage of the pipeline run that stage and replace its stored
tables; queries that need an earlier stage's outputs (the split, the model)
make sure those exist in the store for the same inputs, running the stage if
it has not run yet. Summaries read the stored reviews, products or
interactions, so the raw lines are parsed and deduplicated once per input,
not once per query.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.columns import (
    DEFAULT_CUTOFF,
    ITEM,
    ITEM_IDX,
    METHOD_ALS,
    METHOD_GLOBAL,
    METHOD_SEGMENT,
    N_CANDIDATES,
    RATING,
    SEGMENT,
    TOP_K,
    USER,
    USER_IDX,
    USER_SEGMENT,
)
from reviewlens.operators import als as als_ops
from reviewlens.operators import profiling, reports, sketches, stats
from reviewlens.operators.affinity import also_reviewed, next_items
from reviewlens.operators.clean import (
    catalog_duplicate_ids as duplicate_listings,
    ingest_reviews as clean_reviews,
    review_field_profile,
)
from reviewlens.operators.complaints import complaint_words as words_against
from reviewlens.operators.encoding import decode_ids, dictionaries
from reviewlens.operators import history, ingredients
from reviewlens.operators.explain import explain
from reviewlens.operators.interactions import keep_latest, repeated_reviews
from reviewlens.operators.reach import monthly_reach, reach_by_period
from reviewlens.operators.sampling import weighted_sample
from reviewlens.operators.search import build_index, search
from reviewlens.operators.shifts import rating_periods
from reviewlens.operators.split import split_by_cutoff
from reviewlens.plans import jobs
from reviewlens.plans.pipeline import require, run_pipeline
from reviewlens.sources.csv import read_csv_shards, write_csv_shards
from reviewlens.sources.raw import RawInputs, read_raw_catalog, read_raw_reviews
from reviewlens.store import Store, path_exists

SPLIT_COLUMNS = [
    "author_id",
    "product_id",
    "rating",
    "is_recommended",
    "review_date",
    "skin_type",
    "skin_tone",
    "user_review_count",
    "user_skin_type",
    "recency",
    "user_idx",
    "item_idx",
    "split",
]


def _inputs(spark: SparkSession, data_dir: str) -> RawInputs:
    """Raw inputs of a folder: its tables, or its CSV exports where it has no tables."""
    tables = RawInputs.from_folder(data_dir)
    return tables if path_exists(spark, tables.reviews[0]) else RawInputs.from_folder(data_dir, "csv")


def workspace(spark: SparkSession, data_dir: str) -> tuple[RawInputs, Store]:
    """Raw inputs of a folder and the store kept for them."""
    inputs = _inputs(spark, data_dir)
    label = os.path.basename(data_dir.rstrip("/")) or "data"
    return inputs, Store.for_inputs(spark, inputs.all_paths(), label)


def _stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A stored pipeline table for the folder, written first if missing."""
    inputs, store = workspace(spark, data_dir)
    require(spark, store, inputs, table)
    return store.read(table)


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reviews of a folder, from the stored reviews table."""
    return _stored(spark, data_dir, jobs.REVIEWS)


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed products of a folder, from the stored products table."""
    return _stored(spark, data_dir, jobs.PRODUCTS)


def _interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions of a folder, from the stored interactions table."""
    return _stored(spark, data_dir, jobs.INTERACTIONS)


# ---------------------------------------------------------------- ingest


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review rows; replaces the stored reviews table and its ingest audit."""
    inputs, store = workspace(spark, data_dir)
    reviews = jobs.ingest_reviews_step(spark, store, inputs)
    jobs.audit_step(spark, store, inputs, reviews, _products(spark, data_dir))
    return reviews


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog listings, none dropped; replaces the stored products table."""
    inputs, store = workspace(spark, data_dir)
    return jobs.ingest_catalog_step(spark, store, inputs)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review lines, clean review rows and catalog rows."""
    inputs = _inputs(spark, data_dir)
    raw = read_raw_reviews(spark, inputs)
    return profiling.ingest_audit(raw, clean_reviews(raw), read_raw_catalog(spark, inputs))


def raw_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews per rating value, before deduplication."""
    return profiling.value_counts(_reviews(spark, data_dir), RATING)


def raw_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reviews per review-level skin type, NULL its own group, before deduplication."""
    return profiling.value_counts(_reviews(spark, data_dir), SEGMENT)


def rejected_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines dropped by ingest with the first failing check; replaces the quarantine table."""
    inputs, store = workspace(spark, data_dir)
    return jobs.quarantine_step(spark, store, inputs)


def raw_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unreadable and out-of-range counts of rating, flag and date text."""
    return review_field_profile(read_raw_reviews(spark, _inputs(spark, data_dir)))


def catalog_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids listed more than once, with their listing and distinct-price counts."""
    return duplicate_listings(_products(spark, data_dir))


def csv_roundtrip_reviews(spark: SparkSession, data_dir: str, min_shards: int = 4) -> DataFrame:
    """Raw review lines written as header CSV shards and read back as one table."""
    inputs, store = workspace(spark, data_dir)
    raw = read_raw_reviews(spark, inputs)
    folder = store.path("exports/review_shards")
    write_csv_shards(raw, folder, min_shards)
    back = read_csv_shards(spark, [folder], tuple(raw.columns))
    return back.select(*raw.columns)


# ---------------------------------------------------------------- features


def build_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest review per (reviewer, product) with reviewer features; replaces the stored table."""
    inputs, store = workspace(spark, data_dir)
    require(spark, store, inputs, jobs.REVIEWS)
    return jobs.interactions_step(store)


def build_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewed product statistics with catalog listings; replaces the stored table."""
    inputs, store = workspace(spark, data_dir)
    require(spark, store, inputs, jobs.INTERACTIONS)
    require(spark, store, inputs, jobs.PRODUCTS)
    return jobs.product_features_step(store)


def build_segment_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (segment, product) statistics and popularity rank; replaces the stored table."""
    inputs, store = workspace(spark, data_dir)
    require(spark, store, inputs, jobs.INTERACTIONS)
    return jobs.segment_stats_step(store)


def interaction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions, distinct reviewers and distinct reviewed products after deduplication."""
    return profiling.interaction_audit(_interactions(spark, data_dir))


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers per activity bucket ('1', '2', '3-4', '5-9', '10+') of their interaction count."""
    return profiling.activity_counts(_interactions(spark, data_dir))


def user_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions per reviewer segment, reviewers without one as their own group."""
    return profiling.value_counts(_interactions(spark, data_dir), USER_SEGMENT, "n_interactions")


def segment_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three most reviewed products per segment with catalog brand and name; unlisted products drop out."""
    segments = _stored(spark, data_dir, jobs.SEGMENT_STATS)
    return profiling.segment_leaders(segments, _products(spark, data_dir))


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What deduplication removed: reviews, interactions, repeated pairs and exact repeats."""
    return profiling.dedup_audit(_reviews(spark, data_dir))


def orphan_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed products no catalog listing carries, with their interactions and reviewers."""
    return stats.orphan_products(_interactions(spark, data_dir), _products(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reviewer: activity, segment, bucket, first and last review day, mean rating."""
    return reports.user_profiles(_interactions(spark, data_dir))


def product_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: interactions at each star from 1 to 5, and outside that range."""
    return stats.rating_histogram(_interactions(spark, data_dir))


def monthly_trend_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions and mean rating per calendar month and reviewer segment."""
    return reports.monthly_trend_by_segment(_interactions(spark, data_dir))


def monthly_active_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct reviewers and products per calendar month."""
    return reports.monthly_active(_interactions(spark, data_dir))


# ---------------------------------------------------------------- reports


def report_top_products_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most reviewed products per segment with catalog details and the segment's figures."""
    segments = _stored(spark, data_dir, jobs.SEGMENT_STATS)
    return reports.top_items_by_segment(segments, _stored(spark, data_dir, jobs.PRODUCT_FEATURES))


def report_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions and mean rating per calendar month."""
    return reports.monthly_trend(_interactions(spark, data_dir))


def report_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interactions per star rating after deduplication."""
    return reports.rating_distribution(_interactions(spark, data_dir))


def report_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers per activity bucket with the smallest count seen in it as sort key."""
    return reports.activity_distribution(_interactions(spark, data_dir))


def report_product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per product-features row: catalog details and review statistics."""
    return reports.item_summary(_stored(spark, data_dir, jobs.PRODUCT_FEATURES))


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five reports from the stored tables; one row per report with its row count."""
    inputs, store = workspace(spark, data_dir)
    for table in (jobs.INTERACTIONS, jobs.PRODUCT_FEATURES, jobs.SEGMENT_STATS):
        require(spark, store, inputs, table)
    return jobs.export_stage(spark, store)


# ---------------------------------------------------------------- approximate


def approx_distinct_reviewers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per month (HyperLogLog++), for the full history."""
    return sketches.approx_distinct_reviewers_by_month(_interactions(spark, data_dir))


def approx_median_rating_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median rating per product with its exact interaction count."""
    return sketches.approx_median_rating(_interactions(spark, data_dir))


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of reviews per reviewer, and the maximum."""
    return sketches.approx_activity_quantiles(_interactions(spark, data_dir))


def approx_product_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavily reviewed products and their counts in one bounded-memory pass."""
    return sketches.heavy_hitters(_interactions(spark, data_dir), ITEM)


# ---------------------------------------------------------------- split


def split_leave_last_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test rows with dense indices; replaces the stored train and test tables."""
    inputs, store = workspace(spark, data_dir)
    require(spark, store, inputs, jobs.INTERACTIONS)
    return jobs.split_step(store).select(*SPLIT_COLUMNS)


def id_index_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer and product dictionaries stored beside the model."""
    inputs, store = workspace(spark, data_dir)
    require(spark, store, inputs, jobs.SPLITS)
    return dictionaries(store.read(jobs.USER_IDS), store.read(jobs.ITEM_IDS))


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test sizes, test rows without a segment and test items never seen in train."""
    inputs, store = workspace(spark, data_dir)
    require(spark, store, inputs, jobs.SPLITS)
    return profiling.split_audit(jobs.read_split(store))


def split_by_cutoff_date(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Global time split: train before the cutoff, test each returning reviewer's first later interaction."""
    return split_by_cutoff(_interactions(spark, data_dir), cutoff)


def _split_store(spark: SparkSession, data_dir: str, table: str = jobs.SPLITS) -> Store:
    """The store for these inputs, with ``table`` (the split or the model) present."""
    inputs, store = workspace(spark, data_dir)
    require(spark, store, inputs, table)
    return store


# ---------------------------------------------------------------- baselines


# ---------------------------------------------------------------- model


def train_als_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the factor model on the stored train rows; its factor vectors."""
    store = _split_store(spark, data_dir)
    jobs.train_step(store)
    return als_ops.factor_table(jobs.load_model(spark, store))


def als_model_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved factor model loaded through a new session."""
    store = _split_store(spark, data_dir, jobs.MODEL)
    return als_ops.factor_table(jobs.load_model(spark.newSession(), store))


def recs_als_test_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 unseen items per test user from the saved model's 100 best candidates."""
    store = _split_store(spark, data_dir, jobs.MODEL)
    model = jobs.load_model(spark, store)
    return als_ops.recommend_als(model, jobs.read_test(store), jobs.read_train(store))


def evaluate_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation job: three methods scored, results table and CSV report replaced."""
    store = _split_store(spark, data_dir, jobs.MODEL)
    return jobs.evaluate_stage(spark, store)


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best unseen products for every reviewer the model knows; replaces the stored table."""
    store = _split_store(spark, data_dir, jobs.MODEL)
    model = jobs.load_model(spark, store)
    recs = als_ops.recommend_all_unseen(model, jobs.read_train(store), TOP_K)
    decoded = decode_ids(recs, store.read(jobs.USER_IDS), store.read(jobs.ITEM_IDS))
    out = decoded.select(USER, "rank", ITEM, "score")
    return store.write(out, jobs.RECOMMENDATIONS)


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole pipeline, resuming from the first stage with missing outputs; its manifest."""
    inputs, store = workspace(spark, data_dir)
    return run_pipeline(spark, inputs, store, resume=True)


# ---------------------------------------------------------------- further analyses


def segment_product_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and product: segment share, overall share and their ratio (lift)."""
    return stats.segment_lift(_interactions(spark, data_dir))


def repeat_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of a product the reviewer already reviewed on an earlier day, with the rating change."""
    return repeated_reviews(_reviews(spark, data_dir))


def also_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the 10 products that most share its reviewers."""
    return also_reviewed(_interactions(spark, data_dir))


BACKTEST_CUTOFFS = ("2020-01-01", "2021-01-01", "2022-01-01")


def tune_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each setting's recall and NDCG on held-out train reviews; the best setting's model is saved apart."""
    return jobs.tune_step(_split_store(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review with what was known of its product and reviewer before its day."""
    inputs, store = workspace(spark, data_dir)
    require(spark, store, inputs, jobs.REVIEWS)
    daily = store.write(keep_latest(store.read(jobs.REVIEWS), by_day=True), "daily_reviews")
    return history.point_in_time_features(daily)


def next_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the 10 products its reviewers most often review within the following week."""
    return next_items(_interactions(spark, data_dir))


def category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated different reviewers per category and month, year or all time, from stored monthly sketches."""
    inputs, store = workspace(spark, data_dir)
    for table in (jobs.INTERACTIONS, jobs.PRODUCTS):
        require(spark, store, inputs, table)
    return reach_by_period(store.write(monthly_reach(store.read(jobs.INTERACTIONS), store.read(jobs.PRODUCTS)), "category_reach"))


def sample_test_panel(spark: SparkSession, data_dir: str, size: int = 200, seed: int = 42) -> DataFrame:
    """Exactly 200 reviewers of each skin type (all, if fewer), active ones with a higher chance."""
    profiles = user_profiles(spark, data_dir).select(USER, USER_SEGMENT, "n_reviews")
    return weighted_sample(profiles, USER, "n_reviews", size, [USER_SEGMENT], seed)


def rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's periods of steady ratings; a new period starts where they lastingly changed."""
    return rating_periods(_interactions(spark, data_dir))


def search_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 review texts that best match each brand name, from a stored search index."""
    inputs, store = workspace(spark, data_dir)
    if not store.has("review_index/words"):
        build_index(read_raw_reviews(spark, inputs), "review_text", store, "review_index")
    found = search(store, "review_index", read_raw_catalog(spark, inputs), "brand_name")
    return found.withColumnRenamed("text", "review_text")


def ingredient_ratings_by_skin_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per skin type and ingredient: mean rating of products with it, against all others that it reviews."""
    catalog = read_raw_catalog(spark, _inputs(spark, data_dir))
    return ingredients.ratings_by_ingredient(_interactions(spark, data_dir), catalog)


def cheaper_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the 10 cheaper products of its category with the likest ingredients."""
    catalog = read_raw_catalog(spark, _inputs(spark, data_dir))
    return ingredients.cheaper_alternatives(catalog, _products(spark, data_dir))


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the 10 words most typical of reviews that don't recommend it."""
    return words_against(read_raw_reviews(spark, _inputs(spark, data_dir)))


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every served recommendation with the reviewer's own product that contributed most to its score."""
    recommended = recommend_all_users(spark, data_dir)
    store = _split_store(spark, data_dir, jobs.MODEL)
    items = store.read(jobs.ITEM_IDS).select(F.col("id").alias(ITEM), F.col("idx").alias("id"))
    factors = jobs.load_model(spark, store).itemFactors.join(items, "id").drop("id")
    return explain(recommended, jobs.read_train(store), factors)
