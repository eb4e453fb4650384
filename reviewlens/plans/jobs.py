"""The batch stages of the review pipeline, each reading and writing stored tables.

ingest → features → split → train → evaluate → export. Each step replaces
its own tables in a :class:`~reviewlens.store.Store` and reads its inputs
from the tables of the step before, so a stage can run in its own process
and a stopped run can resume from the first stage whose outputs are missing.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.columns import (
    DATE,
    ITEM,
    METHOD_ALS,
    METHOD_GLOBAL,
    METHOD_SEGMENT,
    MIN_REVIEWS,
    REPORT_TOP_N,
    USER,
    USER_IDX,
    USER_SEGMENT,
)
from reviewlens.operators import als as als_ops
from reviewlens.operators.clean import conform_catalog, ingest_reviews, rejected_reviews
from reviewlens.operators.encoding import encode_ids, id_dictionary
from reviewlens.operators.evaluation import compare_methods, hit_positions, ranking_metrics
from reviewlens.operators.interactions import keep_latest, user_features, with_user_features
from reviewlens.operators.profiling import ingest_audit
from reviewlens.operators.recommend import recommend_by_segment, recommend_popular
from reviewlens.operators.reports import (
    TOP_ITEMS_ORDER,
    activity_distribution,
    item_summary,
    item_summary_order,
    monthly_trend,
    rating_distribution,
    top_items_by_segment,
)
from reviewlens.operators.split import leave_last_out, split_by_cutoff
from reviewlens.operators.stats import enrich_items, item_stats, segment_item_stats
from reviewlens.sources.csv import read_report, write_ordered_csv
from reviewlens.sources.raw import RawInputs, read_raw_catalog, read_raw_reviews
from reviewlens.store import SAVED_MODEL, Store

# Stored table names.
REVIEWS = "reviews"
PRODUCTS = "products"
REJECTED = "quarantine/rejected_reviews"
INGEST_AUDIT = "audit/ingest"
NEWEST_REVIEWS = "newest_reviews"
USER_FEATURES = "user_features"
INTERACTIONS = "interactions"
PRODUCT_FEATURES = "product_features"
SEGMENT_STATS = "product_skin_stats"
SPLITS = "splits"
USER_IDS = "model/ids/users"
ITEM_IDS = "model/ids/items"
MODEL = "model/als"
MODEL_RESULTS = "model_results"
RECOMMENDATIONS = "recommendations"
TUNING_SPLIT = "tuning/split"
TUNING_RESULTS = "tuning/results"
TUNED_MODEL = "model/als_tuned"

# Whether the written reports include reviews of the feed.
REPORTS_STATE = "reports_state"

REPORTS = ("top_products_by_skin_type", "reviews_by_month", "rating_distribution", "customer_activity", "product_summary")


def report_path(store: Store, name: str) -> str:
    """Folder of a written report."""
    return store.path(f"reports/{name}")


# ---------------------------------------------------------------- ingest


def ingest_reviews_step(spark: SparkSession, store: Store, inputs: RawInputs) -> DataFrame:
    """Replace the reviews table with the typed, readable review lines."""
    return store.write(ingest_reviews(read_raw_reviews(spark, inputs)), REVIEWS)


def quarantine_step(spark: SparkSession, store: Store, inputs: RawInputs) -> DataFrame:
    """Replace the quarantine table of dropped review lines."""
    return store.write(rejected_reviews(read_raw_reviews(spark, inputs)), REJECTED)


def ingest_catalog_step(spark: SparkSession, store: Store, inputs: RawInputs) -> DataFrame:
    """Replace the products table with typed catalog listings."""
    return store.write(conform_catalog(read_raw_catalog(spark, inputs)), PRODUCTS)


def ingest_stage(spark: SparkSession, store: Store, inputs: RawInputs) -> None:
    """Replace reviews, quarantine and products from the raw exports, and record their counts."""
    reviews = ingest_reviews_step(spark, store, inputs)
    quarantine_step(spark, store, inputs)
    products = ingest_catalog_step(spark, store, inputs)
    audit_step(spark, store, inputs, reviews, products)


def audit_step(spark: SparkSession, store: Store, inputs: RawInputs, reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Replace the ingest audit: raw review lines, clean review rows and catalog rows."""
    counts = ingest_audit(read_raw_reviews(spark, inputs), reviews, products)
    return store.write(counts, INGEST_AUDIT)


# ---------------------------------------------------------------- features


def interactions_step(store: Store) -> DataFrame:
    """Replace the interactions table from the stored reviews."""
    kept = store.write(keep_latest(store.read(REVIEWS)), NEWEST_REVIEWS)
    return store.write(with_user_features(kept, store.write(user_features(kept), USER_FEATURES)), INTERACTIONS)


def product_features_step(store: Store) -> DataFrame:
    """Replace the product features table from interactions and products."""
    stats = item_stats(store.read(INTERACTIONS))
    return store.write(enrich_items(stats, store.read(PRODUCTS)), PRODUCT_FEATURES)


def segment_stats_step(store: Store) -> DataFrame:
    """Replace the per-(segment, product) statistics with ranks."""
    return store.write(segment_item_stats(store.read(INTERACTIONS)), SEGMENT_STATS)


def features_stage(store: Store) -> None:
    """Replace interactions, product features and segment statistics."""
    interactions_step(store)
    product_features_step(store)
    segment_stats_step(store)


# ---------------------------------------------------------------- split


def split_step(store: Store, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Replace the id dictionaries and the train and test tables.

    Train and test are the two partitions of one ``splits`` table, written
    in a single pass; readers prune to the partition they need.
    """
    interactions = store.read(INTERACTIONS)
    users = store.write(id_dictionary(interactions, USER), USER_IDS)
    items = store.write(id_dictionary(interactions, ITEM), ITEM_IDS)
    split = encode_ids(leave_last_out(interactions, min_reviews), users, items)
    return store.write(split, SPLITS, partition_by=["split"])


def read_split(store: Store) -> DataFrame:
    """Train and test rows with their split column."""
    return store.read(SPLITS)


def read_train(store: Store) -> DataFrame:
    """Stored train rows (one partition of the splits table)."""
    return store.read(SPLITS).filter(F.col("split") == "train")


def read_test(store: Store) -> DataFrame:
    """Stored test rows (one partition of the splits table)."""
    return store.read(SPLITS).filter(F.col("split") == "test")


# ---------------------------------------------------------------- train


def train_step(store: Store, name: str = MODEL, **params) -> None:
    """Fit the factor model on the stored train rows and save it as the newest model."""
    model = als_ops.fit_als(read_train(store), **params)
    als_ops.save_model(model, store.new_version(name))


# Settings that tuning compares: every combination of these.
TUNING_GRID = {"rank": (32, 64), "reg": (0.01, 0.1), "alpha": (10.0, 40.0)}


def tuning_split(train: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Train rows with ``part``: 'valid' for each active reviewer's newest one, 'fit' for all others."""
    newest = train.groupBy(USER_IDX).agg(F.count(F.lit(1)).alias("__n"), F.min("recency").alias("__newest"))
    newest = newest.where(F.col("__n") >= min_reviews).drop("__n")
    is_newest = F.coalesce(F.col("recency") == F.col("__newest"), F.lit(False))
    rows = train.join(newest, USER_IDX, "left").withColumn("part", F.when(is_newest, "valid").otherwise("fit"))
    return rows.drop("__newest")


def tune_step(store: Store, grid: dict[str, tuple] = TUNING_GRID, at_once: int = 4) -> DataFrame:
    """Score every combination of settings on held-out train rows, then fit the best on all train rows.

    The main split's test rows take no part. ``at_once`` fits share the
    cluster, which keeps it busy where a single fit would not. The best
    model is saved apart from the default one.
    """
    spark = store.spark
    rows = store.write(tuning_split(read_train(store)), TUNING_SPLIT, partition_by=["part"])
    fitted, valid = rows.where("part = 'fit'"), rows.where("part = 'valid'")
    n_valid = valid.count()

    def score(values: tuple) -> tuple:
        model = als_ops.fit_als(fitted, **dict(zip(grid, values)))
        hits = hit_positions(valid, als_ops.recommend_als(model, valid, fitted), METHOD_ALS)
        found = ranking_metrics(hits).first()
        return *values, n_valid, found and found.recall_at_10, found and found.ndcg_at_10

    with ThreadPool(at_once) as pool:
        scored = pool.map(inheritable_thread_target(spark)(score), product(*grid.values()), chunksize=1)
    best = min(scored, key=lambda row: (-(row[-1] or 0.0), row))
    train_step(store, TUNED_MODEL, **dict(zip(grid, best)))
    schema = "rank int, reg_param double, alpha double, n_valid long, recall_at_10 double, ndcg_at_10 double, is_best boolean"
    return store.write(spark.createDataFrame([(*row, row is best) for row in scored], schema), TUNING_RESULTS)


def load_model(spark: SparkSession, store: Store, name: str = MODEL):
    """The newest completely saved model."""
    snapshot = store.current(name, SAVED_MODEL)
    if snapshot is None:
        raise FileNotFoundError(f"no saved model under {store.root}")
    return als_ops.load_model(spark, snapshot)


# ---------------------------------------------------------------- evaluate


def method_recommendations(spark: SparkSession, store: Store, model=None) -> dict[str, DataFrame]:
    """Top-10 lists of the three recommenders for the stored test users."""
    train, test = read_train(store), read_test(store)
    recs = {
        METHOD_GLOBAL: recommend_popular(test, train),
        METHOD_SEGMENT: recommend_by_segment(test, train),
    }
    if model is not None:
        recs[METHOD_ALS] = als_ops.recommend_als(model, test, train)
    return recs


def evaluate_stage(spark: SparkSession, store: Store) -> DataFrame:
    """Score the saved model and both baselines; replace the results table and report."""
    model = load_model(spark, store)
    test = read_test(store)
    recs = method_recommendations(spark, store, model)
    hits = None
    for method, rec in recs.items():
        part = hit_positions(test, rec, method)
        hits = part if hits is None else hits.unionByName(part)
    results = store.write(compare_methods(hits, list(recs)), MODEL_RESULTS)
    place = F.array_position(F.array(*[F.lit(m) for m in recs]), F.col("method"))
    write_ordered_csv(results, report_path(store, "model_results"), [place])
    return results


def backtest_step(store: Store, cutoff: str) -> DataFrame:
    """Hit positions of the three recommenders on the split at ``cutoff``, all learned from its train rows.

    Products are numbered in the order of their ids, so that ties go to the smaller id.
    """
    interactions = store.read(INTERACTIONS)
    before = interactions.where(F.col(DATE) < F.to_date(F.lit(cutoff)))
    segments = user_features(before).select(USER, USER_SEGMENT)
    users = id_dictionary(before, USER)
    items = id_dictionary(interactions, ITEM, by_count=False)
    split = split_by_cutoff(interactions, cutoff).drop(USER_SEGMENT).join(segments, USER)
    split = store.write(encode_ids(split, users, items), f"backtest/{cutoff}", partition_by=["split"])
    train, test = split.where("split = 'train'"), split.where("split = 'test'")
    recs = {METHOD_GLOBAL: recommend_popular(test, train), METHOD_SEGMENT: recommend_by_segment(test, train)}
    if not test.isEmpty():
        recs[METHOD_ALS] = als_ops.recommend_als(als_ops.fit_als(train), test, train)
    hits = [hit_positions(test, rec, method) for method, rec in recs.items()]
    return store.write(reduce(DataFrame.unionByName, hits), f"backtest_hits/{cutoff}")


# ---------------------------------------------------------------- export


def report_frames(store: Store) -> dict[str, tuple[DataFrame, list]]:
    """The five reports, each with its published order."""
    interactions = store.read(INTERACTIONS)
    features = store.read(PRODUCT_FEATURES)
    segments = store.read(SEGMENT_STATS)
    return {
        "top_products_by_skin_type": (top_items_by_segment(segments, features, REPORT_TOP_N), TOP_ITEMS_ORDER),
        "reviews_by_month": (monthly_trend(interactions), ["month"]),
        "rating_distribution": (rating_distribution(interactions), ["rating"]),
        "customer_activity": (activity_distribution(interactions), ["sort_order"]),
        "product_summary": (item_summary(features), item_summary_order()),
    }


def reports_include_feed(store: Store) -> bool:
    """True when the written reports go beyond the exported files."""
    return store.has(REPORTS_STATE) and store.read(REPORTS_STATE).first().with_feed


def write_reports(store: Store, source: Store) -> None:
    """Replace the five reports of ``store`` with those over the tables of ``source``."""
    with_feed = source is not store
    if with_feed or store.has(REPORTS_STATE):
        # Until all five are written they count as those of the feed, so that a stopped run is noticed.
        store.write(store.spark.createDataFrame([(True,)], "with_feed boolean"), REPORTS_STATE)
    for name, (report, order) in report_frames(source).items():
        write_ordered_csv(report, report_path(store, name), order)
    if not with_feed and store.has(REPORTS_STATE):
        store.write(store.spark.createDataFrame([(False,)], "with_feed boolean"), REPORTS_STATE)


def export_stage(spark: SparkSession, store: Store) -> DataFrame:
    """Write the five reports as ordered header CSV; return what was written.

    The returned counts are read back from the written files.
    """
    write_reports(store, store)
    parts = [
        read_report(spark, report_path(store, name)).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("report"), "n_rows"
        )
        for name in REPORTS
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

