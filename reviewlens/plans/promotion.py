"""Whether a newly fitted factor model should replace the saved one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.columns import DATE, ITEM, ITEM_IDX, TOP_K, USER, USER_IDX
from reviewlens.operators import als as als_ops
from reviewlens.operators.encoding import decode_ids, encode_ids, id_dictionary
from reviewlens.operators.evaluation import hit_positions, ranking_metrics
from reviewlens.plans import jobs
from reviewlens.store import SAVED_MODEL, Store

PAST = "promotion/past"
TEST = "promotion/test"
ENCODED = "promotion/encoded"
SERVED = "model/served"


def served_model(spark: SparkSession, store: Store):
    """The model to serve with its reviewer and product dictionaries: the last promoted one, else the default."""
    promoted = store.current(SERVED, f"als/{SAVED_MODEL}")
    if promoted is None:
        return jobs.load_model(spark, store), store.read(jobs.USER_IDS), store.read(jobs.ITEM_IDS)
    ids = [spark.read.parquet(f"{promoted}/{kind}") for kind in ("users", "items")]
    return als_ops.load_model(spark, f"{promoted}/als"), *ids


def first_new_products(reviews: DataFrame, past: DataFrame) -> DataFrame:
    """Each reviewer's first reviewed product that they have no past row for."""
    fresh = reviews.join(past.select(USER, ITEM), [USER, ITEM], "left_anti")
    return fresh.groupBy(USER).agg(F.min_by(ITEM, F.struct("review_time", "event_id")).alias(ITEM))


def _scores(model, users: DataFrame, items: DataFrame, past: DataFrame, test: DataFrame, name: str) -> tuple:
    """Recall and NDCG of the model's lists for the tested reviewers, without products they reviewed before."""
    tested = test.select(USER)
    seen = encode_ids(past.join(tested, USER, "left_semi"), users, items)
    targets = tested.join(users.select(F.col("id").alias(USER), F.col("idx").alias(USER_IDX)), USER)
    found = als_ops.als_candidates(model, targets, seen, TOP_K, unseen_only=True)
    lists = decode_ids(found, users, items).select(F.col(USER).alias(USER_IDX), F.col(ITEM).alias(ITEM_IDX), F.col("place").alias("rank"))
    wanted = test.select(F.col(USER).alias(USER_IDX), F.col(ITEM).alias(ITEM_IDX))
    row = ranking_metrics(hit_positions(wanted, lists, name)).first()
    return (row.recall_at_10, row.ndcg_at_10) if row else (None, None)


def promote_step(store: Store, past: DataFrame, later: DataFrame) -> DataFrame:
    """Fit a model on all past rows and serve it if it beats the saved one on later reviews.

    ``later`` holds reviews that neither model has seen. Each reviewer that
    the saved model knows is tested on the first product new to them. A new
    model that wins is stored with its dictionaries in one snapshot, so that
    they are always served together; otherwise nothing is replaced.
    """
    spark = store.spark
    past = store.write(past, PAST)
    current, users, items = jobs.load_model(spark, store), store.read(jobs.USER_IDS), store.read(jobs.ITEM_IDS)
    known = users.join(current.userFactors.select(F.col("id").alias("idx")), "idx", "left_semi")
    later = later.join(known.select(F.col("id").alias(USER)), USER, "left_semi")
    test = store.write(first_new_products(later, past), TEST)
    n_test = test.count()

    snapshot = store.new_version(SERVED)
    new_users = store.write(id_dictionary(past, USER), "promotion/users")
    new_items = store.write(id_dictionary(past, ITEM), "promotion/items")
    new = als_ops.fit_als(store.write(encode_ids(past, new_users, new_items), ENCODED))

    before = _scores(current, users, items, past, test, "current")
    after = _scores(new, new_users, new_items, past, test, "new")
    wins = (after[1] or 0.0) > (before[1] or 0.0)
    if wins:
        new_users.write.parquet(f"{snapshot}/users")
        new_items.write.parquet(f"{snapshot}/items")
        als_ops.save_model(new, f"{snapshot}/als")
    schema = "model string, n_test long, recall_at_10 double, ndcg_at_10 double, is_served boolean"
    return spark.createDataFrame([("current", n_test, *before, not wins), ("new", n_test, *after, wins)], schema)


def parted(reviews: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Reviews from before a day, and those from that day on."""
    day = F.to_date(F.lit(cutoff))
    return reviews.where(F.col(DATE) < day), reviews.where(F.col(DATE) >= day)
