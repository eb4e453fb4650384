"""Implicit-feedback matrix factorisation by alternating least squares.

Every review is a positive signal whose confidence grows with its rating
(``1 + alpha * rating``, Hu, Koren and Volinsky, 2008). The model's factors
are exposed as a table, and users are scored against blocks of items.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.columns import (
    ALS_ALPHA,
    ALS_MAX_ITER,
    ALS_RANK,
    ALS_REG,
    ALS_SEED,
    ITEM_IDX,
    N_CANDIDATES,
    RATING,
    TOP_K,
    USER_IDX,
)
from reviewlens.operators import alternating
from reviewlens.operators.fold_in import Factors
from reviewlens.operators.recommend import broadcast_if_small
from reviewlens.session import ensure_checkpoint_dir


RATINGS_PER_BLOCK = 500_000


def block_counts(n_ratings: int) -> tuple[int, int]:
    """User and item blocks for a number of ratings.

    Each input task builds one buffer for each pair of blocks, so their
    product is bounded: item blocks stay few and user blocks follow the data.
    """
    return min(1000, max(10, -(-n_ratings // RATINGS_PER_BLOCK))), 10


def fit_als(
    train: DataFrame,
    rank: int = ALS_RANK,
    max_iter: int = ALS_MAX_ITER,
    reg: float = ALS_REG,
    alpha: float = ALS_ALPHA,
    seed: int = ALS_SEED,
    checkpoint_interval: int = 5,
) -> Factors:
    """Fit ALS on ``(user_idx, item_idx, rating)`` train rows.

    While the items' factors fit in one block, tasks get them whole and no
    factor is shuffled (:mod:`reviewlens.operators.alternating`). Beyond that
    MLlib fits the same model: its factors are split as :func:`block_counts`
    says, and their lineage is checkpointed every ``checkpoint_interval``
    iterations, so a lost executor does not replay the whole fit.
    """
    spark = train.sparkSession
    n_ratings, least, last = train.agg(F.count(F.lit(1)), F.min(ITEM_IDX), F.max(ITEM_IDX)).first()
    if n_ratings and 0 <= least and last < ITEMS_PER_BLOCK:
        return alternating.fit(train, n_ratings, last + 1, rank, max_iter, reg, alpha, seed)
    ensure_checkpoint_dir(spark)
    user_blocks, item_blocks = block_counts(n_ratings)
    als = ALS(
        userCol=USER_IDX,
        itemCol=ITEM_IDX,
        ratingCol=RATING,
        implicitPrefs=True,
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        alpha=alpha,
        coldStartStrategy="drop",
        seed=seed,
        checkpointInterval=checkpoint_interval,
    )
    als = als.setNumUserBlocks(user_blocks).setNumItemBlocks(item_blocks)
    model = als.fit(train.select(USER_IDX, ITEM_IDX, RATING))
    return Factors(model.userFactors, model.itemFactors)


def save_model(model: Factors, path: str) -> None:
    """Save the model, replacing anything at ``path``; the items' factors come last."""
    model.userFactors.write.mode("overwrite").parquet(f"{path}/userFactors")
    model.itemFactors.write.mode("overwrite").parquet(f"{path}/itemFactors")


def load_model(spark: SparkSession, path: str) -> Factors:
    """Load a saved model through the given session."""
    return Factors(spark.read.parquet(f"{path}/userFactors"), spark.read.parquet(f"{path}/itemFactors"))


def factor_table(model: Factors) -> DataFrame:
    """``(kind, idx, features)``: one row per user and item factor vector."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").alias("idx"), "features")
    items = model.itemFactors.select(F.lit("item").alias("kind"), F.col("id").alias("idx"), "features")
    return users.unionByName(items)


# Items scored at a time: their factors are small enough to send to every task.
ITEMS_PER_BLOCK = 500_000

# Users asked for whose ids are sent to every task, so that no other user's factor is shuffled.
BROADCAST_USERS = 2_000_000

_USERS, _ITEMS = 1024, 2048  # scored by one matrix product
_ROUNDING = 1e-5  # share of two factors' sizes by which their single-precision product may be off


def _best_columns(users, matrix, sizes, seen, n):
    """``(row, column)`` of each user's ``n`` best items and any that rounding can't tell from them.

    Items lie in the order of their factors' sizes, the largest first. No score
    exceeds the product of both sizes, so a user is done once that can't reach
    the ``n``-th best score so far. Pairs in ``seen`` are passed over.
    """
    lengths = np.linalg.norm(users, axis=1)
    slack = _ROUNDING * lengths * sizes[0]
    least, left = np.full(len(users), -np.inf, np.float32), np.arange(len(users))
    row, column, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.float32)
    for start in range(0, len(matrix), _ITEMS):
        left = left[lengths[left] * sizes[start] + slack[left] >= least[left]]
        if not len(left):
            break
        scores = users[left] @ matrix[start : start + _ITEMS].T
        place = np.full(len(users), -1)
        place[left] = np.arange(len(left))
        hidden = (seen[1] >= start) & (seen[1] < start + _ITEMS) & (place[seen[0]] >= 0)
        scores[place[seen[0][hidden]], seen[1][hidden] - start] = -np.inf
        if start == 0 and scores.shape[1] >= n:
            least = np.partition(scores, -n, axis=1)[:, -n]
        r, c = np.nonzero((scores >= (least - slack)[left, None]) & np.isfinite(scores))
        if len(r):
            row, column, score = np.append(row, left[r]), np.append(column, c + start), np.append(score, scores[r, c])
            order = np.lexsort((-score, row))
            row, column, score = row[order], column[order], score[order]
            nth = np.arange(len(row)) - np.searchsorted(row, row) == n - 1
            least[row[nth]] = score[nth]
            kept = score >= (least - slack)[row]
            row, column, score = row[kept], column[kept], score[kept]
    return row, column


def _score_block(shared, n: int, unseen_only: bool):
    """A task function giving each user's best ``n`` items of one block in order, ties to the smaller item.

    With ``unseen_only``, items the user has seen are passed over; otherwise
    they take their place and are marked. ``rank`` counts unseen items only.
    """

    def run(batches):
        """Score every Arrow batch of users, a slice at a time."""
        ids, matrix, sizes = shared.value
        by_id = np.argsort(ids)
        nothing = np.zeros(0, int), np.zeros(0, int)
        for batch in batches:
            for part in (batch.iloc[at : at + _USERS] for at in range(0, len(batch), _USERS)):
                users = np.stack(part["features"].to_numpy()).astype(np.float32)
                lists = [np.asarray(x if x is not None else [], np.int64) for x in part["__seen"]]
                row, item = np.repeat(np.arange(len(part)), list(map(len, lists))), np.concatenate(lists)
                column = by_id[np.minimum(np.searchsorted(ids, item, sorter=by_id), len(ids) - 1)]
                seen = row[ids[column] == item], column[ids[column] == item]
                row, column = _best_columns(users, matrix, sizes, seen if unseen_only else nothing, n)
                # In double precision a score doesn't depend on which users are scored together.
                scores = (users[row].astype(float) * matrix[column]).sum(axis=1).astype(np.float32)
                order = np.lexsort((ids[column], -scores, row))
                row, column, scores = row[order], column[order], scores[order]
                place = np.arange(len(row)) - np.searchsorted(row, row) + 1
                row, column, scores, place = (x[place <= n] for x in (row, column, scores, place))
                was_seen = np.isin(row * len(ids) + column, seen[0] * len(ids) + seen[1])
                before = np.append(0, np.cumsum(was_seen))  # seen items up to each row, of all users
                rank = place - (before[1:] - before[np.searchsorted(row, row)])
                yield pd.DataFrame(
                    {
                        USER_IDX: part[USER_IDX].to_numpy()[row].astype(np.int32),
                        ITEM_IDX: ids[column].astype(np.int32),
                        "score": scores,
                        "seen": was_seen,
                        "place": place.astype(np.int32),
                        "rank": rank.astype(np.int32),
                    }
                )

    return run


def _item_block(factors: DataFrame):
    """Ids, factors and the factors' sizes, the largest first; None without items."""
    found = factors.select("id", "features").toArrow()
    if not len(found):
        return None
    ids = found["id"].to_numpy().astype(np.int64)
    matrix = found["features"].combine_chunks().flatten().to_numpy().astype(np.float32).reshape(len(ids), -1)
    sizes = np.linalg.norm(matrix, axis=1)
    order = np.lexsort((ids, -sizes))
    return ids[order], matrix[order], sizes[order]


def als_candidates(
    model: Factors, users: DataFrame, train: DataFrame, n: int = N_CANDIDATES, unseen_only: bool = False
) -> DataFrame:
    """``(user_idx, item_idx, score, seen, place, rank)``: each known user's ``n`` best items.

    Users are scored against one block of items after another, whatever the
    size of the catalog. A single block's lists are ready as the tasks return
    them. With several, the users are stored once, each block's best are
    merged with the best so far, and only one block is held by the tasks at a
    time. Ties go to the smaller item everywhere. ``seen`` marks items of the
    user's train rows, and ``rank`` is an unseen item's place among unseen ones.
    """
    spark = users.sparkSession
    targets = broadcast_if_small(users.select(USER_IDX).distinct(), BROADCAST_USERS)
    seen = train.join(targets, USER_IDX, "left_semi").groupBy(USER_IDX).agg(F.collect_set(ITEM_IDX).alias("__seen"))
    rows = model.userFactors.withColumnRenamed("id", USER_IDX).join(targets, USER_IDX, "left_semi")
    rows = rows.join(seen, USER_IDX, "left")
    last = model.itemFactors.agg(F.max("id")).first()[0]
    schema = f"{USER_IDX} int, {ITEM_IDX} int, score float, seen boolean, place int, rank int"
    order = Window.partitionBy(USER_IDX).orderBy(F.desc("score"), ITEM_IDX)
    best = spark.createDataFrame([], schema)
    starts = range(0, (-1 if last is None else last) + 1, ITEMS_PER_BLOCK)
    if len(starts) > 1:
        ensure_checkpoint_dir(spark)
        rows = rows.checkpoint()
    for start in starts:
        block = _item_block(model.itemFactors.where((F.col("id") >= start) & (F.col("id") < start + ITEMS_PER_BLOCK)))
        if block:
            shared = spark.sparkContext.broadcast(block)
            found = rows.mapInPandas(_score_block(shared, n, unseen_only), schema)
            if len(starts) == 1:
                return found
            found = best.union(found).withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)
            best = found.withColumn("rank", (F.col("place") - F.count_if("seen").over(order)).cast("int")).checkpoint()
            shared.unpersist()
    return best


def recommend_als(model: Factors, test: DataFrame, train: DataFrame, k: int = TOP_K, n: int = N_CANDIDATES) -> DataFrame:
    """Top ``k`` unseen items for each test user, cut from the model's ``n`` best candidates."""
    found = als_candidates(model, test, train, n)
    return found.where(~F.col("seen") & (F.col("rank") <= k)).select(USER_IDX, "rank", ITEM_IDX, "score")


def recommend_all_unseen(model: Factors, train: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` unseen items for every user the model knows, with no candidate cut."""
    users = model.userFactors.select(F.col("id").alias(USER_IDX))
    found = als_candidates(model, users, train, k, unseen_only=True)
    return found.select(USER_IDX, F.col("place").cast("int").alias("rank"), ITEM_IDX, "score")
