"""Alternating least squares that works reviewers' factors out where they are needed.

Minimises the same weighted squares as MLlib's implicit ALS (Hu, Koren and
Volinsky, 2008). Most reviewers have a few reviews, far fewer than a factor
has numbers. Their factor then follows from a system as small as their number
of reviews, and their reviews take less room than the factor itself. So the
reviews are dealt out once, to every part of the items that a reviewer has
rated, and no factor is shuffled in any iteration: tasks get the items'
factors and those of the most active reviewers, both bounded in number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.columns import ITEM_IDX, RATING, USER_IDX
from reviewlens.operators.fold_in import Factors

RATINGS_PER_PART = 500_000
MOST_ACTIVE = 200_000  # reviewers whose factors are sent to the tasks
FEW = 16  # reviews that are always dealt out themselves

_NUMBERS = 1 << 21  # held at a time in one array
_USERS = 100_000  # whose factors are summed up at a time


@dataclass(frozen=True)
class _Pass:
    """What the tasks of one iteration share; factors lie along the axes of the items' Gram matrix ``spread``."""

    items: np.ndarray
    spread: np.ndarray
    reg: float
    alpha: float
    seed: int | None = None  # of the first iteration, in which reviewers' factors are random


def random_users(users: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """A random direction for each reviewer, always the same for the same id and seed."""
    with np.errstate(over="ignore"):
        bits = users.astype(np.uint64)[:, None] * np.uint64(2 * rank) + np.arange(2 * rank, dtype=np.uint64)
        bits = (bits + np.uint64(seed) * np.uint64(0xD1342543DE82EF95)) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
    even = ((bits ^ (bits >> np.uint64(31))) >> np.uint64(11)).astype(float) / 2**53
    normal = np.sqrt(-2 * np.log1p(-even[:, :rank])) * np.cos(2 * np.pi * even[:, rank:])
    return normal / np.linalg.norm(normal, axis=1, keepdims=True)


def _weights(ratings: np.ndarray, alpha: float) -> tuple[np.ndarray, np.ndarray]:
    """Each rating's confidence beyond 1, and its share in the right-hand side."""
    weight = alpha * np.abs(ratings)
    return weight, np.where(ratings > 0, 1 + weight, 0.0)


def solve_users(shared: _Pass, users: np.ndarray, items: np.ndarray, ratings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The factor of each reviewer, whose rated items follow one another in ``items``."""
    rank = len(shared.spread)
    if shared.seed is not None:
        return random_users(users, rank, shared.seed)
    weights, likings = _weights(ratings, shared.alpha)
    starts = np.cumsum(lengths) - lengths
    out = np.zeros((len(lengths), rank))
    for n in np.unique(lengths[lengths > 0]):
        alike, step = np.flatnonzero(lengths == n), max(1, _NUMBERS // (n * rank))
        for part in (alike[at : at + step] for at in range(0, len(alike), step)):
            at = starts[part][:, None] + np.arange(n)
            y, weight, liking = shared.items[items[at]].astype(float), weights[at], likings[at]
            base = shared.spread + shared.reg * np.maximum((liking > 0).sum(axis=1), 1)[:, None]
            if n < rank:
                # (B + Y'WY)^-1 Y' = B^-1 Y' (1 + W Y B^-1 Y')^-1, with a diagonal B
                scaled = y / base[:, None, :]
                small = np.eye(n) + weight[:, :, None] * (scaled @ y.transpose(0, 2, 1))
                found = np.linalg.solve(small, liking[:, :, None])
                out[part] = (found.transpose(0, 2, 1) @ scaled)[:, 0]
            else:
                left = (y * weight[:, :, None]).transpose(0, 2, 1) @ y + base[:, :, None] * np.eye(rank)
                out[part] = np.linalg.solve(left, y.transpose(0, 2, 1) @ liking[:, :, None])[:, :, 0]
    return out


def _lists(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """The lists' lengths, then each column's values in one array."""
    lengths = batch.column(names[0]).value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return [lengths, *(batch.column(name).flatten().to_numpy(zero_copy_only=False) for name in names)]


def _features(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A matrix as one list for each row."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel(), kind))


def _user_pass(shared, longest: int):
    """A task function giving the factors of reviewers with more than ``longest`` reviews, and at -1 all factors' Gram matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = len(shared.value.spread)
        total = np.zeros((rank, rank))
        for batch in batches:
            lengths, items, ratings = _lists(batch, "items", "ratings")
            users, active = batch.column(USER_IDX).to_numpy(), lengths > longest
            x = solve_users(shared.value, users, items, ratings, lengths)
            total += x.T @ x
            yield pa.RecordBatch.from_arrays([pa.array(users[active], pa.int32()), _features(x[active], pa.float64())], ["id", "features"])
        yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), _features(total.reshape(1, -1), pa.float64())], ["id", "features"])

    return run


def _item_pass(shared, others):
    """A task function giving each item's factor, or for an item that several parts share, the sums it is solved from."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, active, gram, split = others.value
        rank, sums = len(gram), {}

        def add(rows: list[tuple]) -> None:
            item, x, weight, liking = (np.concatenate(column) for column in zip(*rows))
            order = np.argsort(item, kind="stable")
            item, x, weight, liking = item[order], x[order], weight[order], liking[order]
            starts = np.flatnonzero(np.append(True, item[1:] != item[:-1])) if len(item) else []
            for start, end in zip(starts, np.append(starts[1:], len(item))):
                part = x[start:end]
                total = sums.setdefault(int(item[start]), np.zeros((rank + 1, rank + 1)))
                total[:rank, :rank] += (part * weight[start:end, None]).T @ part
                total[rank, :rank] += liking[start:end] @ part
                total[rank, rank] += np.count_nonzero(liking[start:end])

        rows, held = [], 0
        for batch in batches:
            lengths, items, ratings, parts = _lists(batch, "items", "ratings", "parts")
            users, known = batch.column(USER_IDX).to_numpy(), batch.column("active").to_numpy(zero_copy_only=False)
            whole = ~np.repeat(known, lengths)
            x = solve_users(shared.value, users[~known], items[whole], ratings[whole], lengths[~known])
            all_x = np.empty((len(users), rank))
            all_x[~known], all_x[known] = x, active[np.searchsorted(ids, users[known])]
            own = parts == np.repeat(batch.column("part").to_numpy(), lengths)
            rows.append((items[own], np.repeat(all_x, lengths, axis=0)[own], *(w[own] for w in _weights(ratings, shared.value.alpha))))
            held += len(rows[-1][0])
            if held > _USERS:
                add(rows)
                rows, held = [], 0
        if rows:
            add(rows)
        found = list(sums)
        for at in range(0, len(found), 1000):
            items = np.array([i for i in found[at : at + 1000] if i not in split], np.int32)
            if len(items):
                solved = solve_items(np.stack([sums[i] for i in items]), gram, shared.value.reg)
                yield pa.RecordBatch.from_arrays([pa.array(items), _features(solved, pa.float64())], ["id", "features"])
        for item in split.intersection(found):
            yield pa.RecordBatch.from_arrays([pa.array([item], pa.int32()), _features(sums[item].reshape(1, -1), pa.float64())], ["id", "features"])

    return run


def solve_items(sums: np.ndarray, gram: np.ndarray, reg: float) -> np.ndarray:
    """Each item's factor from its weighted sums, with the number of its ratings in the last corner."""
    rank = len(gram)
    left = sums[:, :rank, :rank] + gram + reg * np.maximum(sums[:, rank, rank], 1)[:, None, None] * np.eye(rank)
    return np.linalg.solve(left, sums[:, rank, :rank, None])[:, :, 0]


def _matrix(found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and features of rows that are equally long."""
    values = found["features"].combine_chunks().flatten().to_numpy().reshape(len(found), -1)
    return found["id"].to_numpy(), values


def fit(train: DataFrame, n_ratings: int, n_items: int, rank: int, max_iter: int, reg: float, alpha: float, seed: int) -> Factors:
    """Factors of all users and items in ``(user_idx, item_idx, rating)`` rows, with item ids below ``n_items``."""
    spark = train.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # Parts are small enough for a task to hold the sums of all its items.
    n_parts = max(2 * cores, -(-n_ratings // RATINGS_PER_PART), n_items * rank * rank // 10_000_000)
    most = -(-n_ratings // n_parts)
    popular = train.groupBy(ITEM_IDX).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
    popular = [(row[0], -(-row[1] // most)) for row in popular.collect()]  # fewer than there are parts
    shares = F.broadcast(spark.createDataFrame(popular, f"{ITEM_IDX} int, shares int"))
    share = F.coalesce(F.pmod(F.hash(USER_IDX), "shares"), F.lit(0))
    rows = train.select(USER_IDX, ITEM_IDX, F.col(RATING).cast("double").alias(RATING)).join(shares, ITEM_IDX, "left")
    rows = rows.withColumn("part", F.pmod(F.hash(ITEM_IDX, share), F.lit(n_parts)).cast("int")).repartition(n_parts, USER_IDX)
    rated = rows.groupBy(USER_IDX).agg(F.sort_array(F.collect_list(F.struct(ITEM_IDX, RATING, "part"))).alias("rated"))

    def columns(rated: str) -> list:
        return [F.col(f"{rated}.{ITEM_IDX}").alias("items"), F.col(f"{rated}.{RATING}").alias("ratings"), F.col(f"{rated}.part").alias("parts")]

    users = rated.select(USER_IDX, *columns("rated"))
    stored = rated.persist()
    longest, n_active = FEW, 0
    for length, n in sorted(stored.groupBy(F.size("rated")).count().collect(), reverse=True):
        n_active += n
        if n_active > MOST_ACTIVE:
            longest = max(FEW, length)
            break
    dealt = stored.withColumn("part", F.explode(F.array_distinct("rated.part"))).withColumn("active", F.size("rated") > longest)
    own = F.filter("rated", lambda one: one["part"] == F.col("part"))
    dealt = dealt.withColumn("rated", F.when(F.col("active"), own).otherwise(F.col("rated")))
    dealt = dealt.select(USER_IDX, "part", "active", *columns("rated")).repartitionById(n_parts, "part").persist()

    step = _Pass(np.zeros((0, rank)), np.zeros(rank), reg, alpha, seed)
    split, present = {item for item, _ in popular}, np.zeros(0, np.int32)
    schema = "id int, features array<double>"
    for _ in range(max_iter):
        shared = spark.sparkContext.broadcast(step)
        found = stored.select(USER_IDX, *columns("rated")).mapInArrow(_user_pass(shared, longest), schema).toArrow()
        is_sum = found["id"].to_numpy() < 0
        gram = _matrix(found.filter(pa.array(is_sum)))[1].sum(axis=0).reshape(rank, rank)
        ids, active = _matrix(found.filter(pa.array(~is_sum))) if not is_sum.all() else (np.zeros(0, int), np.zeros((0, rank)))
        order = np.argsort(ids)
        others = spark.sparkContext.broadcast((ids[order], active[order], gram, split))
        found = dealt.mapInArrow(_item_pass(shared, others), schema).toArrow()
        is_split = np.isin(found["id"].to_numpy(), list(split))
        items, present = np.zeros((n_items, rank)), np.unique(found["id"].to_numpy())
        if not is_split.all():
            ids, values = _matrix(found.filter(pa.array(~is_split)))
            items[ids] = values
        if is_split.any():
            ids, values = _matrix(found.filter(pa.array(is_split)))
            for item in np.unique(ids):
                items[item] = solve_items(values[ids == item].sum(axis=0).reshape(1, rank + 1, rank + 1), gram, reg)[0]
        step = _along_axes(items, reg, alpha)
        shared.unpersist()
        others.unpersist()
    dealt.unpersist()
    stored.unpersist()

    shared = spark.sparkContext.broadcast(step)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, rated_items, ratings = _lists(batch, "items", "ratings")
            x = solve_users(shared.value, batch.column(USER_IDX).to_numpy(), rated_items, ratings, lengths)
            yield pa.RecordBatch.from_arrays([batch.column(USER_IDX), _features(x, pa.float32())], ["id", "features"])

    schema = "id int, features array<float>"
    table = pa.table({"id": pa.array(present, pa.int32()), "features": _features(step.items[present], pa.float32())})
    return Factors(users.mapInArrow(final, schema), spark.createDataFrame(table, schema))


def _along_axes(items: np.ndarray, reg: float, alpha: float) -> _Pass:
    """The items' factors turned so that their Gram matrix is diagonal, which changes no score."""
    spread, axes = np.linalg.eigh(items.T @ items)
    return _Pass((items @ axes).astype(np.float32), np.maximum(spread, 0), reg, alpha)
