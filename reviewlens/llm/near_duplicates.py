"""Near-duplicate texts by a chosen-path join on word shingles.

A text is the set of its runs of five words. Two texts are linked if these
sets overlap by the given Jaccard similarity. Candidates come from chosen
paths: each run files every set under one of its sampled tokens, and a bucket
that is too large is split again by further sampled tokens, so that similar
sets keep meeting while chance company parts. Small buckets are compared all
against all. Several runs bring the recall of a pair at the threshold above
99%. What the buckets connect is then verified on the full sets.

Texts with equal sets are one class from the start and are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm import textbytes as tb
from reviewlens.llm.exchange import pack_sorted, unpack_sorted
from reviewlens.llm.tables import saved

_TOKENS = 64
_BUCKET = 2048  # sets that a bucket may hold before it is split
_BLOCK = 1024  # sets on each side of an exact comparison
_BLOCK_BYTES = 8 << 20  # and what their differences may take
_SPLITS = 6
_rng = np.random.default_rng(97)
_FLIP = _rng.integers(0, 1 << 32, _TOKENS, dtype=np.uint32)
_TIMES = _rng.integers(0, 1 << 32, _TOKENS, dtype=np.uint32) | np.uint32(1)


def _shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Distinct word runs; a shorter text is one run as a whole."""
    return np.unique(tb.windows(hashes, min(width, len(hashes)))) if len(hashes) else np.zeros(0, np.uint64)


def _sampled_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the member that comes first in each of several random orders (min-wise hashes)."""
    filled = [i for i, s in enumerate(sets) if len(s)]
    out = np.zeros((len(sets), _TOKENS), np.uint32)
    if filled:
        members = (np.concatenate([sets[i] for i in filled]) >> np.uint64(32)).astype(np.uint32)
        begins = np.cumsum([0, *(len(sets[i]) for i in filled)])[:-1]
        for t in range(_TOKENS):
            out[filled, t] = np.minimum.reduceat((members ^ _FLIP[t]) * _TIMES[t], begins)
    return out


def _read_sets(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for some in tb.slices(batch.column(1).cast(pa.binary()).to_pylist()):
                buffer, begins = tb.joined(some)
                starts, hashes = tb.word_hashes(buffer)
                bounds = np.append(np.searchsorted(starts, begins), len(starts))
                sets += [_shingles(hashes[a:b], width) for a, b in zip(bounds, bounds[1:])]
            tokens = _sampled_tokens(sets)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([t.tobytes() for t in tokens], pa.binary()),
                    pa.array([pack_sorted(s >> np.uint64(24)) for s in sets], pa.binary()),
                ],
                ["id", "same", "tokens", "shingles"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(read, f"id {kind}, same binary, tokens binary, shingles binary")


def _local_groups(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each item's connected group; links cover all items from 0, at least with themselves."""
    label = np.arange(int(a.max()) + 1 if len(a) else 0)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def connected_groups(links: DataFrame) -> DataFrame:
    """``member`` and ``root`` (smallest member) for all ends of the links (``a``, ``b``).

    Each turn links every member's neighbours to the smallest of them, larger
    ones first and then smaller ones, which shortens all paths until every
    member hangs directly below its root. A member's links shrink by it, so
    a large group never meets in one task beyond its direct links.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = saved(links, "group-links"), None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # Larger neighbours of each member move to its smallest neighbour ...
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        up = up.union(least.where("least < a").select("a", "least")).distinct()
        # ... then smaller ones, and the member itself.
        least = up.groupBy("a").agg(F.min("b").alias("least"))
        down = up.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = saved(down.union(least.select("a", "least")).distinct(), "group-links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("member"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("member"), F.col("b").alias("root")).union(roots)


def _first_buckets(sets: DataFrame, runs: int) -> DataFrame:
    """Each set once for each run, filed under the run's first token, with one byte of each token."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(-1, _TOKENS)
            short = pa.array([t.tobytes() for t in tokens.astype(np.uint8)], pa.binary())
            for run in range(runs):
                place = run * _TOKENS // runs
                bucket = tb.mix(tokens[:, place].astype(np.uint64) + (np.uint64(place + 1) << np.uint64(32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket.view(np.int64)), batch.column(0), short], ["bucket", "item", "tokens"]
                )

    return sets.select("item", "tokens").mapInArrow(file, "bucket long, item long, tokens binary")


def _bucket_links(filed: DataFrame, tasks: int, least: float) -> DataFrame:
    """Compare all sets of each bucket, and link what is alike to the bucket's smallest such item."""

    def compare(table: pa.Table) -> pa.Table:
        bucket, item = table["bucket"].to_numpy(), table["item"].to_numpy()
        order = np.lexsort((item, bucket))
        bucket, item = bucket[order], item[order]
        tokens = np.frombuffer(b"".join(table["tokens"].to_pylist()), np.uint8).reshape(-1, _TOKENS)[order]
        each = np.arange(len(bucket))
        left, root, step = each, each, 1
        while True:
            left = left[left + step < len(bucket)]
            left = left[bucket[left] == bucket[left + step]]
            if not len(left):
                break
            # Pairs that are already connected need no comparison.
            apart = left[root[left] != root[left + step]]
            for some in np.array_split(apart, len(apart) // 100_000 + 1):
                alike = some[(tokens[some] == tokens[some + step]).mean(1) >= least]
                if len(alike):
                    root = _local_groups(np.append(each, alike), np.append(root, alike + step))
            step += 1
        linked = np.flatnonzero(root != each)
        return pa.table({"a": item[linked], "b": item[root[linked]]})

    task = F.pmod(F.xxhash64("bucket"), F.lit(tasks))
    return filed.withColumn("task", task).groupBy("task").applyInArrow(compare, "a long, b long")


def _candidate_links(sets: DataFrame, count: int, runs: int, least: float) -> DataFrame:
    """Links between sets that meet in a small bucket of some run and look alike by their tokens."""
    filed, out = _first_buckets(sets, runs), []
    for turn in range(_SPLITS):
        sizes = filed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("item").alias("pivot"))
        large = saved(sizes.where(F.col("n") > _BUCKET), "large-buckets")
        if large.isEmpty():
            return _all(out, _bucket_links(filed, max(1, count * runs // 20_000), least))
        out.append(_bucket_links(filed.join(large, "bucket", "left_anti"), max(1, count * runs // 20_000), least))
        # Two further tokens each, so that a similar pair keeps about one meeting or more.
        places = [F.pmod(F.xxhash64("bucket", F.lit(2 * turn + i)), F.lit(_TOKENS)).cast("int") for i in range(2)]
        split = F.explode(F.array(*[F.struct(p.alias("p"), F.substring("tokens", p + 1, F.lit(1)).alias("t")) for p in places]))
        filed = filed.join(large.select("bucket"), "bucket").withColumn("by", split)
        filed = saved(
            filed.select(F.xxhash64("bucket", "by.p", "by.t").alias("bucket"), "item", "tokens").distinct(), "split-buckets"
        )
    # Sets that still share a bucket agree in every token drawn: pieces of it, each with the same first item, are enough.
    sizes = filed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("item", "tokens")).alias("pivot"))
    sizes = saved(sizes, "dense-buckets")
    pieces = filed.join(sizes, "bucket").withColumn(
        "piece", F.pmod(F.xxhash64("item"), F.ceil(F.col("n") / _BUCKET))
    )
    pivots = sizes.select("bucket", "pivot", F.explode(F.expr(f"sequence(0L, ceil(n / {_BUCKET}) - 1)")).alias("piece"))
    pieces = pieces.select("bucket", "piece", "item", "tokens").union(
        pivots.select("bucket", "piece", "pivot.item", "pivot.tokens")
    )
    pieces = pieces.select(F.xxhash64("bucket", "piece").alias("bucket"), "item", "tokens").distinct()
    return _all(out, _bucket_links(pieces, max(1, count * runs // 20_000), least))


def _all(tables: list[DataFrame], last: DataFrame) -> DataFrame:
    for table in tables:
        last = last.union(table)
    return last


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two sets share."""
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    members, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A member of one set only is shared with none.
    shared = count > 1
    keep = shared[column]
    column, owner = (np.cumsum(shared) - 1)[column[keep]], owner[keep]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = max(1, (1 << 23) // len(sets))
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for at in range(0, int(shared.sum()), width):
        low, high = np.searchsorted(column, (at, at + width))
        part = np.zeros((len(sets), width), np.float32)
        part[owner[low:high], column[low:high] - at] = 1
        out += part @ part.T
    return out


def _differences(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Each candidate's difference from its group's first set: alike sets differ in little.

    ``lacks`` counts what only the first set has. Two sets share what the
    first has, less what either lacks, plus what their differences share.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own, first in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                own, first = unpack_sorted(own), unpack_sorted(first)
                apart = np.setxor1d(own, first, assume_unique=True)
                rows.append((len(own), len(first), (len(apart) + len(first) - len(own)) // 2, pack_sorted(apart)))
            size, first_size, lacks, apart = zip(*rows) if rows else [[]] * 4
            counts = [pa.array(c, pa.int64()) for c in (size, first_size, lacks)]
            names = ["root", "item", "copies", "size", "first_size", "lacks", "apart"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *counts, pa.array(apart, pa.binary())], names)

    # Stored first: the sets of all texts are read once, and the join below can split a large group.
    own = saved(members.join(sets, "item").select("root", "item", "copies", "shingles"), "candidate-sets")
    first = own.where("root = item").select("root", F.col("shingles").alias("first"))
    both = own.join(first, "root").select("root", "item", "copies", "shingles", "first")
    return both.mapInArrow(
        compare, "root long, item long, copies long, size long, first_size long, lacks long, apart binary"
    )


def _verified(members: DataFrame, similarity: float) -> DataFrame:
    """Exact links among the candidates: per item its linked copies, and links that keep groups connected.

    Large groups are compared in squares of two blocks each.
    """
    numbers = ("root", "low", "high", "side", "item", "copies", "size", "first_size", "lacks")

    def compare(table: pa.Table) -> pa.Table:
        rows = {c: table[c].to_numpy() for c in numbers}
        apart = [unpack_sorted(s) for s in table["apart"].to_pylist()]
        order = np.lexsort((rows["item"], rows["side"], rows["high"], rows["low"], rows["root"]))
        key = np.column_stack([rows[c][order] for c in ("root", "low", "high")])
        begins = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(1)))
        items, links, roots = [], [], []
        for a, b in zip(begins, [*begins[1:], len(order)]):
            own = order[a:b]
            size, lacks = rows["size"][own].astype(np.float32), rows["lacks"][own].astype(np.float32)
            both = rows["first_size"][own[0]] - lacks[:, None] - lacks + _overlaps([apart[i] for i in own])
            linked = both >= similarity * (size[:, None] + size - both) - 1e-3
            np.fill_diagonal(linked, False)
            if rows["low"][own[0]] != rows["high"][own[0]]:
                linked &= rows["side"][own][:, None] != rows["side"][own]
            items.append(rows["item"][own])
            links.append(linked @ rows["copies"][own])
            near, far = np.nonzero(linked)
            each = np.arange(len(own))
            roots.append(rows["item"][own][_local_groups(np.append(each, near), np.append(each, far))])
        return pa.table({"a": np.concatenate(items), "b": np.concatenate(roots), "links": np.concatenate(links).astype(np.int64)})

    by_count, by_size = F.count(F.lit(1)) / _BLOCK, F.sum(F.length("apart")) / _BLOCK_BYTES
    sizes = members.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.ceil(F.greatest(by_count, by_size)).alias("blocks"))
    sizes = saved(sizes, "group-blocks")
    compared = sizes.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0
    members = members.join(sizes.drop("n"), "root").withColumn("block", F.pmod(F.xxhash64("item"), F.col("blocks")))
    squares = members.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).select(
        "root",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        F.col("block").alias("side"),
        "item",
        "copies",
        "size",
        "first_size",
        "lacks",
        "apart",
    )
    task = F.pmod(F.xxhash64("root", "low", "high"), F.lit(max(1, 8 * compared // _BLOCK)))
    return squares.withColumn("task", task).groupBy("task").applyInArrow(compare, "a long, b long, links long")


def near_duplicates(
    docs: DataFrame,
    similarity: float = 0.8,
    width: int = 5,
    runs: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: its class (smallest id of all it is linked to, directly or through others) and its links.

    ``n_links`` counts the other documents whose sets of ``width``-word runs
    have at least the Jaccard ``similarity`` with this one's, copies
    included. ``kept`` marks one document of each class, that with its id.

    Defined for odd rows: null and empty texts, which have no words, are
    linked to nothing; a text of fewer than ``width`` words is one run; rows
    with equal ids are separate documents, of which one is kept; null ids
    come last; other columns are ignored.
    """
    read = _read_sets(docs, id_col, text_col, width).withColumn("item", F.monotonically_increasing_id())
    read = saved(read, "shingle-sets")
    classes = read.where("same IS NOT NULL").groupBy("same").agg(F.min("item").alias("item"), F.count(F.lit(1)).alias("copies"))
    classes = saved(classes, "equal-sets")
    # Tables with a row for each text grow with the corpus: they are never broadcast, at any size.
    distinct = read.select("item", "tokens").join(classes.select("item").hint("merge"), "item")
    count = classes.count()

    # Tokens agree as often as the sets overlap; the margin is four standard deviations at the threshold.
    least = similarity - 4 * (similarity * (1 - similarity) / _TOKENS) ** 0.5
    groups = connected_groups(_candidate_links(distinct, count, runs, least))
    groups = saved(groups.join(classes.hint("merge"), groups["member"] == classes["item"]).select("root", "item", "copies"), "candidates")
    members = saved(_differences(groups, read.select("item", "shingles")), "set-differences")
    exact = saved(_verified(members, similarity), "verified-links")

    found = connected_groups(exact.select("a", "b"))
    links = exact.groupBy(F.col("a").alias("item")).agg(F.sum("links").alias("links"))
    classes = classes.join(links, "item", "left").join(found, F.col("item") == F.col("member"), "left")
    classes = classes.select(
        "same",
        F.coalesce("root", "item").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    placed = read.select("id", "same", "item").join(saved(classes, "set-classes").hint("merge"), "same", "left")
    placed = saved(placed.withColumn("root", F.coalesce("root", "item")), "document-classes")
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "item")).alias("first")
    firsts = saved(placed.groupBy("root").agg(first), "class-ids")
    return placed.join(firsts.hint("merge"), "root").select(
        F.col("id").alias(id_col),
        F.col("first.id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        (F.col("first.item") == F.col("item")).alias("kept"),
    )
