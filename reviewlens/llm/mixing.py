"""Mixing sources to target weights, by blocks of words.

The words of each source are packed end to end into blocks of one length.
The mix is a set of output slots, each drawing one block. How many slots a
source has follows from its target; which output shard each slot falls in is
drawn at random, so a shard's counts by source are multinomial. Slots run
through a pseudorandom permutation of the source's block numbers, one
permutation for each pass over the source, and are joined with the blocks by
number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.tables import copy_number, saved
from reviewlens.operators.numbering import number_rows

WORD = r"[^\x20\x09-\x0D]+"
_BUCKETS = 4096
_ROUNDS = 20
_STRIDE = 1 << 14


@dataclass(frozen=True)
class Mix:
    """``documents``: size, source_size and target of each row, and its place in its source.

    ``spans``: which words of which row each slot takes, by output shard and pass over the source.
    """

    documents: DataFrame
    spans: DataFrame


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source its weight and target: ``share`` of all words, by weight, at most ``most`` times its own.

    Weights go round the sources in code-point order, null last. What a full
    source cannot take is shared among the others by weight, until no target
    is above its limit.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = number_rows(sources, [F.col("source").asc_nulls_last()], name="source_no")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = saved(
        sources.withColumn("weight", F.element_at(cycle, ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))),
        "source-weights",
    )
    rate, full = 0.0, -1
    while True:
        is_full = F.col("source_size") * most <= F.col("weight") * rate
        total, taken, open_weight, now_full = sources.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)),
            F.coalesce(F.sum(F.when(is_full, F.col("source_size") * most)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(is_full, 1)),
        ).first()
        if now_full == full or not open_weight:
            break
        rate, full = (share * total - taken) / open_weight, now_full
    return sources.withColumn("target", F.least(F.col("source_size") * most, F.col("weight") * rate))


def _permuted(index: Column, size: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0 to size - 1, as rounds of keyed swap-or-not."""

    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(key, turn), size) - x, size)
        return F.when(F.xxhash64(key, turn, F.greatest(x, other)).bitwiseAND(1) == 1, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index, swap)


def _packed(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each document's first position among its source's words.

    Running sums are taken inside hash buckets and shifted by the buckets'
    own running sum, so no task sees a whole source.
    """
    rows = rows.join(targets, rows["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    inside = Window.partitionBy("source_no", "__bucket").orderBy("__order", "size", "__row")
    before = Window.partitionBy("source_no").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("source_no", "__bucket").agg(F.sum("size").alias("__sum"))
    buckets = buckets.select("source_no", "__bucket", F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__shift"))
    return (
        rows.withColumn("__end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .join(buckets, ["source_no", "__bucket"])
        .withColumn("start", F.col("__shift") + F.col("__end") - F.col("size"))
        .drop("__bucket", "__shift", "__end", "__order")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 128,
    shard_blocks: int = 8192,
    seed: int = 11,
) -> Mix:
    """Draw a mix of all documents in which each source has its target number of words.

    Whole passes over a source come first, so no word is taken more than
    ``most`` times, rounded up; the last pass takes part of its blocks.

    Defined for odd rows: a null text has no words and is never taken; null
    sources are one source, the last; rows with equal ids are separate rows;
    an empty table gives an empty mix. The same rows give the same mix.
    """
    rows = docs.select(
        F.col(id_col),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), id_col).alias("__order"),
        F.xxhash64(text_col).alias("text_hash"),
    )
    rows = rows.withColumn("__bucket", F.pmod("__order", F.lit(_BUCKETS))).withColumn("__row", F.monotonically_increasing_id())
    rows = saved(rows, "mix-sizes")
    targets = source_targets(rows, weights, share, most)
    packed = saved(_packed(rows, targets.drop("weight")), "mix-positions")

    blocks = F.ceil(F.col("source_size") / block_words)
    rest = F.col("target") - F.col("source_size") * F.floor(F.col("target") / F.col("source_size"))
    # In the partial pass a source's short last block comes last, so that every other slot is full.
    late = F.col("slot") - F.col("whole")
    full = F.floor(F.col("source_size") / block_words)
    place = _permuted(
        F.expr("slot % blocks"),
        F.when(late >= 0, F.greatest(full, F.lit(1))).otherwise(F.col("blocks")),
        F.xxhash64(F.lit(seed), "source_no", "turn"),
    )
    slots = (
        targets.where("source_size > 0")
        .withColumn("blocks", blocks)
        .withColumn("rest", rest)
        .withColumn("whole", F.floor(F.col("target") / F.col("source_size")) * blocks)
        .withColumn("slots", F.col("whole") + F.ceil(F.round(F.col("rest")) / block_words))
        .where("slots > 0")
        .withColumn("stride", F.explode(F.expr(f"sequence(0L, (slots - 1) div {_STRIDE})")))
        .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_no", "stride")
        .withColumn("slot", F.explode(F.expr(f"sequence(stride * {_STRIDE}, least(slots, (stride + 1) * {_STRIDE}) - 1)")))
        .withColumn("turn", F.expr("slot div blocks"))
        .select(
            "source_no",
            "slot",
            "turn",
            F.when(late >= full, full).otherwise(place).alias("block"),
            # The last slot takes only what is missing from the target.
            F.when(F.col("slot") < F.col("slots") - 1, F.lit(block_words))
            .when(F.col("slot") < F.col("whole"), F.lit(block_words))
            .otherwise(F.round("rest") - (F.col("slot") - F.col("whole")) * block_words)
            .cast("long")
            .alias("words"),
        )
    )
    shards = targets.agg(F.ceil(F.coalesce(F.sum("target"), F.lit(0.0)) / (block_words * shard_blocks))).first()[0]
    slots = slots.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "source_no", "slot"), F.lit(max(1, int(shards)))))

    pieces = packed.where("size > 0").withColumn(
        "block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})"))
    )
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    last = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("words"))
    spans = (
        # Slots grow with the corpus although they come from a small table: never broadcast them.
        pieces.join(slots.hint("merge"), ["source_no", "block"])
        .where(first < last)
        .select(
            "shard",
            "source_no",
            "slot",
            "turn",
            "__row",
            (first - F.col("start")).alias("from_word"),
            (last - F.col("start")).alias("to_word"),
        )
    )
    return Mix(packed, spans)


def words_taken(mix: Mix) -> DataFrame:
    """The mix's documents with ``taken``: the words that all slots take from them, repeats counted."""
    taken = mix.spans.groupBy("__row").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return mix.documents.join(taken, "__row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))


def mixed_texts(
    docs: DataFrame, mix: Mix, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The mix as documents: for each pass that takes words of a document, a row with just these words.

    A document taken whole keeps its text as it is; of one taken in part the
    words are joined by spaces. All other columns are kept.
    """
    ranges = mix.spans.groupBy("__row", "turn").agg(
        F.sort_array(F.collect_list(F.struct("from_word", "to_word"))).alias("__ranges"),
        F.sum(F.col("to_word") - F.col("from_word")).alias("__taken"),
    )
    places = mix.documents.select(
        "__row", F.col(id_col).alias("__id"), F.col("text_hash").alias("__hash"), F.col("size").alias("__size")
    )
    taken = saved(places.join(ranges, "__row"), "taken-ranges")
    alike = saved(places.groupBy("__id", "__hash").count().where("count > 1").drop("count"), "repeated-rows")
    rows = docs.withColumns({"__id_": F.col(id_col), "__hash_": F.xxhash64(text_col)})
    same = F.col("__id").eqNullSafe(F.col("__id_")) & (F.col("__hash") == F.col("__hash_"))

    # Only rows that share id and text need numbers to tell them apart.
    kept = [*docs.columns, "__size", "__ranges", "__taken"]
    once = rows.join(alike, same, "left_anti").join(taken, same).select(*kept)
    numbered = places.withColumnsRenamed({"__id": "__id_", "__hash": "__hash_"}).join(alike, same, "left_semi")
    numbered = numbered.select("__row", copy_number("__id_", "__hash_").alias("__copy"))
    copies = rows.join(alike, same, "left_semi").withColumn("__copy_", copy_number("__id_", "__hash_"))
    again = copies.join(taken.join(numbered, "__row"), same & (F.col("__copy") == F.col("__copy_"))).select(*kept)

    def part(words: Column) -> Column:
        """The words of all ranges; as a lambda's variable the text's words are split off only once."""
        lists = F.transform("__ranges", lambda r: F.slice(words, (r.from_word + 1).cast("int"), (r.to_word - r.from_word).cast("int")))
        return F.array_join(F.flatten(lists), " ")

    words = F.regexp_extract_all(text_col, F.lit(WORD), F.lit(0))
    text = F.when(F.col("__taken") < F.col("__size"), F.transform(F.array(words), part)[0]).otherwise(F.col(text_col))
    return once.union(again).withColumn(text_col, text).select(*docs.columns)
