"""Language-model scores by deleted interpolation of word pairs, single words and a flat floor.

The probability of a word after another mixes three estimates: how often the
pair was seen among all continuations of the first word, the word's own share
of the text, and one over the vocabulary. How much each counts depends on how
often the first word was seen at all. These weights come from
expectation-maximisation on counts from which the word at hand was deleted, so
each training word is held out from its own estimate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm import textbytes as tb
from reviewlens.llm.exchange import (
    in_blocks,
    pack_numbers,
    pack_sorted,
    runs_by_part,
    texts_of,
    unpack_numbers,
    unpack_sorted,
)
from reviewlens.llm.tables import saved

_END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0xD1342543DE82EF95)
_ONE = np.uint64(1)
_GRID = 4  # cells of the held-out table per doubling of a probability


def _keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word and of each pair with the word before it, text by text, and where texts begin.

    Each text ends with an end mark, which also stands before its first word.
    Hashes of words are even, those of pairs odd.
    """
    runs, sizes = [], []
    for some in tb.slices(texts):
        buffer, begins = tb.joined(some)
        starts, hashes = tb.word_hashes(buffer, lower=True)
        ends = np.append(np.searchsorted(starts, begins)[1:], len(starts))
        runs.append(np.insert(hashes, ends, _END))
        sizes.append(np.diff(ends, prepend=0) + 1)
    words = np.concatenate([np.zeros(0, np.uint64), *runs])
    begins = np.cumsum(np.concatenate([np.zeros(1, np.int64), *sizes]))
    before = np.concatenate([[_END], words[:-1]]).astype(np.uint64)[: len(words)]
    return words & ~_ONE, tb.mix(before * _PAIR + words) | _ONE, begins


def _counted(rows: DataFrame, parts: int, held_out: Column) -> DataFrame:
    """Per text: for each of its words, how often the word and its pair occur in training texts.

    ``n_tokens`` counts the text's words. In a training text each occurrence
    adds one over its word's count to ``distinct``, which thus sums to the
    number of distinct words over all texts.
    """
    rows = rows.withColumn("held_out", held_out)

    def ask(block: pa.Table) -> pa.Table:
        words, pairs, begins = _keys(texts_of(block))
        train = np.repeat(~block["held_out"].to_numpy().astype(bool), np.diff(begins))
        keys, place = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([train, train]), len(keys)).astype(np.uint64)
        asked, runs = runs_by_part(keys, parts)
        return pa.table(
            {
                "part": pa.array(asked),
                "block": pa.array([block["block"][0].as_py()] * len(asked), pa.int32()),
                "keys": pa.array([pack_sorted(keys[a:b]) for a, b in runs], pa.binary()),
                "counts": pa.array([pack_numbers(counts[a:b]) for a, b in runs], pa.binary()),
            }
        )

    def add_up(part: pa.Table) -> pa.Table:
        keys = [unpack_sorted(k) for k in part["keys"].to_pylist()]
        counts = np.concatenate([unpack_numbers(c) for c in part["counts"].to_pylist()])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, counts, len(distinct)).astype(np.uint64)
        ends = np.cumsum([0, *map(len, keys)])
        found = [pack_numbers(totals[place[a:b]]) for a, b in zip(ends, ends[1:])]
        return pa.table({"block": part["block"], "part": part["part"], "found": pa.array(found, pa.binary())})

    kind = rows.schema["id"].dataType.simpleString()

    def assemble(block: pa.Table, answers: pa.Table) -> pa.Table:
        words, pairs, begins = _keys(texts_of(block))
        _, place = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        order = np.argsort(answers["part"].to_numpy())
        found = answers["found"].to_pylist()
        totals = np.concatenate([unpack_numbers(found[i]) for i in order])[place]
        cuts = list(zip(begins, begins[1:]))
        each = lambda values: pa.array([pack_numbers(values[a:b]) for a, b in cuts], pa.binary())
        train = np.repeat(~block["held_out"].to_numpy().astype(bool), np.diff(begins))
        share = np.where(train, 1 / np.maximum(totals[: len(words)], 1), 0)
        return pa.table(
            {
                "id": block["id"],
                "held_out": block["held_out"],
                "words": each(totals[: len(words)]),
                "pairs": each(totals[len(words) :]),
                "n_tokens": pa.array(np.diff(begins)),
                "distinct": pa.array(np.add.reduceat(share, begins[:-1])),
            }
        )

    asked = rows.groupBy("block").applyInArrow(ask, "part int, block int, keys binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(add_up, "block int, part int, found binary")
    return (
        rows.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(assemble, f"id {kind}, held_out boolean, words binary, pairs binary, n_tokens long, distinct double")
    )


def _estimates(batch: pa.RecordBatch, tokens: int, deleted: int) -> tuple[np.ndarray, ...]:
    """For all words of a batch: bucket of the context's count, pair and word estimates, counts, and text bounds.

    ``tokens`` counts all words of the training texts. ``deleted`` is 1 to
    leave the word itself out of all counts.
    """
    words = [unpack_numbers(x).astype(np.float64) for x in batch["words"].to_pylist()]
    pairs = np.concatenate([unpack_numbers(x).astype(np.float64) for x in batch["pairs"].to_pylist()])
    # The end mark's count stands last in each text, and first as a context.
    context = np.concatenate([np.concatenate([w[-1:], w[:-1]]) for w in words]) - deleted
    bounds = np.cumsum([0, *map(len, words)])
    words = np.concatenate(words)
    bucket = np.where(context > 0, np.log2(np.maximum(context, 1)).astype(int) + 1, 0)
    by_pair = np.maximum(pairs - deleted, 0) / np.maximum(context, 1)
    return bucket, by_pair, np.maximum(words - deleted, 0) / max(1, tokens - deleted), words, bounds


def _held_out_cells(counted: DataFrame, tokens: int) -> DataFrame:
    """How many training words fall in each cell of (context bucket, pair estimate, word estimate)."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket, by_pair, by_word, _, _ = _estimates(batch, tokens, 1)
            level = [
                np.where(x > 0, np.round(_GRID * np.log2(np.maximum(x, 1e-30))) + 1000, 0).astype(np.int64)
                for x in (by_pair, by_word)
            ]
            cell, count = np.unique((bucket << 40) | (level[0] << 20) | level[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(count)], ["cell", "n"])

    found = counted.where("NOT held_out").select("words", "pairs").mapInArrow(cells, "cell long, n long")
    return found.groupBy("cell").agg(F.sum("n").alias("n"))


def mixture_weights(cells: np.ndarray, counts: np.ndarray, floor: float, rounds: int = 50) -> np.ndarray:
    """Weights of the pair, word and flat estimates (columns) for each context bucket (rows)."""
    bucket = cells >> 40
    level = np.column_stack([(cells >> 20) & 0xFFFFF, cells & 0xFFFFF])
    estimates = np.column_stack([np.where(level > 0, 2.0 ** ((level - 1000) / _GRID), 0), np.full(len(cells), floor)])
    weights = np.full((64, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    for _ in range(rounds):
        share = estimates * weights[bucket]
        share *= (counts / share.sum(1))[:, None]
        totals = np.column_stack([np.bincount(bucket, s, 64) for s in share.T]).astype(float)
        # One word's worth of doubt keeps every estimate alive; a context never seen has no pairs.
        totals += 1 / 3
        totals[0, 0] = 0
        weights = totals / totals.sum(1, keepdims=True)
    return weights


def score_texts(
    docs: DataFrame,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Score every text with a model of all texts that are not ``held_out``.

    ``held_out`` is an expression over the column ``id``. Words are runs of
    characters other than ASCII white space, with A-Z read as a-z; each text
    ends with an end mark, which counts as a word. Adds ``n_tokens``,
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (log10 probability by single words, each count raised by one) and
    ``score`` (the mixture's log10 probability).

    Words and pairs are counted by 64-bit hash, over the whole corpus and
    without a cut-off.

    Defined for odd rows: a null text is only an end mark; rows with equal or
    null ids are scored one by one (a null ``held_out`` means training); with
    no training text every word has the flat probability.
    """
    rows, parts = in_blocks(docs, id_col, text_col, block_bytes)
    counted = saved(_counted(rows, parts, F.coalesce(held_out, F.lit(False))), "word-and-pair-counts")
    sums = counted.where("NOT held_out").agg(F.sum("n_tokens").alias("tokens"), F.sum("distinct").alias("distinct")).first()
    tokens, vocabulary = sums.tokens or 0, round(sums.distinct or 0)
    table = _held_out_cells(counted, tokens).toPandas()  # bounded by the grid
    floor = 1 / (vocabulary + 1)
    weights = mixture_weights(table["cell"].to_numpy(np.int64), table["n"].to_numpy(float), floor)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket, by_pair, by_word, words, bounds = _estimates(batch, tokens, 0)
            own = weights[bucket]
            mixed = np.log10(own[:, 0] * by_pair + own[:, 1] * by_word + own[:, 2] * floor)
            base = np.log10((words + 1) / (tokens + vocabulary + 1))
            by_text = lambda x: pa.array(np.add.reduceat(x, bounds[:-1]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    batch["held_out"],
                    pa.array(np.diff(bounds)),
                    by_text((words > 0).astype(np.int64)),
                    pa.array([tokens] * batch.num_rows, pa.int64()),
                    by_text(base),
                    by_text(mixed),
                ],
                [id_col, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return counted.mapInArrow(
        score,
        f"`{id_col}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )
