"""Quality classifier: a factorisation machine over hashed words, structure and metadata.

Besides a weight for each feature, the machine learns a short vector for
each, and the product of two vectors is the weight of that pair. The pairs
need no enumeration: their sum is half of (the squared sum of the vectors,
less the sum of their squares), so scoring is linear in a document's features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm import textbytes as tb

_BYTES = np.arange(256)
_KINDS = {
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "symbols": np.isin(_BYTES, list(b"#*$%&|<>=_{}[]\\^~@")),
    "marks": np.isin(_BYTES, list(b".,;:!?'\"()-")),
    "breaks": _BYTES == 10,
}
STRUCTURE = (*_KINDS, "word length", "distinct words", "distinct pairs", "size", "constant")


@dataclass(frozen=True)
class Features:
    """Sparse rows: for each text its hashed words with weights, and its structure as a dense row."""

    bounds: np.ndarray
    words: np.ndarray
    weights: np.ndarray
    dense: np.ndarray


def features(texts: list[bytes], width: int) -> Features:
    """Hashed words, weighted so that each text's squares add up to one, and structure statistics."""
    buffer, begins = tb.joined(texts)
    starts, hashes = tb.word_hashes(buffer, lower=True)
    bounds = np.append(np.searchsorted(starts, begins), len(starts))
    sizes = np.diff(np.append(begins, len(buffer))).astype(float)
    count = np.diff(bounds)
    dense = np.zeros((len(texts), len(STRUCTURE)), np.float32)
    for i, kind in enumerate(_KINDS.values()):
        dense[:, i] = np.sqrt(np.minimum(tb.sums_by_text(kind[buffer], begins) / sizes, 1))
    dense[:, -5] = np.log2(1 + sizes / np.maximum(count, 1)) / 8
    dense[:, -2] = np.log2(1 + count) / 16
    dense[:, -1] = 1
    words, weights, ends = [], [], [0]
    for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        own = hashes[a:b]
        slots, counts = np.unique(own % np.uint64(width), return_counts=True)
        value = 1 + np.log(counts)
        words.append(slots.astype(np.int64))
        weights.append(value / np.sqrt((value**2).sum() or 1))
        ends.append(ends[-1] + len(slots))
        if b - a > 1:
            dense[i, -4] = len(slots) / (b - a)
            dense[i, -3] = len(np.unique(tb.windows(own, 2))) / (b - a - 1)
    flat = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
    return Features(np.array(ends), flat(words, np.int64), flat(weights, np.float32), dense)


@dataclass
class FactorisationMachine:
    """Weights and vectors: one row for each hashed word, then one for each structure statistic."""

    linear: np.ndarray
    vectors: np.ndarray
    width: int

    def _sums(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        rows = len(x.dense)
        words = np.column_stack([self.linear, self.vectors])[x.words] * x.weights[:, None]
        filled = np.flatnonzero(np.diff(x.bounds))
        total, squares = np.zeros((2, rows, words.shape[1]), np.float32)
        if len(filled):
            total[filled] = np.add.reduceat(words, x.bounds[filled])
            squares[filled] = np.add.reduceat(words**2, x.bounds[filled])
        own = np.column_stack([self.linear, self.vectors])[self.width :]
        return total + x.dense @ own, squares + x.dense**2 @ own**2

    def score(self, x: Features) -> np.ndarray:
        """Probability of label 1 for each text."""
        total, squares = self._sums(x)
        value = total[:, 0] + 0.5 * (total[:, 1:] ** 2 - squares[:, 1:]).sum(1)
        return 1 / (1 + np.exp(-np.clip(value.astype(float), -30, 30)))

    @classmethod
    def fit(
        cls, x: Features, label: np.ndarray, width: int, rank: int, rounds: int, decay: float, seed: int
    ) -> FactorisationMachine:
        """Logistic loss, by adaptive steps over mini-batches; few rows are gone over more often."""
        rng = np.random.default_rng(seed)
        size = width + len(STRUCTURE)
        table = np.column_stack([np.zeros(size), rng.normal(0, 0.05, (size, rank))]).astype(np.float32)
        spread = np.full_like(table, 1e-4)
        for _ in range(max(rounds, min(100, 40_000 // len(label)))):
            for some in np.array_split(rng.permutation(len(label)), max(1, len(label) // 256)):
                part = _take(x, some)
                machine = cls(table[:, 0], table[:, 1:], width)
                total, _ = machine._sums(part)
                error = (machine.score(part) - label[some]).astype(np.float32) / len(some)
                row = np.repeat(np.arange(len(some)), np.diff(part.bounds))
                # d value / d entry: x for the weight, x (sum - own x) for the vector.
                outer = total.copy()
                outer[:, 0] = 1
                own = table[part.words] * part.weights[:, None]
                own[:, 0] = 0
                step = (outer[row] - own) * (part.weights * error[row])[:, None]
                touched, place = np.unique(part.words, return_inverse=True)
                order = np.argsort(place, kind="stable")
                begins = np.searchsorted(place[order], np.arange(len(touched)))
                slope = np.add.reduceat(step[order], begins) if len(touched) else step
                dense_own = table[width:].copy()
                dense_own[:, 0] = 0
                dense = part.dense.T @ (outer * error[:, None]) - dense_own * (part.dense**2 * error[:, None]).sum(0)[:, None]
                at = np.concatenate([touched, np.arange(width, size)])
                slope = np.concatenate([slope, dense]) + decay * table[at]
                spread[at] += slope**2
                table[at] -= 0.1 * slope / np.sqrt(spread[at])
        return cls(table[:, 0], table[:, 1:], width)


def _take(x: Features, rows: np.ndarray) -> Features:
    sizes = np.diff(x.bounds)[rows]
    ends = np.append(0, np.cumsum(sizes))
    at = np.arange(ends[-1]) + np.repeat(x.bounds[rows] - ends[:-1], sizes)
    return Features(ends, x.words[at], x.weights[at], x.dense[rows])


def _together(parts: list[Features]) -> Features:
    sizes = np.concatenate([np.diff(p.bounds) for p in parts])
    words, weights, dense = (np.concatenate([getattr(p, f) for p in parts]) for f in ("words", "weights", "dense"))
    return Features(np.append(0, np.cumsum(sizes)), words, weights, dense)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    fit_rows: int = 6000,
    width: int = 1 << 15,
    rank: int = 4,
    rounds: int = 6,
    decay: float = 1e-5,
    seed: int = 3,
) -> FactorisationMachine | None:
    """Fit the machine on labelled texts; ``labels`` gives ids a 0/1 label.

    It learns from at most ``fit_rows`` labelled ids, those with the smallest
    id hashes, which bounds the one step that a single process does. Null
    labels are skipped, and of several labels for an id the highest counts.
    Without labelled texts there is no machine.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("__text")
    marks = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    marks = marks.groupBy(F.col(id_col).alias("__id")).agg(F.max(label_col).cast("double").alias("__label"))
    marks = marks.withColumn("__order", F.xxhash64("__id"))
    # First the cut in hash order, then only the texts below it.
    cut = marks.select("__order").orderBy("__order").limit(fit_rows).agg(F.max("__order")).first()[0]
    if cut is None:
        return None
    drawn = docs.where(F.xxhash64(id_col) <= cut).select(F.col(id_col).alias("__id"), text)
    drawn = drawn.join(marks.where(F.col("__order") <= cut), "__id").orderBy("__order", "__text").limit(fit_rows)
    sample = drawn.select("__text", "__label").toPandas()
    if not len(sample):
        return None
    x = _together([features(some, width) for some in tb.slices([t.encode() for t in sample["__text"]])])
    return FactorisationMachine.fit(x, sample["__label"].to_numpy(), width, rank, rounds, decay, seed)


def quality_score(machine: FactorisationMachine | None, text_col: str = "text") -> Column:
    """Score of each row's text from 0 to 1, higher where label 1 is likelier.

    Features come from the text and its size alone: ids, languages and
    sources are not read. A null text counts as empty and is scored by its
    structure; without a machine every score is 0.5.
    """

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        # A megabyte at a time: the features of a text take many times its size.
        parts = [
            machine.score(features(some, machine.width)) if machine else np.full(len(some), 0.5)
            for some in tb.slices(text.cast(pa.binary()).to_pylist(), 1 << 20)
        ]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return score(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
