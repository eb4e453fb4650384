"""Quality rules: an isolation forest over the statistics that rules are made of.

Hand-set rules cut each statistic on its own. The forest instead asks how
easily random splits set a document apart from the corpus in all statistics
together: documents that need few splits are anomalous. How few is too few
is read off labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm import textbytes as tb
from reviewlens.llm.tables import saved

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_IS_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)


def _repeated(hashes: np.ndarray) -> int:
    """Words inside a three-word window that occurs twice or more."""
    keys = tb.windows(hashes, 3)
    if len(keys) < 2:
        return 0
    _, where, counts = np.unique(keys, return_inverse=True, return_counts=True)
    hit = np.zeros(len(hashes), bool)
    again = counts[where] > 1
    for i in range(3):
        hit[i : i + len(again)] |= again
    return int(hit.sum())


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.binary()).to_pylist()
        buffer, begins = tb.joined(texts)
        starts, hashes = tb.word_hashes(buffer)
        bounds = np.append(np.searchsorted(starts, begins), len(starts))
        letters = ((buffer & 0xC0) != 0x80) & ~tb.is_space(buffer)
        columns = {
            "n_words": np.diff(bounds),
            "word_chars": tb.sums_by_text(letters, begins),
            "n_symbols": tb.sums_by_text(_IS_SYMBOL[buffer], begins),
            "n_dup_lines": np.fromiter(map(_repeated_lines, texts), np.int64, len(texts)),
            "n_repeat_words": np.fromiter(
                (_repeated(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])), np.int64, len(texts)
            ),
            "n_upper": tb.sums_by_text(_IS_UPPER[buffer], begins),
        }
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(c, pa.int64()) for c in columns.values())], [batch.schema.names[0], *columns]
        )


def rule_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: words, characters in words, symbols, repeated lines and words, capitals.

    A null text has no words. Rows with equal ids stay separate rows.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("__text"))
    counts = ", ".join(f"{c} long" for c in (*STATISTICS, "n_upper"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(_measure, f"`{id_col}` {kind}, {counts}")


def _features(s) -> np.ndarray:
    """Shares and log sizes in which ordinary documents of any length look alike."""
    words, chars = np.maximum(s["n_words"], 1), np.maximum(s["word_chars"], 1)
    return np.column_stack(
        [
            np.sqrt(s["n_symbols"] / chars),
            s["n_upper"] / chars,
            (s["n_repeat_words"] / words) ** 2,
            np.log2(s["word_chars"] / words + 1),
            np.minimum(10 * s["n_dup_lines"] / words, 1) ** 2,
        ]
    ).astype(np.float64)


def _mean_path(n: np.ndarray) -> np.ndarray:
    """Mean depth of a random search tree over n points: what an unsplit leaf still hides."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1), n == 2)


@dataclass(frozen=True)
class IsolationForest:
    """Trees as full binary heaps: per node a feature, a cut, and a path length where it ends."""

    feature: np.ndarray
    cut: np.ndarray
    length: np.ndarray
    depth: int
    normal: float

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int, sample: int, seed: int) -> IsolationForest:
        rng = np.random.default_rng(seed)
        depth = max(1, int(np.ceil(np.log2(max(2, min(sample, len(rows)))))))
        nodes = 2 ** (depth + 1)
        feature, cut = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), np.inf)
        length = np.zeros((trees, nodes))
        for t in range(trees):
            at = {1: rows[rng.permutation(len(rows))[:sample]]}
            for node in range(1, nodes):
                own = at.pop(node, rows[:0])
                level = node.bit_length() - 1
                length[t, node] = level + _mean_path(len(own))
                low, high = (own.min(0), own.max(0)) if len(own) else (np.zeros(0), np.zeros(0))
                open_ = np.flatnonzero(low < high)
                if level == depth or not len(open_):
                    continue
                f = rng.choice(open_)
                c = rng.uniform(low[f], high[f])
                feature[t, node], cut[t, node], length[t, node] = f, c, -1
                at[2 * node], at[2 * node + 1] = own[own[:, f] <= c], own[own[:, f] > c]
        return cls(feature, cut, length, depth, float(_mean_path(min(sample, max(len(rows), 2)))) or 1.0)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly from 0 to 1: two to the power of minus the mean path over the usual path."""
        total = np.zeros(len(rows))
        each = np.arange(len(rows))
        for feature, cut, length in zip(self.feature, self.cut, self.length):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                going = length[node] < 0
                node = np.where(going, 2 * node + (rows[each, feature[node]] > cut[node]), node)
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / self.normal)


def _threshold(cells: list, clean_weight: float) -> float:
    """The cut in anomaly, from counts per thousandth, highest first."""
    clean, junk = sum(c["clean"] for c in cells), sum(c["junk"] for c in cells)
    best, threshold, lost, caught = 0.0, 1.0, 0, 0
    if not clean or not junk:
        return threshold
    for cell in cells:
        lost, caught = lost + cell["clean"], caught + cell["junk"]
        gain = caught / junk - clean_weight * lost / clean
        if gain > best:
            best, threshold = gain, (cell["cell"] - 1) / 1000
    return threshold


def _first_by_hash(rows: DataFrame, id_col: str, n: int):
    """The ``n`` rows with the smallest id hashes, in pandas.

    Rows are first cut at the hash below which about twice as many lie, so
    that tasks don't each send ``n`` rows of which most are then left out.
    """
    total, order = rows.count(), F.xxhash64(id_col)
    cut = min((1 << 64) - 1, (2 * n << 64) // max(1, total)) - (1 << 63)
    found = rows.where(order <= cut).orderBy(order, *STATISTICS).limit(n).toPandas()
    if len(found) < min(n, total):  # few different ids, with large hashes
        found = rows.orderBy(order, *STATISTICS).limit(n).toPandas()
    return found


def quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    trees: int = 200,
    sample: int = 256,
    fit_rows: int = 20_000,
    clean_weight: float = 4.0,
    seed: int = 7,
) -> DataFrame:
    """Rule statistics of every document, whether a plain rule fails, and the forest's verdict.

    The trees are drawn from at most ``fit_rows`` documents (those with the
    smallest id hashes), which bounds the model. The anomaly threshold is the
    one that best separates documents labelled 0 from those labelled 1, where
    losing a share of the clean ones counts ``clean_weight`` times as much as
    keeping that share of the others. Without both labels nothing is rejected
    beyond the plain rule.

    Defined for odd rows: a null text counts as empty and fails the plain
    rule (fewer than 50 words); rows with a null or repeated id are each
    judged on their own; other columns are ignored.
    """
    stats = saved(rule_statistics(docs, id_col, text_col), "rule-statistics")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = stats.withColumn("base_failed", base_failed)

    drawn = _first_by_hash(stats.where("NOT base_failed"), id_col, fit_rows)
    forest = IsolationForest.fit(_features(drawn), trees, sample, seed) if len(drawn) else None

    def judge(batches: Iterator) -> Iterator:
        for pdf in batches:
            pdf["anomaly"] = forest.score(_features(pdf)) if forest and len(pdf) else 0.0
            yield pdf

    schema = stats.schema.simpleString()[7:-1] + ",anomaly:double"
    scored = stats.mapInPandas(judge, schema.replace("struct<", ""))

    marks = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("__id")).agg(F.max(label_col).alias("__clean"))
    cells = (
        scored.where("NOT base_failed")
        .join(marks, F.col(id_col) == F.col("__id"))
        .groupBy(F.ceil(F.col("anomaly") * 1000).alias("cell"))
        .agg(F.sum(F.col("__clean").cast("long")).alias("clean"), F.sum(1 - F.col("__clean").cast("long")).alias("junk"))
        .orderBy(F.desc("cell"))
        .collect()  # at most 1001 cells
    )
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= _threshold(cells, clean_weight)))
