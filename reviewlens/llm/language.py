"""Language identification by fusing evidence: text, declared language, address suffix and host.

Each source of evidence speaks through a probability, and Bayes' rule
multiplies them. How far a declaration or an address suffix can be trusted,
and what a host usually publishes, is learned from the pages themselves:
their text posteriors are summed by declared language, suffix, domain and
host. A host with few pages leans on its domain, a domain on the whole web.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm import textbytes as tb
from reviewlens.llm.tables import saved

_WIDTH = 1 << 15
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32

_HIDDEN = re.compile(r"<(script|style|nav|noscript|template)\b.*?</\1\s*>|<!--.*?-->", re.S | re.I)
_TAG = re.compile(r"<[^>]*>")
_DECLARED = r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?\s*([a-z]{2,3})"""


@dataclass(frozen=True)
class TextModel:
    """Log-probability of each hashed three-byte sequence (rows) in each language (columns)."""

    languages: list[str]
    log_probability: np.ndarray


def _sequences(text: bytes) -> np.ndarray:
    """Hashed three-byte sequences of a text, with A-Z read as a-z."""
    codes = _LOWER[np.frombuffer(b" " + text + b" ", np.uint8)]
    if len(codes) < 3:
        return np.zeros(0, np.int64)
    return (((codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(17)


def text_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> TextModel:
    """Count byte sequences of all documents with a known language.

    The model has a fixed number of rows and a column of 128 KB for each
    language, so it grows with the number of languages, not with the texts.
    Null texts and languages are skipped.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            by_language: dict[str, list[bytes]] = {}
            for text, lang in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist()):
                by_language.setdefault(lang, []).append(text)
            for lang, texts in by_language.items():
                for some in tb.slices(texts):
                    counts = np.bincount(_sequences(b" ".join(some)), minlength=_WIDTH)
                    totals[lang] = totals.get(lang, 0) + counts
        for lang, counts in totals.items():
            slots = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(slots), pa.string()), pa.array(slots), pa.array(counts[slots])],
                ["lang", "slot", "n"],
            )

    known = docs.select(F.col(text_col).cast("string").alias("text"), F.lower(lang_col).alias("lang")).dropna()
    counts = known.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    counts = saved(counts, "language-sequences")
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    table = np.full((_WIDTH, max(1, len(languages))), 0.5)
    place = {lang: i for i, lang in enumerate(languages)}
    cells = counts.toPandas()  # bounded by the table's size
    table[cells["slot"], cells["lang"].map(place).astype(int)] += cells["n"]
    return TextModel(languages or ["und"], np.log(table / table.sum(0)).astype(np.float32))


def visible_text(markup: str) -> str:
    """What a reader sees of a page, without menus and scripts."""
    return html.unescape(_TAG.sub(" ", _HIDDEN.sub(" ", markup)))


def _shares_sum(column: str) -> Column:
    """Sum of a column of language shares, whose plan is as small for many languages as for two."""
    return vector_to_array(Summarizer.sum(array_to_vector(column)))


def _smoothed(own: np.ndarray, parent: np.ndarray, strength: float) -> np.ndarray:
    """Language shares of each row's pages, leaning on the parent's shares."""
    return (own + strength * parent) / (own.sum(1, keepdims=True) + strength)


def identify(
    pages: DataFrame,
    model: TextModel,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    text_trust: float = 0.1,
    strength: float = 4.0,
) -> DataFrame:
    """Per page: its likeliest language and that language's probability, with the evidence used.

    ``text_trust`` tempers the text's likelihood, whose overlapping sequences
    are not independent. ``strength`` is how many pages' worth of weight a
    parent has against a child in the host hierarchy.

    Defined for odd rows: a null or empty page is judged by its address, a
    null address by the whole web's shares, and nulls in both give the
    commonest language; rows with equal ids are judged one by one; other
    columns are ignored.
    """
    size = len(model.languages)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros((batch.num_rows, size))
            for i, markup in enumerate(batch.column(1).to_pylist()):
                for some in tb.slices([visible_text(markup or "").encode()]):
                    scores[i] += model.log_probability[_sequences(some[0])].sum(0, dtype=float) * text_trust
            scores -= scores.max(1, keepdims=True)
            odds = np.exp(scores)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    *batch.columns[2:],
                    pa.array(scores.tolist(), pa.list_(pa.float64())),
                    pa.array((odds / odds.sum(1, keepdims=True)).tolist(), pa.list_(pa.float64())),
                ],
                [id_col, "host", "declared", "__text", "__posterior"],
            )

    host = F.lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce(html_col, F.lit("")), _DECLARED, 1))
    rows = pages.select(id_col, F.col(html_col).cast("string"), host.alias("host"), declared.alias("declared"))
    kind = rows.schema[0].dataType.simpleString()
    read_pages = rows.mapInArrow(
        read, f"`{id_col}` {kind}, host string, declared string, __text array<double>, __posterior array<double>"
    )
    read_pages = saved(
        read_pages.withColumn("suffix", F.substring_index("host", ".", -1)).withColumn(
            "domain", F.substring_index("host", ".", -2)
        ),
        "page-evidence",
    )

    for key in ("declared", "suffix", "domain", "host"):
        table = saved(read_pages.groupBy(key).agg(_shares_sum("__posterior").alias(f"__{key}")), f"languages-by-{key}")
        if key == "declared":
            everywhere = table.groupBy(F.lit(1)).agg(_shares_sum("__declared").alias("all")).first()
        read_pages = read_pages.join(table, key, "left")
    shares = np.array(everywhere["all"] if everywhere else [0.0] * size) + 1
    shares /= shares.sum()

    def fuse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = {c: batch[c].flatten().to_numpy().reshape(-1, size) for c in batch.schema.names if c.startswith("__")}
            score = shared["__text"].copy()
            # How likely pages in each language carry this page's declaration or suffix, against pages at large.
            for key in ("declared", "suffix"):
                told, known = shared[f"__{key}"], pc.not_equal(batch[key], "").to_numpy(zero_copy_only=False)
                weight = np.log((told + shares) / (told.sum(1, keepdims=True) + 1) / shares)
                score += np.where(known[:, None], weight, 0)
            # A page is no evidence of what else its host publishes.
            others = {c: np.maximum(shared[f"__{c}"] - shared["__posterior"], 0) for c in ("domain", "host")}
            score += np.log(_smoothed(others["host"], _smoothed(others["domain"], shares, strength), strength))
            best = score.argmax(1)
            odds = np.exp(score - score.max(1, keepdims=True)).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch[id_col], pa.array([model.languages[i] for i in best], pa.string()), pa.array(1 / odds), batch["declared"], batch["host"]],
                [id_col, "lang", "probability", "declared", "host"],
            )

    fused = read_pages.mapInArrow(fuse, f"`{id_col}` {kind}, lang string, probability double, declared string, host string")
    return fused.withColumns({c: F.nullif(c, F.lit("")) for c in ("declared", "host")})
