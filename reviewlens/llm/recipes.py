"""Exact deduplication by recipes of content-defined chunks.

A text is cut wherever the last few bytes hash to a chosen value, so equal
stretches are cut alike wherever they stand. Each distinct chunk is compared
once and stands behind a short identifier from then on; a text becomes the
ordered list of its chunk identifiers, and only these lists are grouped.
Long documents therefore never travel as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm import textbytes as tb
from reviewlens.llm.tables import saved

_SPACES = b" \t\n\r\x0b\f"
_WINDOW = 16
_LONGEST = 1 << 14
_CODES = np.random.default_rng(41).integers(0, 1 << 32, 256, dtype=np.uint32)
_STEP = 0x2C1B3C6D


def normalised(text: bytes) -> bytes:
    """The text with every run of white space replaced by one space."""
    words = b" ".join(text.split())
    if not words:
        return b" " if text else b""
    return b" " * (text[0] in _SPACES) + words + b" " * (text[-1] in _SPACES)


def _rolling(buffer: np.ndarray) -> np.ndarray:
    """For each byte, a hash of the window that ends there."""
    sums, width = _CODES[buffer], 1
    while width < _WINDOW:
        wider = sums.copy()
        wider[width:] += sums[:-width] * np.uint32(pow(_STEP, width, 1 << 32))
        sums, width = wider, 2 * width
    return sums


def chunks(text: bytes) -> list[bytes]:
    """Content-defined pieces of about a kilobyte that join to the text again."""
    if len(text) < 2 * _WINDOW:
        return [text] if text else []
    cuts = np.flatnonzero(_rolling(np.frombuffer(text, np.uint8))[_WINDOW:-1] < 1 << 22) + _WINDOW + 1
    out, at = [], 0
    for end in [*cuts.tolist(), len(text)]:
        out += [text[i : min(i + _LONGEST, end)] for i in range(at, end, _LONGEST)]
        at = end
    return out


def _distinct_chunks(docs: DataFrame, seed: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A few megabytes at a time, so that a task stays small whatever its texts' lengths.
            for some in tb.slices(batch.column(0).cast(pa.binary()).to_pylist(), 8 << 20):
                found = list({c for text in some for c in chunks(normalised(text))})
                digests = [xxhash.xxh3_128_digest(c, seed) for c in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests, pa.binary()), pa.array(found, pa.binary())], ["digest", "chunk"]
                )

    return docs.select("__text").mapInArrow(cut, "digest binary, chunk binary")


def _recipes(docs: DataFrame, id_col: str, seed: int) -> DataFrame:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, hashes = [], []
            for text in map(normalised, batch.column(1).cast(pa.binary()).to_pylist()):
                lists.append(b"".join(xxhash.xxh3_128_digest(c, seed) for c in chunks(text)))
                hashes.append(hashlib.sha256(text).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lists, pa.binary()), pa.array(hashes)], [id_col, "recipe", "text_sha256"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, "__text").mapInArrow(write, f"`{id_col}` {kind}, recipe binary, text_sha256 string")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id of the row that stays for its text, the group's size, and whether it is that row.

    Texts are equal when identical after each run of white space becomes one
    space. The smallest id of a group stays.

    Identifiers are verified: chunks are grouped by identifier and compared
    byte by byte, and should two different chunks ever share one, all
    identifiers are drawn anew from another seed.

    Defined for odd rows: a null text counts as empty, and all empty texts
    are one group; null ids come last; of rows with equal id and text exactly
    one stays; other columns are ignored.
    """
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("__text"))
    for seed in count():
        same = _distinct_chunks(rows, seed).groupBy("digest").agg(F.min("chunk").alias("a"), F.max("chunk").alias("b"))
        if same.where("a <> b").isEmpty():
            break
    lists = saved(
        _recipes(rows, id_col, seed).withColumn("__row", F.monotonically_increasing_id()), "document-recipes"
    )
    first = F.min(F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), F.col("__row").alias("row")))
    groups = lists.groupBy("recipe").agg(first.alias("first"), F.count(F.lit(1)).alias("group_size"))
    # Stored first, so that the join below can split a group that holds much of the corpus.
    groups = saved(groups.where("group_size > 1"), "duplicate-groups")
    found = lists.join(groups, "recipe", "left")
    return found.select(
        id_col,
        F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | (F.col("first.row") == F.col("__row"))).alias("kept"),
        "text_sha256",
    )
