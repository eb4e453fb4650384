"""Blocks of texts that look things up in a table too large for any one machine.

Corpus-wide lookups (the count of a phrase, the token ids of a word) would
cost a shuffled row for each occurrence. Instead texts are dealt into blocks
of a few megabytes. A block asks for each distinct key once, in one message to
each part of the key space that holds any; the part answers each message in
the order asked. Answers thus carry no keys, and frequent keys reach a part
once for each block, however often they occur. A block never sends more
messages than it has distinct keys, however many parts there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, id_col: str, text_col: str, block_bytes: int) -> tuple[DataFrame, int]:
    """The rows' ids and compressed texts with a block number, and how many blocks there are.

    Column names become ``block``, ``id`` and ``packed``. A null text is
    empty. Rows with equal ids are spread by their length.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    total = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            packed = [squeeze(t) for t in batch.column(2).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(packed, pa.binary())], ["block", "id", "packed"])

    block = F.pmod(F.xxhash64(id_col, F.octet_length(text)), F.lit(blocks)).cast("int")
    rows = rows.select(block.alias("block"), F.col(id_col).alias("id"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(pack, f"block int, id {kind}, packed binary"), blocks


def texts_of(block: pa.Table) -> list[bytes]:
    """A block's texts in full."""
    expand = zstandard.ZstdDecompressor().decompress
    return [expand(t) for t in block.column("packed").to_pylist()]


def runs_by_part(keys: np.ndarray, parts: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Parts of the key space that hold any of the ascending 64-bit keys, and each one's run among them."""
    half = np.uint64(32)
    part = ((keys >> half) * np.uint64(parts)) >> half
    first = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
    return part[first].astype(np.int32), list(zip(first, [*first[1:], len(keys)]))


def pack_numbers(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in the fewest bytes that hold the largest; the first byte tells how many."""
    kind = np.min_scalar_type(int(values.max()) if len(values) else 0)
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def unpack_numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1)


def pack_sorted(keys: np.ndarray) -> bytes:
    """Ascending 64-bit keys as differences, high bytes together, which compress well."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(data: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()
    return np.cumsum(steps, dtype=np.uint64)
