"""Sharding by extendible hashing: a directory over hash prefixes that splits only full buckets.

All documents start in one bucket. A bucket above the byte limit is split on
the next bit of its documents' hashes, and so on, until every bucket fits.
Growing the corpus therefore only ever splits full shards; all others keep
their documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.tables import saved

_FIRST_BITS, _MORE_BITS, _ALL_BITS = 16, 4, 128


def _bits(at: int, width: int) -> Column:
    """Bits ``at`` to ``at + width`` of a document: its key's hash, then its row's."""
    source = "__hash" if at < 64 else "__spare"
    shifted = F.shiftrightunsigned(source, 64 - at % 64 - width)
    return F.lpad(F.bin(shifted.bitwiseAND((1 << width) - 1)), width, "0")


def assign_shards(
    docs: DataFrame,
    limit_bytes: int = 64 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    carried: Sequence[str] = (),
) -> DataFrame:
    """Per document: its shard (the hash prefix that the directory gives it), its own and its shard's bytes.

    No shard exceeds ``limit_bytes`` unless it holds one document that does
    so by itself. Shards follow the ids alone and are the same in each run.

    Defined for odd rows: a null text has no bytes; rows with equal or null
    ids share their hash, and only where such rows overfill a shard are they
    spread by a hash of their position instead; of the other columns, those
    named in ``carried`` stay on their row.
    """
    rows = docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64(id_col).alias("__hash"),
        F.xxhash64(F.monotonically_increasing_id()).alias("__spare"),
        *carried,
    )
    open_rows = saved(rows, "shard-sizes").withColumn("__prefix", F.lit(""))
    done, depth = [], 0
    while depth < _ALL_BITS:
        width = _MORE_BITS if depth else _FIRST_BITS
        cells = open_rows.groupBy("__prefix", _bits(depth, width).alias("__next")).agg(
            F.sum("n_bytes").alias("bytes"), F.count(F.lit(1)).alias("rows")
        )
        # The directory's nodes between here and the finest cells, with their sizes.
        nodes = (
            cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(width))).alias("level"))
            .groupBy("__prefix", F.expr("left(__next, level)").alias("path"))
            .agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
            .withColumn("fits", (F.col("bytes") <= limit_bytes) | (F.col("rows") == 1))
        )
        # A cell's shard is the shortest path towards it whose bucket fits.
        found = (
            cells.select("__prefix", "__next", F.explode(F.sequence(F.lit(0), F.lit(width))).alias("level"))
            .withColumn("path", F.expr("left(__next, level)"))
            .join(nodes.where("fits").select("__prefix", "path", F.col("bytes").alias("shard_bytes")), ["__prefix", "path"])
            .groupBy("__prefix", "__next")
            .agg(F.min(F.struct("level", "path", "shard_bytes")).alias("leaf"))
        )
        directory = saved(
            cells.select("__prefix", "__next").join(found, ["__prefix", "__next"], "left"), "shard-directory"
        )
        placed = open_rows.withColumn("__next", _bits(depth, width)).join(directory, ["__prefix", "__next"])
        done.append(
            placed.where("leaf IS NOT NULL").select(
                id_col, F.concat("__prefix", "leaf.path").alias("shard"), "n_bytes", "leaf.shard_bytes", *carried
            )
        )
        depth += width
        if directory.where("leaf IS NULL").isEmpty():
            break
        open_rows = placed.where("leaf IS NULL").select(
            id_col, "n_bytes", "__hash", "__spare", F.concat("__prefix", "__next").alias("__prefix"), *carried
        )
        open_rows = saved(open_rows, "shard-overflow")
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def write_shards(
    docs: DataFrame, path: str, limit_bytes: int = 64 << 20, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the documents as one folder for each shard, ``shard=p<hash prefix>``, by :func:`assign_shards`.

    Every row is written once with all its columns, whatever its id. Where the
    documents have a column ``shard`` of their own, folders are named ``shard_``.
    """
    name = "shard"
    while name in map(str.lower, docs.columns):
        name += "_"
    rows = docs.select(id_col, text_col, F.struct("*").alias("__row"))
    placed = assign_shards(rows, limit_bytes, id_col, text_col, ["__row"])
    placed = placed.select("__row.*", F.concat(F.lit("p"), "shard").alias(name))
    placed.repartition(name).write.partitionBy(name).parquet(path)
