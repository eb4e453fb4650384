"""Header CSV shards: the export format of reviews and catalog listings.

Fields may hold commas, double quotes and line breaks, so files are read and
written with ``"`` as both quote and escape character and with multi-line
records. Every column is read as a string under a declared schema; a shard
whose header names the columns in another order than the first shard is
rejected rather than silently misread by position.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.columns import string_schema
from reviewlens.store import list_files

# Reader and writer options shared by every CSV file of the workload.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}

# The writer trims values unless told not to; values must round-trip as is.
CSV_WRITE_OPTIONS = {
    **CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
}


class ShardHeaderError(ValueError):
    """A set of CSV shards whose headers disagree, or lack a required column."""


def shard_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per shard: its path, its header and whether it matches the first shard's.

    Spark's own reader takes the header from a file's first line, on any file system.
    """

    def header(file: str) -> str:
        return ",".join(spark.read.options(**CSV_OPTIONS).csv(file).columns)

    files = [f for p in paths for f in list_files(spark, p)]
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(header, files))
    rows = [(file, found, headers[0], found == headers[0]) for file, found in zip(files, headers)]
    return spark.createDataFrame(rows, "shard string, header string, expected string, matches boolean")


def check_shard_headers(spark: SparkSession, paths: list[str], required: tuple[str, ...]) -> list[str]:
    """The common header of all shards; raises ShardHeaderError if any disagree."""
    rows = shard_headers(spark, paths).collect()
    if not rows:
        raise ShardHeaderError(f"no CSV shards under {paths}")
    first = rows[0].expected.split(",")
    missing = [c for c in required if c not in first]
    if missing:
        raise ShardHeaderError(f"shards under {paths} lack required columns {missing}")
    wrong = [r.shard for r in rows if not r.matches]
    if wrong:
        raise ShardHeaderError(f"{wrong} headers differ from the first shard's header {first}")
    return first


def read_csv_shards(spark: SparkSession, paths: list[str], required: tuple[str, ...] = ()) -> DataFrame:
    """All shards as one all-string table, after checking that their headers agree.

    The declared schema follows the shared header, and ``enforceSchema`` is
    off, so Spark also checks each file's header as it opens it.
    """
    header = check_shard_headers(spark, paths, required)
    return (
        spark.read.schema(string_schema(header))
        .options(**CSV_OPTIONS)
        .option("enforceSchema", "false")
        .csv(paths)
    )


def write_csv_shards(df: DataFrame, path: str, min_shards: int = 1) -> None:
    """Write a table as header CSV shards that read back unchanged.

    Each partition becomes one shard, so a large table is written by as
    many tasks as it has partitions; a table with fewer than ``min_shards``
    partitions is first spread over ``min_shards``.
    """
    out = df if df.rdd.getNumPartitions() >= min_shards else df.repartition(min_shards)
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_ordered_csv(df: DataFrame, path: str, order: Sequence[str | Column]) -> None:
    """Write a report as one header CSV file with its rows in ``order``.

    Reports are summaries: one row for each product at most. The rows are
    sorted by the task that writes them.
    """
    ordered = df.repartition(1).sortWithinPartitions(*order)
    ordered.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report, all columns as strings."""
    return spark.read.options(**CSV_OPTIONS).csv(path)
