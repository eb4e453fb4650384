"""Raw review lines and catalog listings, read under declared all-string schemas.

The exports arrive either as header CSV shards or as Parquet files holding the
same all-string columns. Either way a required column that is absent is an
error, not a column of NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reviewlens.columns import (
    RAW_CATALOG_COLUMNS,
    RAW_REVIEW_COLUMNS,
    REQUIRED_CATALOG_COLUMNS,
    REQUIRED_REVIEW_COLUMNS,
    string_schema,
)
from reviewlens.sources.csv import read_csv_shards


class MissingColumnError(ValueError):
    """A raw input lacks a column that ingest needs."""


@dataclass(frozen=True)
class RawInputs:
    """Where the raw exports live and in which format ('csv' or 'parquet')."""

    reviews: tuple[str, ...]
    catalog: tuple[str, ...]
    feed: tuple[str, ...] = ()
    fmt: str = "parquet"

    @classmethod
    def from_folder(cls, folder: str, fmt: str = "parquet") -> "RawInputs":
        """The conventional layout: review_rows and product_catalog tables or CSV exports, beside the review_feed table."""
        folder = folder.rstrip("/")
        feed = (f"{folder}/review_feed.parquet",)
        if fmt == "parquet":
            return cls(
                (f"{folder}/review_rows.parquet",),
                (f"{folder}/product_catalog.parquet",),
                feed,
                fmt,
            )
        return cls((f"{folder}/reviews_*.csv",), (f"{folder}/product_info.csv",), feed, fmt)

    def all_paths(self) -> list[str]:
        """Review and catalog paths, the inputs the stored tables depend on."""
        return list(self.reviews) + list(self.catalog)


def _read_parquet_strings(spark: SparkSession, paths, columns, required) -> DataFrame:
    found = spark.read.parquet(*paths).schema
    names = {f.name: f.dataType for f in found.fields}
    missing = [c for c in required if c not in names]
    if missing:
        raise MissingColumnError(f"{list(paths)} lacks required columns {missing}")
    wrong = [c for c in columns if c in names and names[c] != T.StringType()]
    if wrong:
        raise MissingColumnError(f"{list(paths)} columns {wrong} are not strings")
    present = [c for c in columns if c in names]
    return spark.read.schema(string_schema(present)).parquet(*paths)


def read_raw_reviews(spark: SparkSession, inputs: RawInputs) -> DataFrame:
    """Raw review lines, every column a string."""
    if inputs.fmt == "csv":
        return read_csv_shards(spark, list(inputs.reviews), REQUIRED_REVIEW_COLUMNS)
    return _read_parquet_strings(spark, inputs.reviews, RAW_REVIEW_COLUMNS, REQUIRED_REVIEW_COLUMNS)


def read_raw_catalog(spark: SparkSession, inputs: RawInputs) -> DataFrame:
    """Raw catalog listings, every column a string."""
    if inputs.fmt == "csv":
        return read_csv_shards(spark, list(inputs.catalog), REQUIRED_CATALOG_COLUMNS)
    return _read_parquet_strings(spark, inputs.catalog, RAW_CATALOG_COLUMNS, REQUIRED_CATALOG_COLUMNS)
