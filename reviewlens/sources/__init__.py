"""Readers and writers: raw exports, CSV shards and reports, the review feed."""

from reviewlens.sources.csv import (
    ShardHeaderError,
    check_shard_headers,
    read_csv_shards,
    read_report,
    shard_headers,
    write_csv_shards,
    write_ordered_csv,
)
from reviewlens.sources.raw import MissingColumnError, RawInputs, read_raw_catalog, read_raw_reviews

__all__ = [
    "MissingColumnError",
    "RawInputs",
    "ShardHeaderError",
    "check_shard_headers",
    "read_csv_shards",
    "read_raw_catalog",
    "read_raw_reviews",
    "read_report",
    "shard_headers",
    "write_csv_shards",
    "write_ordered_csv",
]
