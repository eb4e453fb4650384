"""Header CSV shards: exact round trips and refused header mismatches."""

from __future__ import annotations

import pytest

from reviewlens.sources.csv import ShardHeaderError, read_csv_shards, shard_headers, write_csv_shards
from reviewlens.testing import first_difference, spark_rows

# Made-up field values that a naive CSV reader or writer would damage.
AWKWARD = [
    ("1", 'says "great", buys again', "line one\nline two", "  padded  "),
    ("2", "comma, inside", 'quote " alone', "émoji 😀 ok"),
    ("3", None, "", "trailing space "),
    ("4", '""', "\r\nwindows break", "#not a comment"),
]
SCHEMA = "id string, a string, b string, c string"


def test_round_trip_is_exact(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    write_csv_shards(df, scratch_dir + "/shards", 3)
    back = read_csv_shards(spark, [scratch_dir + "/shards"], ("id", "a", "b", "c"))
    expected = [tuple(None if v == "" else v for v in row) for row in AWKWARD]
    got = [tuple(None if v == "" else v for v in row) for row in spark_rows(back)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_reordered_shard_is_refused(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    write_csv_shards(df, scratch_dir + "/ok", 2)
    write_csv_shards(df.select("c", "b", "a", "id"), scratch_dir + "/swapped", 1)
    with pytest.raises(ShardHeaderError):
        read_csv_shards(spark, [scratch_dir + "/ok", scratch_dir + "/swapped"], ("id",))
    listing = shard_headers(spark, [scratch_dir + "/ok", scratch_dir + "/swapped"]).collect()
    assert all(r.matches == ("/ok/" in r.shard) for r in listing)
    assert any(not r.matches for r in listing)


def test_missing_required_column_is_refused(spark, scratch_dir):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    write_csv_shards(df.select("id", "a"), scratch_dir + "/narrow", 1)
    with pytest.raises(ShardHeaderError):
        read_csv_shards(spark, [scratch_dir + "/narrow"], ("id", "c"))


def test_review_lines_round_trip(spark, data_root):
    from reviewlens.plans import queries

    folder = f"{data_root}/odd"
    back = queries.csv_roundtrip_reviews(spark, folder)
    raw = spark.read.parquet(f"{folder}/review_rows.parquet").select(*back.columns)
    def empty_as_null(rows):
        return [tuple(None if v == "" else v for v in r) for r in rows]

    assert first_difference(empty_as_null(spark_rows(back)), empty_as_null(spark_rows(raw))) is None
