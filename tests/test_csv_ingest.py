"""Ingest from CSV shards gives the same tables as ingest from Parquet exports."""

from __future__ import annotations

import shutil

from reviewlens.plans import jobs
from reviewlens.sources.csv import write_csv_shards
from reviewlens.sources.raw import RawInputs, read_raw_catalog, read_raw_reviews
from reviewlens.store import Store
from reviewlens.streaming.queries import stream_feed_ingest, stream_new_reviewers
from reviewlens.testing import first_difference, spark_rows


def test_csv_exports_ingest_like_parquet(spark, data_root, scratch_dir):
    parquet = RawInputs.from_folder(f"{data_root}/odd")
    # Shard folders named like the exported files, so the CSV layout's globs match them.
    write_csv_shards(read_raw_reviews(spark, parquet), scratch_dir + "/exports/reviews_0.csv", 2)
    write_csv_shards(read_raw_reviews(spark, parquet).limit(0), scratch_dir + "/exports/reviews_1.csv", 1)
    write_csv_shards(read_raw_catalog(spark, parquet), scratch_dir + "/exports/product_info.csv", 1)
    csv = RawInputs.from_folder(scratch_dir + "/exports", "csv")

    from_csv = Store(spark, scratch_dir + "/csv")
    from_parquet = Store(spark, scratch_dir + "/parquet")
    jobs.ingest_stage(spark, from_csv, csv)
    jobs.ingest_stage(spark, from_parquet, parquet)
    for table in (jobs.REVIEWS, jobs.PRODUCTS, jobs.REJECTED):
        left = [tuple(None if v == "" else v for v in r) for r in spark_rows(from_csv.read(table))]
        right = [tuple(None if v == "" else v for v in r) for r in spark_rows(from_parquet.read(table))]
        assert first_difference(left, right) is None, table


def test_the_feed_is_read_beside_csv_exports(spark, data_root, scratch_dir):
    parquet, folder = RawInputs.from_folder(f"{data_root}/odd"), scratch_dir + "/beside"
    write_csv_shards(read_raw_reviews(spark, parquet), folder + "/reviews_0.csv", 2)
    write_csv_shards(read_raw_catalog(spark, parquet), folder + "/product_info.csv", 1)
    shutil.copy(f"{data_root}/odd/review_feed.parquet", folder)
    for query in (stream_feed_ingest, stream_new_reviewers):
        assert first_difference(spark_rows(query(spark, folder)), spark_rows(query(spark, f"{data_root}/odd"))) is None
