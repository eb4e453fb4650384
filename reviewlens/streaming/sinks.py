"""Idempotent micro-batch sinks.

Every micro-batch is written to its own ``batch_id=<n>`` folder with
overwrite. After a failure, Structured Streaming replays the same batch id
with the same input, so the replay replaces the partial output instead of
adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.store import path_exists
from reviewlens.streaming.feed import RECEIVED_DAY

BATCH = "batch_id"

# Batch numbers keep rising when a feed is streamed anew.
BATCHES_PER_GENERATION = 1_000_000_000


def batch_path(path: str, batch_id: int) -> str:
    """Folder of one micro-batch's output."""
    return f"{path.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace this batch's folder of the table at ``path``."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def new_event_writer(path: str, schema: str, generation: int) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds a batch's events to the table at ``path``, each event once.

    A redelivered event is an exact copy and so has the same received day:
    only the stored days that the batch touches are compared. What an earlier
    try of the same batch wrote does not count as stored.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, generation * BATCHES_PER_GENERATION + batch_id
        batch = batch.dropDuplicates(["event_id"]).persist()
        try:
            days = [row[0] for row in batch.select(RECEIVED_DAY).distinct().collect()]  # one row for each day
            stored = read_batches(spark, path, schema).where(F.col(RECEIVED_DAY).isin(days) & (F.col(BATCH) != number))
            # One file for a day, or several for a large one.
            fresh = batch.join(stored.select("event_id"), "event_id", "left_anti").hint("rebalance", RECEIVED_DAY)
            fresh.write.mode("overwrite").partitionBy(RECEIVED_DAY).parquet(batch_path(path, number))
        finally:
            batch.unpersist()

    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches of a table; an empty table if no batch has been written yet."""
    schema = f"{schema}, {BATCH} bigint"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
