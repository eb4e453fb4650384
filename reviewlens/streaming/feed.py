"""The review feed as a stream: declared schema and validation.

Events are accepted however long after ``review_time`` they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.columns import FEED_SCHEMA
from reviewlens.store import _hadoop_path

# UTC day on which an event was received; a redelivered copy has the same.
RECEIVED_DAY = "received_day"

# A backlog of more files than this is read in several micro-batches.
FILES_PER_BATCH = 1000

ACCEPTED_COLUMNS = [
    "event_id",
    "author_id",
    "product_id",
    "rating",
    "is_recommended",
    "review_date",
    "skin_type",
    "skin_tone",
    "review_time",
]


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The feed files under ``path`` (a folder, or one file) as a stream with the declared schema."""
    fs, hpath = _hadoop_path(spark, path)
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.isFile(hpath):
        reader = reader.option("pathGlobFilter", hpath.getName())
        folder = hpath.getParent().toString()
    else:
        folder = path
    return reader.parquet(folder)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def rejection(rating: Column) -> Column:
    """Why a feed event cannot become a review, NULL if it can."""
    return F.when(rating.isNull(), "missing_rating").when((rating < 1) | (rating > 5), "rating_out_of_range")


def with_validation(events: DataFrame) -> DataFrame:
    """Adds the UTC days of review and receipt, and ``reason`` (NULL when accepted)."""
    return events.withColumns(
        {
            "review_date": utc_date(F.col("review_time")),
            "reason": rejection(F.col("rating")),
            RECEIVED_DAY: utc_date(F.col("received_at")),
        }
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Validated events that become reviews."""
    return validated.filter(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def rejected(validated: DataFrame) -> DataFrame:
    """Validated events that cannot become reviews, with the reason."""
    return validated.filter(F.col("reason").isNotNull()).select("event_id", "author_id", "product_id", "rating", "reason")
