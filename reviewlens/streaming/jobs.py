"""The review feed as a stored event table, and the tables derived from it.

One stream reads the feed. Each micro-batch adds the events that are not
stored yet, so an event counts once in whatever order, number or size of
files it arrives, and however often it is delivered. Everything else is read
from that table. By default a stream processes what is available and returns;
with ``every`` (for example ``"1 minute"``) it keeps running with a
processing-time trigger and the started query is returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.columns import ITEM, RATING, USER
from reviewlens.functions.rounding import mean_half_up
from reviewlens.store import Store, file_signatures
from reviewlens.streaming import feed
from reviewlens.streaming.sinks import BATCH, batch_path, new_event_writer, read_batches, write_batch

FEED_EVENTS = "feed/events"
FEED_FILES = "feed/files"
MERGED = "feed/interactions"
SESSIONS = "feed/sessions"
HOURLY_COUNTS = "feed/hourly_product_counts"
NEW_EVENTS = "feed/hourly_new_events"
OPEN_EVENTS = "feed/hourly_open_events"

# A reviewer's sitting ends when they write nothing for longer than this many seconds.
SESSION_GAP = 24 * 3600

EVENT_SCHEMA = (
    "event_id bigint, author_id string, product_id string, rating int, is_recommended double, skin_type string, "
    "skin_tone string, review_time timestamp, received_at timestamp, review_date date, reason string, "
    f"{feed.RECEIVED_DAY} date"
)

OPEN_SCHEMA = "event_id bigint, product_id string, review_time timestamp, window_start timestamp, window_end timestamp"


def checkpoint(store: Store, job: str) -> str:
    """Checkpoint folder of a streaming job (progress and state)."""
    return store.path(f"streams/{job}/_checkpoint")


def run(stream_writer, every: str | None = None):
    """Start the query: once over what is available (default), or every ``every`` (e.g. '1 minute').

    A continuous query is returned running; a one-off run is waited for.
    """
    if every:
        return stream_writer.trigger(processingTime=every).start()
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _start(df: DataFrame, store: Store, job: str, mode: str, sink, every: str | None):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint(store, job)).foreachBatch(sink)
    return run(writer.queryName(f"reviewlens_{job}"), every)


# ---------------------------------------------------------------- events


def feed_generation(spark: SparkSession, store: Store, path: str) -> int:
    """How often files of the feed have been replaced in place.

    A file stream never reads a path twice. When a file that was read has
    changed since, the feed is therefore streamed anew, as the next
    generation; events that are stored already are not added again.
    """
    now = file_signatures(spark, path)
    known = store.read(FEED_FILES).collect() if store.has(FEED_FILES) else []
    before = {r.file: r.signature for r in known}
    generation = known[0].generation if known else 0
    if any(before.get(file, signature) != signature for file, signature in now.items()):
        generation += 1
    if now and now != before:
        rows = [(file, signature, generation) for file, signature in now.items()]
        store.write(spark.createDataFrame(rows, "file string, signature string, generation int"), FEED_FILES)
    return generation


def ingest_feed(spark: SparkSession, store: Store, source: DataFrame, every: str | None = None, generation: int = 0):
    """Add the feed's new events to the stored events, valid ones and others with the reason."""
    sink = new_event_writer(store.path(FEED_EVENTS), EVENT_SCHEMA, generation)
    return _start(feed.with_validation(source), store, f"feed_ingest_{generation}", "append", sink, every)


def _events(spark: SparkSession, store: Store) -> DataFrame:
    return read_batches(spark, store.path(FEED_EVENTS), EVENT_SCHEMA)


def feed_reviews(spark: SparkSession, store: Store) -> DataFrame:
    """Accepted feed reviews stored so far."""
    return feed.accepted(_events(spark, store))


def feed_quarantine(spark: SparkSession, store: Store) -> DataFrame:
    """Rejected feed events stored so far, with the reason."""
    return feed.rejected(_events(spark, store))


# ---------------------------------------------------------------- interactions


MERGE_VALUES = ["review_date", "__priority", "review_time", "event_id", RATING, "is_recommended", "skin_type", "skin_tone"]


def _newest_per_pair(rows: DataFrame) -> DataFrame:
    """The winning row of each (reviewer, product): a partial aggregate."""
    best = F.max(F.struct(*[F.col(c) for c in MERGE_VALUES])).alias("__best")
    merged = rows.groupBy(USER, ITEM).agg(best)
    return merged.select(USER, ITEM, *[F.col(f"__best.{c}").alias(c) for c in MERGE_VALUES])


# Merged interactions are stored in parts by reviewer, of about this many rows.
PART = "part"
ROWS_PER_PART = 1_000_000
MOST_PARTS = 4096


def _file_rows(interactions: DataFrame) -> DataFrame:
    """Interactions of the exported files as rows to merge."""
    return interactions.withColumns(
        {
            "__priority": F.lit(0),
            "review_time": F.lit(None).cast("timestamp"),
            "event_id": F.lit(None).cast("bigint"),
        }
    ).select(USER, ITEM, *MERGE_VALUES)


def _feed_rows(reviews: DataFrame) -> DataFrame:
    """Accepted feed reviews as rows to merge."""
    return reviews.withColumn("__priority", F.lit(1)).select(USER, ITEM, *MERGE_VALUES)


def merge_reviews(interactions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Interactions with some feed reviews merged in, without storing them."""
    return _newest_per_pair(_file_rows(interactions).unionByName(_feed_rows(reviews)))


def merged_interactions(spark: SparkSession, store: Store, interactions: DataFrame) -> DataFrame:
    """Stored interactions with the feed's reviews merged in: the newest review of each pair wins.

    On equal days a feed review beats a file row; among feed reviews the
    latest review_time, then the larger event id, wins. The merged state is
    stored with the last batch it covers, so each call merges only the
    batches since. Applying a batch twice changes nothing, since the merge
    takes a maximum. Rows are stored in parts by reviewer, and only the parts
    whose reviewers the new batches name are written again.
    """
    events = _events(spark, store)
    newest = events.agg(F.max(BATCH)).first()[0]
    stored = store.parts(MERGED, PART)
    if stored:
        state = spark.read.parquet(*stored.values())
        covered, parts = state.agg(F.max("__upto"), F.max("__parts")).first()
        fresh = _feed_rows(feed.accepted(events.where(F.col(BATCH) > covered)))
    else:
        covered, parts = None, max(8, min(MOST_PARTS, interactions.count() // ROWS_PER_PART))
        fresh = _feed_rows(feed.accepted(events))
    part = F.pmod(F.xxhash64(USER), F.lit(parts)).cast("int")
    if covered is None:
        base = _file_rows(interactions)
    elif newest is not None and newest > covered:
        touched = [row[0] for row in fresh.select(part).distinct().collect()]  # at most ``parts`` numbers
        paths = [stored[number] for number in touched if number in stored]
        base = spark.read.parquet(*paths) if paths else state.limit(0)
        base = base.select(USER, ITEM, *MERGE_VALUES)
    if covered is None or (newest is not None and newest > covered and touched):
        upto = F.lit(-1 if newest is None else newest).cast("bigint").alias("__upto")
        rows = _newest_per_pair(base.unionByName(fresh)).select("*", upto, F.lit(parts).alias("__parts"), part.alias(PART))
        written = store.write(rows.hint("rebalance", PART), MERGED, partition_by=[PART])
        stored = store.parts(MERGED, PART)
        state = spark.read.parquet(*stored.values()) if stored else written
    return state.select(
        USER,
        ITEM,
        RATING,
        "is_recommended",
        "review_date",
        "skin_type",
        "skin_tone",
        F.when(F.col("__priority") == 1, "feed").otherwise("files").alias("source"),
    )


# ---------------------------------------------------------------- sessions


def _joined_sessions(parts: DataFrame) -> DataFrame:
    """Parts of one reviewer that lie at most ``SESSION_GAP`` seconds apart, as one session each."""
    in_order = Window.partitionBy(USER).orderBy("session_start", "session_end")
    last_end = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros("session_start") - F.unix_micros(last_end)
    begins = F.coalesce(gap > SESSION_GAP * 1_000_000, F.lit(True)).cast("int")
    numbered = parts.withColumn("__begins", begins).withColumn("__session", F.sum("__begins").over(in_order))
    return numbered.groupBy(USER, "__session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("n_events").alias("n_events"),
        F.array_distinct(F.flatten(F.collect_list("products"))).alias("products"),
    ).drop("__session")


def reviewer_sessions(spark: SparkSession, store: Store) -> DataFrame:
    """Each reviewer's sittings over all events stored so far.

    A new one starts with an event more than 24 hours after the reviewer's
    one before. The sessions are stored with the last batch that they cover.
    Later batches are merged into the sessions of just the reviewers they
    name, so a late event may extend a session or join two. Events of one
    reviewer and calendar day always belong together and are summed up first:
    however active a reviewer, no task sees more than their days.
    """
    events = _events(spark, store)
    newest = events.agg(F.max(BATCH)).first()[0]
    state = store.read(SESSIONS) if store.has(SESSIONS) else None
    covered = state.agg(F.max("upto")).first()[0] if state is not None else None
    if state is None or (newest is not None and (covered is None or newest > covered)):
        fresh = events.where(F.col(BATCH) > covered) if covered is not None else events
        parts = feed.accepted(fresh).groupBy(USER, "review_date").agg(
            F.min("review_time").alias("session_start"),
            F.max("review_time").alias("session_end"),
            F.count(F.lit(1)).alias("n_events"),
            F.collect_set(ITEM).alias("products"),
        ).drop("review_date")
        if state is None:
            sessions = _joined_sessions(parts)
        else:
            touched, state = parts.select(USER).distinct(), state.drop("upto")
            sessions = _joined_sessions(parts.unionByName(state.join(touched, USER, "left_semi")))
            sessions = sessions.unionByName(state.join(touched, USER, "left_anti"))
        state = store.write(sessions.withColumn("upto", F.lit(newest).cast("bigint")), SESSIONS)
    products = F.size("products").cast("long").alias("n_products")
    return state.select(USER, "session_start", "session_end", "n_events", products)


# ---------------------------------------------------------------- summaries


def daily_product_counts(reviews: DataFrame) -> DataFrame:
    """Count and mean rating per product and UTC day; late events count toward their own day."""
    counts = reviews.groupBy(ITEM, F.col("review_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum(RATING).alias("__sum")
    )
    return counts.select(ITEM, "day", "n_reviews", mean_half_up(F.col("__sum"), F.col("n_reviews"), 3).alias("avg_rating"))


def segment_top_products(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` products per skin type by events, ties to the smaller product id."""
    counts = reviews.where("skin_type IS NOT NULL").groupBy("skin_type", ITEM).agg(F.count(F.lit(1)).alias("n_events"))
    order = Window.partitionBy("skin_type").orderBy(F.desc("n_events"), ITEM)
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("skin_type", F.col("rank").cast("int").alias("rank"), ITEM, "n_events")


def new_reviewers(reviews: DataFrame, file_reviews: DataFrame) -> DataFrame:
    """Feed authors with no review in the exported files, with first review time and events."""
    authors = reviews.groupBy(USER).agg(F.min("review_time").alias("first_review_time"), F.count(F.lit(1)).alias("n_events"))
    return authors.join(file_reviews.select(USER).distinct(), USER, "left_anti")


# ---------------------------------------------------------------- event-time windows


def _hour_closer(store: Store, delay: str):
    """A ``foreachBatch`` function that writes the counts of hours the watermark has passed, and keeps open hours' events.

    What it knows of earlier batches is the open events that the batch before
    stored, so a replayed batch starts from the same rows. The latest event is
    always among them, since its hour can't have ended before the watermark.
    """
    new_path, closed_path, open_path = [store.path(name) for name in (NEW_EVENTS, HOURLY_COUNTS, OPEN_EVENTS)]

    def read(path: str, batch_id: int) -> DataFrame:
        # The caller's session fits the number of tasks to the rows; a stream's own session may not.
        return store.spark.read.schema(OPEN_SCHEMA).parquet(batch_path(path, batch_id))

    wait = F.expr(f"unix_micros(timestamp_seconds(0) + INTERVAL '{delay}')")

    def passed(latest: int | None) -> Column:
        """Whether an hour ended at or before the watermark that belongs to the latest review time."""
        return F.lit(False) if latest is None else F.unix_micros("window_end") <= F.lit(latest) - wait

    def write(batch: DataFrame, batch_id: int) -> None:
        """Add one micro-batch's events and close the hours that have ended."""
        hours = batch.withColumn("hour", F.window("review_time", "1 hour"))
        hours = hours.withColumns({"window_start": F.col("hour.start"), "window_end": F.col("hour.end")})
        write_batch(hours.select("event_id", ITEM, "review_time", "window_start", "window_end"), new_path, batch_id)
        events = read(new_path, batch_id).withColumn("is_new", F.lit(True))
        if batch_id:
            events = events.unionByName(read(open_path, batch_id - 1).withColumn("is_new", F.lit(False)))
        time = F.unix_micros("review_time")
        before, latest = events.agg(F.max(F.when(~F.col("is_new"), time)), F.max(time)).first()
        events = events.where(~(F.col("is_new") & passed(before))).drop("is_new")
        over, events = passed(latest), events.dropDuplicates(["event_id", "window_end"])
        counts = events.where(over).groupBy(ITEM, "window_start", "window_end").agg(F.count(F.lit(1)).alias("n_reviews"))
        write_batch(counts, closed_path, batch_id)
        write_batch(events.where(~over), open_path, batch_id)

    return write


def hourly_counts_with_watermark(
    spark: SparkSession, store: Store, source: DataFrame, delay: str = "2 days", every: str | None = None
):
    """Hourly review counts per product, final once the watermark passes the hour.

    The watermark is the latest review time of a valid event minus ``delay``.
    Events of hours that it has passed are dropped, so each hour's count is
    written once. Events of open hours are kept as a table: feeds land in few
    large deliveries, for which a state store of many small parts costs more
    than the counting.
    """
    valid = source.filter(feed.rejection(F.col("rating")).isNull())
    return _start(valid, store, "hourly_product_counts", "append", _hour_closer(store, delay), every)


def read_hourly_counts(spark: SparkSession, store: Store) -> DataFrame:
    """Closed hourly counts written so far."""
    schema = "product_id string, window_start timestamp, window_end timestamp, n_reviews bigint"
    return read_batches(spark, store.path(HOURLY_COUNTS), schema).drop(BATCH)
