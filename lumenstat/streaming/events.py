"""Structured Streaming jobs over the app event log.

Both jobs read the log with a declared schema, in the order of its files and
a bounded number of bytes per micro-batch, and keep their progress in a
checkpoint folder, so a stopped job resumes where it left off. Event time is the event's own timestamp, with an allowance of five
days for late rows; that allowance is also what bounds the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.functions.dates import hour_start, micros_between
from lumenstat.sources.sinks import write_table
from lumenstat.sources.tables import SCHEMAS

ALLOWANCE = "5 days"
DAY_US = 86_400 * 1_000_000

CLEAN_SCHEMA = ("user_id BIGINT, event_dt TIMESTAMP_NTZ, event_name STRING, details DOUBLE, "
                "received_at TIMESTAMP_NTZ")
HOURLY_SCHEMA = "hour_start TIMESTAMP_NTZ, event_name STRING, events BIGINT, users BIGINT, revenue DOUBLE"


def read_event_stream(spark: SparkSession, source_dir: str, table: str = "app_events",
                      batch_bytes: int = 8 << 30) -> DataFrame:
    """Stream the Parquet files of ``table`` found in ``source_dir``, oldest first. A batch
    takes about ``batch_bytes`` of new files, one at least, so a long backlog is
    worked off in steps and state is dropped between them."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", f"{table}*.parquet")
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(source_dir)


def _event_time(df: DataFrame) -> DataFrame:
    """Watermarks need a zoned timestamp; the session time zone makes the
    conversion exact and reversible."""
    return df.withColumn("__event_ts", F.col("event_dt").cast("timestamp"))


def clean_event_stream(raw: DataFrame) -> DataFrame:
    """Streaming aggregate per distinct event (user, time, normalised name,
    details): the earliest receipt time, and the micro-batch times at which
    the event was first and last seen.

    It runs in update mode, so each micro-batch emits the events it touched.
    An event whose first and last sightings are the current batch is new; a
    later copy (up to the allowance after the event) only updates the last
    sighting and is not written again. The log is read in receipt order, so
    the batch that first sees an event holds its earliest copy. State per
    event is dropped once the watermark passes the event time."""
    events = _event_time(raw.withColumn("event_name", F.lower(F.trim("event_name")))) \
        .withColumn("__seen", F.current_timestamp()).withWatermark("__event_ts", ALLOWANCE)
    return events.groupBy("user_id", "event_dt", "event_name", "details", "__event_ts").agg(
        F.min("received_at").alias("received_at"),
        F.min("__seen").alias("__first_seen"), F.max("__seen").alias("__last_seen"))


def append_new_events(sink: str):
    """foreachBatch function: write the events first seen in this batch to
    ``sink`` partitioned by (event_day, batch_id). Replaying a batch rewrites
    exactly its own partitions, so a restart never loses or doubles a row."""
    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("__first_seen") == F.col("__last_seen")).select(
            "user_id", "event_dt", "event_name", "details", "received_at",
            (micros_between("event_dt", "received_at") > F.lit(DAY_US)).alias("late"),
            F.to_date("event_dt").alias("event_day"), F.lit(batch_id).cast("bigint").alias("batch_id"))
        write_table(new, sink, ["event_day", "batch_id"])
    return write


def run_clean_ingest(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                     available_now: bool = True):
    """Append clean events to a Parquet table partitioned by event_day (and
    the micro-batch that wrote them); the checkpoint keeps source offsets
    and the dedup state, so a stopped job resumes without loss or doubles."""
    query = (clean_event_stream(read_event_stream(spark, source_dir)).writeStream
             .outputMode("update").foreachBatch(append_new_events(sink))
             .option("checkpointLocation", checkpoint))
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    handle = query.start()
    if available_now:
        handle.awaitTermination()
    return handle


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Batch form of the hourly counts over already-normalised, distinct
    rows: per (hour, event name) rows, distinct users and revenue (0 when none)."""
    per_user = events.groupBy(hour_start("event_dt").alias("hour_start"), "event_name", "user_id").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("details").alias("__rev"))
    return per_user.groupBy("hour_start", "event_name").agg(
        F.sum("__n").cast("bigint").alias("events"), F.count("user_id").alias("users"),
        F.coalesce(F.sum("__rev"), F.lit(0.0)).alias("revenue"))


def hourly_event_stream(raw: DataFrame) -> DataFrame:
    """Streaming hourly counts per event name, emitted once per hour when the
    watermark (latest event time minus the allowance) has passed it.

    Exact repeats are dropped by a stateful dedup that includes event time,
    rows are first counted per (hour, name, user) and then per (hour, name),
    two chained windowed aggregations, so distinct users are exact."""
    events = _event_time(raw).withWatermark("__event_ts", ALLOWANCE)
    distinct = events.dropDuplicates(["user_id", "event_dt", "event_name", "details", "received_at", "__event_ts"])
    distinct = distinct.withColumn("event_name", F.lower(F.trim("event_name")))
    per_user = distinct.groupBy(F.window("__event_ts", "1 hour").alias("__w"), "event_name", "user_id").agg(
        F.count(F.lit(1)).alias("__n"), F.sum("details").alias("__rev"))
    per_hour = per_user.groupBy(F.window(F.window_time("__w"), "1 hour").alias("__h"), "event_name").agg(
        F.sum("__n").alias("events"), F.count(F.lit(1)).alias("users"), F.sum("__rev").alias("__rev"))
    return per_hour.select(F.col("__h.start").cast("timestamp_ntz").alias("hour_start"), "event_name",
                           F.col("events").cast("bigint").alias("events"),
                           F.col("users").cast("bigint").alias("users"),
                           F.coalesce(F.col("__rev"), F.lit(0.0)).alias("revenue"))


def run_hourly_counts(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                      available_now: bool = True):
    """Append closed hours to a Parquet table; restarts resume from the checkpoint."""
    query = (hourly_event_stream(read_event_stream(spark, source_dir)).writeStream
             .format("parquet").outputMode("append").option("checkpointLocation", checkpoint))
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    handle = query.start(sink)
    if available_now:
        handle.awaitTermination()
    return handle
