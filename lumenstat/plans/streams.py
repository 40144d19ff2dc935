"""Streaming jobs over the event log and ticket orders.

Each job runs its Structured Streaming query over what is available
(``availableNow``), keeps progress in the shared checkpoint folder, and
returns the table it maintains. Running a job again over the same input
resumes from the checkpoint and changes nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.operators import slice_period
from lumenstat.plans.app import APP_EVENTS_CLEAN_SQL, normalized_events
from lumenstat.session import job_location, stream_checkpoint
from lumenstat.sources import read_table
from lumenstat.streaming.events import (CLEAN_SCHEMA, HOURLY_SCHEMA, hourly_event_counts, run_clean_ingest,
                                        run_hourly_counts)
from lumenstat.streaming.orders import DAILY_SCHEMA, run_daily_revenue


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def app_events_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the event log into the clean event table (partitioned by event
    day); returns the table once everything available has been read."""
    sink = job_location(spark, "app_events_stream_ingest", base) + "/events"
    run_clean_ingest(spark, base, sink, stream_checkpoint(spark, "app_events_stream_ingest", base, sink))
    table = _read_or_empty(spark, sink, CLEAN_SCHEMA + ", late BOOLEAN, event_day DATE, batch_id BIGINT")
    return table.select("user_id", "event_dt", "event_name", "details", "received_at", "event_day", "late")


# Once the whole log is read, the stream holds exactly the clean event table.
APP_EVENTS_STREAM_INGEST_SQL = APP_EVENTS_CLEAN_SQL


def app_events_stream_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly events, distinct users and revenue per event name.

    The stream appends each hour once the watermark has passed it. Hours
    still open when the input ends (the last five days of event time) are
    computed by the same aggregation and added to the result, without being
    written, so the result covers the whole log. Only events after the last
    closed hour are read for that."""
    sink = job_location(spark, "app_events_stream_hourly", base) + "/hours"
    run_hourly_counts(spark, base, sink, stream_checkpoint(spark, "app_events_stream_hourly", base, sink))
    closed = _read_or_empty(spark, sink, HOURLY_SCHEMA)
    last = closed.agg((F.max("hour_start") + F.expr("INTERVAL 1 HOUR")).cast("string")).first()[0]
    source = slice_period(read_table(spark, base, "app_events"), "event_dt", last)
    return closed.unionByName(hourly_event_counts(normalized_events(source.dropDuplicates())))


APP_EVENTS_STREAM_HOURLY_SQL = """
WITH e AS (SELECT user_id, event_dt, lower(trim(event_name)) AS event_name, details
           FROM (SELECT DISTINCT * FROM app_events))
SELECT date_trunc('hour', event_dt) AS hour_start, event_name, count(*) AS events,
       count(DISTINCT user_id) AS users, coalesce(sum(details), 0) AS revenue
FROM e GROUP BY ALL
"""


def ticket_orders_stream_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Stream rouble ticket orders into a daily revenue table per device,
    upserting the days each micro-batch touches."""
    loc = job_location(spark, "ticket_orders_stream_revenue", base)
    run_daily_revenue(spark, base, f"{loc}/daily", f"{loc}/staged",
                      stream_checkpoint(spark, "ticket_orders_stream_revenue", base, loc))
    table = _read_or_empty(spark, f"{loc}/daily", DAILY_SCHEMA)
    return table.select("day", "device", "orders", "tickets", "revenue", "buyers")


TICKET_ORDERS_STREAM_REVENUE_SQL = """
SELECT CAST(created_ts AS DATE) AS day, lower(trim(device)) AS device, count(*) AS orders,
       CAST(sum(tickets_count) AS BIGINT) AS tickets, sum(revenue) AS revenue, count(DISTINCT user_id) AS buyers
FROM (SELECT DISTINCT * FROM ticket_orders) WHERE currency_code = 'rub' GROUP BY ALL
"""
