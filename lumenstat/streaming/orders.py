"""Streaming daily revenue of ticket orders, upserted per day.

Each micro-batch appends its new orders to a staging table partitioned by
(day, batch id) and then recomputes and replaces only the days it touched
in the output table. The touched days are read back from the batch's own
staging partition and semi-joined to the staging table, so partition
pruning limits the recomputation to those days without a round trip
through the Spark driver. Both writes replace exactly the partitions of that
batch, so replaying a batch after a failure rewrites the same files: no
loss, no doubles. Every order is staged, however late it comes; copies of an
order share its day and are removed when the day is recomputed, so the stream
itself keeps no state and drops nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.sources.sinks import write_table
from lumenstat.streaming.events import read_event_stream

STAGED_SCHEMA = ("order_id BIGINT, user_id BIGINT, device STRING, tickets_count INT, revenue DOUBLE, "
                 "day DATE, batch_id BIGINT")
DAILY_SCHEMA = "device STRING, orders BIGINT, tickets BIGINT, revenue DOUBLE, buyers BIGINT, day DATE"


def rouble_order_stream(raw: DataFrame) -> DataFrame:
    """Rouble orders with normalised device."""
    return raw.where(F.col("currency_code") == "rub").withColumn("device", F.lower(F.trim("device")))


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Per (day, device): orders, tickets, revenue and distinct buyers; a
    repeated order id counts once."""
    return orders.dropDuplicates(["order_id"]).groupBy("day", "device").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("tickets_count").cast("bigint").alias("tickets"),
        F.sum("revenue").alias("revenue"), F.count_distinct("user_id").alias("buyers"))


def upsert_batch(staging: str, out: str):
    """The foreachBatch function writing one micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("order_id", "user_id", "device", "tickets_count", "revenue",
                            F.to_date("created_ts").alias("day"), F.lit(batch_id).cast("bigint").alias("batch_id"))
        write_table(rows, staging, ["day", "batch_id"])
        all_staged = spark.read.schema(STAGED_SCHEMA).parquet(staging)
        touched = all_staged.where(F.col("batch_id") == batch_id).select("day").distinct()
        staged = all_staged.join(touched, on="day", how="left_semi")
        write_table(daily_revenue(staged).select("device", "orders", "tickets", "revenue", "buyers", "day"),
                    out, ["day"])
    return write


def run_daily_revenue(spark: SparkSession, source_dir: str, out: str, staging: str, checkpoint: str,
                      available_now: bool = True):
    """Start the stream; with ``available_now`` it processes what is there and stops."""
    orders = rouble_order_stream(read_event_stream(spark, source_dir, "ticket_orders"))
    query = orders.writeStream.foreachBatch(upsert_batch(staging, out)).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    handle = query.start()
    if available_now:
        handle.awaitTermination()
    return handle
