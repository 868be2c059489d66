"""Incremental and streaming jobs over the purchase feed and the event stream.

Every job keeps its state, stream checkpoint and output tables in a folder
under the shared checkpoint root and returns its final table. Batch jobs cut
the feed by ``loaded_at`` into ranges of ``batch_days``; streaming jobs read the
table as a file stream and run until the input available now is processed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum.functions.time import zoneless
from segmentum.operators import rfm as scoring
from segmentum.runtime import run_folder
from segmentum.sources.schemas import ENGAGEMENT_EVENTS, PURCHASES
from segmentum.sources.tables import read_table, table_path
from segmentum.streaming import events as ev
from segmentum.streaming.live_segments import SEGMENTS, LiveSegments, apply_live_batch
from segmentum.streaming.purchases import (PurchaseTables, apply_purchase_batch, daily_revenue,
                                           rfm_state)
from segmentum.streaming.state import BatchLog, KeyedTable
from segmentum.streaming.visits import VisitTable, apply_event_batch


# Input of one micro-batch. A batch costs a dozen jobs however small it is, so many small
# files are merged together.
BATCH_BYTES = 1 << 30


def _file_stream(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """The table as a file stream (one file or a folder of files), in batches of up to ``BATCH_BYTES``."""
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _run_batches(spark, root, folder, batch_days, rfm, revenue) -> PurchaseTables:
    """Merge all that the feed has from the last merged ``loaded_at`` on, in ranges of ``batch_days``.

    Each batch records its range before it starts, so a run that broke off is finished with
    the same rows. Ranges hold both their ends: rows that share the last merged moment but
    came later are merged too, and merging a row again changes nothing.
    """
    tables = PurchaseTables(spark, folder)
    feed = read_table(spark, root, "purchases")
    mark, newest = feed.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    if newest is None:
        return tables

    def merged_range(number: int, start: dt.datetime):
        end = min(start + dt.timedelta(days=batch_days), newest)
        return tables.log.stage(f"feed-{number}", "range", lambda: spark.createDataFrame(
            [(start, end)], "start timestamp_ntz, end timestamp_ntz")).first()

    number = 0
    while tables.log.done(f"feed-{number}"):
        number += 1
    if number:
        mark = merged_range(number - 1, mark).end
    while True:
        start, end = merged_range(number, mark)
        batch = feed.where(F.col("loaded_at").between(zoneless(start), zoneless(end)))
        apply_purchase_batch(batch, tables, f"feed-{number}", rfm=rfm, revenue=revenue)
        mark, number = end, number + 1
        if mark >= newest:
            return tables


def purchase_feed_upsert(spark: SparkSession, root: str, batch_days: int = 365,
                         folder: str | None = None) -> DataFrame:
    """Merge the feed, in loaded_at order, into a purchases table keyed by txn_id."""
    folder = folder or run_folder(spark, "purchase_feed_upsert")
    return _run_batches(spark, root, folder, batch_days, False, False).purchases.read()


def incremental_rfm_upsert(spark: SparkSession, root: str, batch_days: int = 365,
                           folder: str | None = None) -> DataFrame:
    """Per-buyer last purchase, frequency and spend, merged batch by batch."""
    folder = folder or run_folder(spark, "incremental_rfm_upsert")
    return rfm_state(_run_batches(spark, root, folder, batch_days, True, False))


def start_purchase_stream(spark: SparkSession, root: str, folder: str, rfm: bool = True,
                          revenue: bool = True, interval: str | None = "1 minute"):
    """Start the purchase stream that keeps the RFM state and daily revenue tables current.

    Returns ``(query, tables)``; with ``interval=None`` the query processes what is
    available now and stops. Progress and state live under ``folder``, so a
    restarted query resumes where the last one stopped.
    """
    tables = PurchaseTables(spark, folder)
    stream = _file_stream(spark, root, "purchases", PURCHASES)
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: apply_purchase_batch(
                  df, tables, f"stream-{batch_id}", rfm=rfm, revenue=revenue))
              .option("checkpointLocation", f"{folder}/_stream"))
    writer = (writer.trigger(processingTime=interval) if interval
              else writer.trigger(availableNow=True))
    return writer.start(), tables


def _stream_purchases(spark, root, folder, rfm, revenue) -> PurchaseTables:
    query, tables = start_purchase_stream(spark, root, folder, rfm, revenue, interval=None)
    query.awaitTermination()
    return tables


def streaming_rfm_state(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per-buyer RFM state kept current from the purchase stream."""
    folder = folder or run_folder(spark, "streaming_rfm_state")
    return rfm_state(_stream_purchases(spark, root, folder, True, False))


def streaming_daily_revenue(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Daily purchases and revenue per category kept current from the purchase stream."""
    folder = folder or run_folder(spark, "streaming_daily_revenue")
    return daily_revenue(_stream_purchases(spark, root, folder, False, True))


def engagement_event_ingest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Clean event table from the event stream; unknown types go to quarantine."""
    folder = folder or run_folder(spark, "engagement_event_ingest")
    events_dir, quarantine_dir = f"{folder}/events", f"{folder}/quarantine"
    query = (_file_stream(spark, root, "engagement_events", ENGAGEMENT_EVENTS).writeStream
             .foreachBatch(lambda df, batch_id: ev.ingest_batch(df, batch_id, events_dir,
                                                                quarantine_dir))
             .option("checkpointLocation", f"{folder}/_stream")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return ev.stored_events(spark, events_dir).select(*ev.CLEAN_COLUMNS)


def start_engagement_stream(spark: SparkSession, root: str, folder: str,
                            interval: str | None = "1 minute"):
    """Start the stream of daily engagement counts; returns ``(query, table)``."""
    table = KeyedTable(spark, f"{folder}/daily", ev.DAILY_ENGAGEMENT,
                       ["customer_id", "event_date"], bucket_by=["customer_id"])
    log = BatchLog(spark, f"{folder}/_log")
    writer = (_file_stream(spark, root, "engagement_events", ENGAGEMENT_EVENTS).writeStream
              .foreachBatch(lambda df, batch_id: ev.add_daily(
                  ev.new_events(df, batch_id, f"{folder}/seen"), table, log, f"stream-{batch_id}"))
              .option("checkpointLocation", f"{folder}/_stream"))
    writer = (writer.trigger(processingTime=interval) if interval
              else writer.trigger(availableNow=True))
    return writer.start(), table


def streaming_engagement_daily(spark: SparkSession, root: str,
                               folder: str | None = None) -> DataFrame:
    """Daily event counts per customer from the event stream, redeliveries removed."""
    folder = folder or run_folder(spark, "streaming_engagement_daily")
    query, table = start_engagement_stream(spark, root, folder, interval=None)
    query.awaitTermination()
    return table.read()


def start_visit_stream(spark: SparkSession, root: str, folder: str, gap: dt.timedelta = dt.timedelta(minutes=30),
                       interval: str | None = "1 minute"):
    """Start the stream that keeps the table of shop visits current; returns ``(query, table)``."""
    table = VisitTable(spark, folder)
    writer = (_file_stream(spark, root, "engagement_events", ENGAGEMENT_EVENTS).writeStream
              .foreachBatch(lambda df, batch_id: apply_event_batch(
                  ev.new_events(df, batch_id, f"{folder}/seen"), table, f"stream-{batch_id}", gap))
              .option("checkpointLocation", f"{folder}/_stream"))
    writer = (writer.trigger(processingTime=interval) if interval
              else writer.trigger(availableNow=True))
    return writer.start(), table


def customer_visits(spark: SparkSession, root: str, gap: dt.timedelta = dt.timedelta(minutes=30),
                    folder: str | None = None) -> DataFrame:
    """Shop visits of every customer: events at most ``gap`` apart, however late or often they arrived."""
    folder = folder or run_folder(spark, "customer_visits")
    query, table = start_visit_stream(spark, root, folder, gap, interval=None)
    query.awaitTermination()
    return table.visits.read()


def start_live_segments(spark: SparkSession, root: str, folder: str, as_of: dt.date = scoring.DEFAULT_AS_OF,
                        eps: float = 0.01, interval: str | None = "1 minute"):
    """Start the stream that keeps every buyer's segment current; returns ``(query, live segments)``."""
    live = LiveSegments(spark, folder)
    writer = (_file_stream(spark, root, "purchases", PURCHASES).writeStream
              .foreachBatch(lambda df, batch_id: apply_live_batch(df, live, f"stream-{batch_id}", as_of, eps))
              .option("checkpointLocation", f"{folder}/_stream"))
    writer = (writer.trigger(processingTime=interval) if interval
              else writer.trigger(availableNow=True))
    return writer.start(), live


def live_rfm_segments(spark: SparkSession, root: str, as_of: dt.date = scoring.DEFAULT_AS_OF, eps: float = 0.01,
                      folder: str | None = None) -> DataFrame:
    """RFM values, scores and segment of every buyer, kept current from the purchase stream."""
    folder = folder or run_folder(spark, "live_rfm_segments")
    query, live = start_live_segments(spark, root, folder, as_of, eps, interval=None)
    query.awaitTermination()
    return live.segments.read().select(*SEGMENTS.names)
