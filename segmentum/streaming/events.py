"""Engagement event streams: clean ingestion and daily counts per customer.

Every job keeps the events it has seen in a table partitioned by month. Copies share their
``event_ts``, so a batch is compared only with the months its events fall into, and nothing
is kept in memory between batches. For ingestion, the event table itself is that record. A
restart neither loses nor repeats events, and an event counts however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentum.functions.text import norm_event_type
from segmentum.operators.dedup import EVENT_TYPES
from segmentum.operators.engagement import DAILY_COLUMNS
from segmentum.sources.schemas import ENGAGEMENT_EVENTS
from segmentum.streaming.state import BatchLog, KeyedTable, exists

DAILY_ENGAGEMENT = T.StructType(
    [T.StructField("customer_id", T.LongType()), T.StructField("event_date", T.DateType())]
    + [T.StructField(c, T.LongType()) for c in DAILY_COLUMNS])

CLEAN_COLUMNS = ["event_id", "customer_id", "event_type", "event_ts", "received_at", "channel",
                 "page_path"]


SEEN_COLUMNS = ["event_id", "customer_id", "event_type", "event_ts"]


def first_arrivals(batch: DataFrame) -> DataFrame:
    """Each event_id once (copies are identical), with its type normalised."""
    return (batch.dropDuplicates(["event_id"])
            .withColumn("event_type", norm_event_type("event_type")))


def stored_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Events of an ingested table, with the ``batch`` that wrote them and their ``month``."""
    schema = T.StructType(ENGAGEMENT_EVENTS.fields + [T.StructField("batch", T.LongType()),
                                                      T.StructField("month", T.DateType())])
    if not exists(spark, table_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_dir)


def _unseen(batch: DataFrame, batch_id: int, table_dirs: list[str]) -> DataFrame:
    """Each event of a batch once, with its ``month``, without those that earlier batches stored."""
    month = F.trunc("event_ts", "month").cast("date")
    new = first_arrivals(batch).withColumn("month", month)
    if batch_id == 0:
        return new
    months = [r[0] for r in batch.select(month).distinct().collect()]
    for table_dir in table_dirs:
        seen = stored_events(batch.sparkSession, table_dir).where(
            (F.col("batch") < batch_id) & F.col("month").isin(months))
        new = new.join(seen.select("event_id"), "event_id", "left_anti")
    return new


def new_events(batch: DataFrame, batch_id: int, seen_dir: str) -> DataFrame:
    """The events of one micro-batch that no earlier one had, as recorded in the table of seen events.

    A replayed batch replaces its earlier record and gives the same events again.
    """
    path = f"{seen_dir}/batch={batch_id}"
    new = _unseen(batch.select(*SEEN_COLUMNS), batch_id, [seen_dir]).select(*SEEN_COLUMNS, "month")
    new.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(path)
    return batch.sparkSession.read.schema(new.schema).parquet(path).select(*SEEN_COLUMNS)


def ingest_batch(batch: DataFrame, batch_id: int, events_dir: str, quarantine_dir: str) -> None:
    """Write the new events of one micro-batch: known types to the event table, others to quarantine.

    Each batch writes its own partition folder in overwrite mode, so a replayed
    batch replaces its earlier attempt instead of appending twice.
    """
    new = _unseen(batch, batch_id, [events_dir, quarantine_dir]).select(*CLEAN_COLUMNS, "month").persist()
    known = F.col("event_type").isin(EVENT_TYPES)
    for rows, table_dir in ((new.where(known), events_dir),
                            (new.where(~known).withColumn("reason", F.lit("unknown event_type")), quarantine_dir)):
        (rows.hint("rebalance", "month").write.mode("overwrite").partitionBy("month")
         .parquet(f"{table_dir}/batch={batch_id}"))
    new.unpersist()


def daily_counts(events: DataFrame) -> DataFrame:
    """Counts per customer and event day of every known event type; ``events`` has each event once."""
    counted = events.where(F.col("customer_id").isNotNull() & F.col("event_type").isin(EVENT_TYPES))
    return (counted.groupBy("customer_id", F.to_date("event_ts").alias("event_date"))
            .agg(*[F.count(F.when(F.col("event_type") == t, True)).alias(c)
                   for c, t in DAILY_COLUMNS.items()]))


def add_daily(events: DataFrame, table: KeyedTable, log: BatchLog, batch_id: str) -> None:
    """Add events that are new to the table to its daily counts, exactly once."""
    if log.done(batch_id):
        return

    def totals() -> DataFrame:
        new = log.stage(batch_id, "counts", lambda: daily_counts(events))
        stored = table.rows_for(new.select(*table.key))
        return stored.unionByName(new).groupBy(*table.key).agg(*[F.sum(c).alias(c) for c in DAILY_COLUMNS])

    rows = log.stage(batch_id, "daily", totals)
    table.replace(rows.select(*table.key), rows)
    log.mark_done(batch_id)
