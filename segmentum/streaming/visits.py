"""Shop visits from the event stream, kept right when events arrive late.

A visit is a run of a customer's events with at most ``gap`` between neighbours. Visits are
intervals that can be merged: a late event extends a visit, starts one, or joins two, and
that needs only the visits stored so far, not their events.

Events are first summed up in bins as long as the gap, whose events always belong to one
visit. A very active account thus has a few dozen rows a day, however many events it sends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentum.streaming.state import BatchLog, KeyedTable

# Count column of each event type that makes up a visit.
VISIT_COLUMNS = {"page_views": "page_view", "wishlist_adds": "wishlist_add", "cart_abandons": "cart_abandon"}
VISIT_EVENTS = ["session_start", *VISIT_COLUMNS.values()]
COUNTS = ["events", *VISIT_COLUMNS]

VISITS = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("visit_start", T.TimestampNTZType()),
                       T.StructField("visit_end", T.TimestampNTZType())] + [T.StructField(c, T.LongType()) for c in COUNTS])


class VisitTable:
    """The visits of all customers, and the log of the batches merged into them."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.visits = KeyedTable(spark, f"{folder}/visits", VISITS, ["customer_id", "visit_start"],
                                 bucket_by=["customer_id"], buckets=buckets)
        self.log = BatchLog(spark, f"{folder}/_log")


def _bin(moment: Column, gap: dt.timedelta) -> Column:
    """Number of the gap-long stretch of time that holds a zone-less timestamp."""
    day = F.datediff(moment, F.lit(dt.date(1970, 1, 1))).cast("long")
    seconds = day * 86400 + F.hour(moment) * 3600 + F.minute(moment) * 60 + F.second(moment)
    return F.floor(seconds / int(gap.total_seconds()))


def binned_events(events: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Events of signed-in customers, each id once and with normalised types, as short visits."""
    moment = F.col("event_ts").cast("timestamp_ntz")
    counted = events.where(F.col("customer_id").isNotNull() & F.col("event_type").isin(VISIT_EVENTS))
    return (counted.withColumn("event_ts", moment).groupBy("customer_id", _bin(F.col("event_ts"), gap).alias("bin"))
            .agg(F.min("event_ts").alias("visit_start"), F.max("event_ts").alias("visit_end"),
                 F.count(F.lit(1)).alias("events"),
                 *(F.count_if(F.col("event_type") == kind).alias(c) for c, kind in VISIT_COLUMNS.items()))
            .drop("bin"))


def merged_visits(visits: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Join the visits of each customer that have at most ``gap`` between them."""
    order = Window.partitionBy("customer_id").orderBy("visit_start", "visit_end")
    before = F.max("visit_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.col("visit_start") > before + F.lit(gap)
    return (visits.withColumn("starts", F.when(before.isNull() | apart, 1).otherwise(0))
            .withColumn("number", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("customer_id", "number")
            .agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
                 *(F.sum(c).alias(c) for c in COUNTS))
            .drop("number"))


def apply_event_batch(batch: DataFrame, table: VisitTable, batch_id: str, gap: dt.timedelta) -> None:
    """Merge events that are new to the table into its visits, exactly once.

    The new visits of all customers in the batch are staged before any is written, so a
    batch that broke off is finished with the same rows.
    """
    if table.log.done(batch_id):
        return

    def rebuilt() -> DataFrame:
        new = table.log.stage(batch_id, "events", lambda: binned_events(batch, gap))
        stored = table.visits.rows_for(new.select("customer_id"), ["customer_id"])
        return merged_visits(stored.unionByName(new), gap)

    visits = table.log.stage(batch_id, "visits", rebuilt)
    replaced = table.visits.rows_for(visits.select("customer_id"), ["customer_id"])
    table.visits.replace(replaced.select(*table.visits.key).union(visits.select(*table.visits.key)), visits)
    table.log.mark_done(batch_id)
