"""Engagement signals rebuilt from raw app and web events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentum.functions.time import zoneless
from segmentum.operators.dedup import EVENT_TYPES, distinct_events
from segmentum.sources.schemas import BEHAVIOR_COUNTS

# Snapshot column of each counted event type, in snapshot order.
SNAPSHOT_COLUMNS = {
    "app_sessions_30d": "session_start", "pages_viewed_30d": "page_view",
    "cart_abandons_30d": "cart_abandon", "wishlist_items": "wishlist_add",
    "support_tickets": "support_ticket", "email_opens_30d": "email_open",
    "referrals_made": "referral",
}

# Daily count column of each event type.
DAILY_COLUMNS = {
    "sessions": "session_start", "page_views": "page_view", "cart_abandons": "cart_abandon",
    "wishlist_adds": "wishlist_add", "support_tickets": "support_ticket",
    "email_opens": "email_open", "referrals": "referral",
}


def counted_events(events: DataFrame) -> DataFrame:
    """Events of signed-in customers with a known, normalised type, each event_id once."""
    cols = ["event_id", "customer_id", "event_type", "event_ts"]
    return (distinct_events(events.where(F.col("customer_id").isNotNull()), cols)
            .where(F.col("event_type").isin(EVENT_TYPES)))


def behavior_rollup(events: DataFrame, as_of=dt.date(2025, 1, 1), days: int = 30) -> DataFrame:
    """The 30-day behaviour snapshot of every customer with an event in the window.

    The window filter runs first, so it reaches the Parquet scan; partial
    aggregation absorbs very chatty accounts before the shuffle.
    """
    end = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    start = end - dt.timedelta(days=days)
    window = events.where((F.col("event_ts") >= zoneless(dt.datetime.combine(start, dt.time())))
                          & (F.col("event_ts") < zoneless(dt.datetime.combine(end, dt.time()))))
    window = window.withColumn("event_ts", F.col("event_ts").cast("timestamp_ntz"))
    return (counted_events(window).groupBy("customer_id")
            .agg(*[F.count_if(F.col("event_type") == t).cast("int").alias(c)
                   for c, t in SNAPSHOT_COLUMNS.items()]))


def reconcile_snapshot(delivered: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Column-by-column agreement of the delivered and rebuilt behaviour snapshots."""
    d = delivered.select("customer_id", F.lit(True).alias("_d"),
                         *[F.col(c).alias(f"d_{c}") for c in BEHAVIOR_COUNTS])
    r = rebuilt.select("customer_id", F.lit(True).alias("_r"),
                       *[F.col(c).alias(f"r_{c}") for c in BEHAVIOR_COUNTS])
    j = d.join(r, "customer_id", "full")
    both = F.col("_d").isNotNull() & F.col("_r").isNotNull()
    aggs = [F.count_if(F.col("_r").isNull()).alias("only_delivered"),
            F.count_if(F.col("_d").isNull()).alias("only_rebuilt")]
    for c in BEHAVIOR_COUNTS:
        dc, rc = F.col(f"d_{c}"), F.col(f"r_{c}")
        aggs += [F.count_if(both & dc.isNotNull() & rc.isNotNull() & (dc == rc)).alias(f"m_{c}"),
                 F.count_if(both & dc.isNotNull() & rc.isNotNull() & (dc != rc)).alias(f"x_{c}"),
                 F.count_if(both & dc.isNull()).alias(f"n_{c}")]
    one = j.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("matches"),
                 F.col(f"x_{c}").alias("mismatches"), F.col(f"n_{c}").alias("nulls"))
        for c in BEHAVIOR_COUNTS])).alias("r")
    return one.select(rows, "only_delivered", "only_rebuilt").select(
        "r.column_name", "r.matches", "r.mismatches", "r.nulls", "only_delivered", "only_rebuilt")
