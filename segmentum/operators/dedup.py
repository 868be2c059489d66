"""Make the raw feeds usable: one row per purchase, customer, behaviour row and event.

All of these are one shuffle on the table's key. Purchases use a window rather
than a max over structs: replays are rare, so a map-side combine would save
little, and a window avoids the sort-based aggregate that struct maxima need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentum.functions.text import norm_event_type
from segmentum.sources.schemas import BEHAVIOR_COUNTS

PURCHASE_COLUMNS = ["txn_id", "customer_id", "txn_date", "amount", "category", "payment",
                    "true_segment", "loaded_at"]

# The event types the engagement reports count, in report order.
EVENT_TYPES = ["session_start", "page_view", "cart_abandon", "wishlist_add", "support_ticket",
               "email_open", "referral"]


def delivery_order():
    """Order of deliveries of one txn_id, best first.

    Latest ``loaded_at`` wins, then the greatest amount (nulls last). The
    remaining columns only make the pick deterministic when deliveries tie.
    """
    return [F.col("loaded_at").desc_nulls_last(), F.col("amount").desc_nulls_last(),
            F.col("customer_id").asc_nulls_last(), F.col("txn_date").asc_nulls_last(),
            F.col("category").asc_nulls_last(), F.col("payment").asc_nulls_last(),
            F.col("true_segment").asc_nulls_last()]


def comes_first(new, old):
    """Whether one delivery strictly precedes another in the order of :func:`delivery_order`.

    ``new`` and ``old`` give each delivery's column for a name.
    """
    first = F.lit(False)
    for name in ("true_segment", "payment", "category", "txn_date", "customer_id", "amount", "loaded_at"):
        x, y = new(name), old(name)
        ahead = x > y if name in ("amount", "loaded_at") else x < y
        first = (x.isNotNull() & (y.isNull() | ahead)) | (x.eqNullSafe(y) & first)
    return first


def latest_deliveries(purchases: DataFrame, gathered: bool = False) -> DataFrame:
    """One row per txn_id: its latest delivery (a later delivery replaces the whole row).

    Rows are dealt out by txn_id first: a window on its own would also sort every part of the
    input before the shuffle, to drop the few replays there. With ``gathered`` all deliveries
    of a txn_id are in one partition already.
    """
    w = Window.partitionBy("txn_id").orderBy(*delivery_order())
    rows = purchases.select(*PURCHASE_COLUMNS)
    return ((rows if gathered else rows.repartition("txn_id"))
            .withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") == 1)
            .drop("_pick"))


def single_image(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key has exactly one distinct image; exact repeats count once.

    A key held by differing rows is dropped (its true values are unknown). One
    aggregation: the least and the greatest row of a key are equal only when all
    its rows are equal.
    """
    cols = [c for c in df.columns if c != key]
    row = F.struct(*cols)
    agg = (df.where(F.col(key).isNotNull()).groupBy(key)
           .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi")))
    return (agg.where(F.col("_lo").eqNullSafe(F.col("_hi")))
            .select(key, *[F.col("_lo")[c].alias(c) for c in cols]))


def registered_customers(customers: DataFrame) -> DataFrame:
    """Customers with one distinct row; ids with differing rows count as unregistered."""
    return single_image(customers, "customer_id")


def clean_behavior(behavior: DataFrame) -> DataFrame:
    """Behaviour rows with one distinct image per customer; -1 (unknown) becomes null."""
    one = single_image(behavior, "customer_id")
    return one.select("customer_id", *[
        F.when(F.col(c) == -1, F.lit(None).cast("int")).otherwise(F.col(c)).alias(c)
        for c in BEHAVIOR_COUNTS])


def distinct_events(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per event_id with the event type normalised.

    Rows that share an event_id are exact copies, so whole-row ``distinct``
    gives one row per id; unlike ``dropDuplicates(["event_id"])`` it is a hash
    aggregate that also drops copies map-side, before the shuffle. ``columns``
    (which must include event_id) narrows the rows first, so the scan reads
    only those columns.
    """
    rows = events.select(*columns) if columns else events
    return rows.distinct().withColumn("event_type", norm_event_type("event_type"))
