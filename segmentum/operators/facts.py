"""Purchases as reports and dashboards read them: with the buyer's data of that time, and summed in advance.

Both reduce purchases to one row per buyer and day, or buyer, month and category, before
they look anything up by buyer, so an account with a large share of all purchases does
not end up as one large join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentum.functions.text import norm

FACT_COLUMNS = ["txn_id", "customer_id", "txn_date", "amount", "category", "city", "channel", "segment_before"]


def purchase_facts(latest: DataFrame, history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every purchase with the city, channel and segment its buyer had at the time.

    ``latest`` has one row per purchase, ``history`` the versions of every profile and
    ``snapshots`` the segments per ``as_of`` date. City and channel are those at the start of
    the day, null without a live profile. The segment is that of the first day of the month,
    null for buyers that had bought nothing before it. Purchases without buyer or date are left out.
    """
    sold = (latest.where(F.col("customer_id").isNotNull() & F.col("txn_date").isNotNull())
            .select("txn_id", "customer_id", "txn_date", "amount", norm("category").alias("category")))
    days = sold.select("customer_id", "txn_date").distinct()
    # Zoneless, so that the day starts at the same moment in every session time zone.
    day_start = F.col("txn_date").cast("timestamp_ntz")
    # Versions follow each other without gaps: at most one holds at any moment.
    versions = history.select(F.col("customer_id").alias("owner"), "valid_from", "valid_to",
                              norm("city").alias("city"), norm("channel").alias("channel"))
    holds = ((F.col("customer_id") == F.col("owner"))
             & (F.col("valid_from").isNull() | (F.col("valid_from") <= day_start))
             & (F.col("valid_to").isNull() | (F.col("valid_to") > day_start)))
    # One row per buyer, so that days are dealt out by buyer once for both joins.
    segments = snapshots.groupBy("customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("as_of", "rfm_segment"))).alias("segments"))
    month = F.trunc("txn_date", "month").cast("date")
    known = (days.join(versions, holds, "left").drop("owner")
             .join(segments, "customer_id", "left")
             .select("customer_id", "txn_date", "city", "channel", F.col("segments")[month].alias("segment_before")))
    return sold.join(known, ["customer_id", "txn_date"]).select(*FACT_COLUMNS)


def buyer_totals(latest: DataFrame) -> DataFrame:
    """Purchases ``n``, spend ``s`` and ``last`` date per buyer, month and category.

    ``latest`` has one row per purchase. Purchases without buyer are left out.
    """
    return (latest.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id", F.trunc("txn_date", "month").cast("date").alias("month"),
                     norm("category").alias("category"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"), F.max("txn_date").alias("last")))


def dashboard_cube(totals: DataFrame, segments: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases, buyers and revenue by month, segment, channel and category, with all subtotals.

    ``totals`` is that of :func:`buyer_totals`, ``segments`` and ``customers`` have one row per buyer.
    ``level`` tells which dimensions a row sums over: 8 for month, 4 for segment, 2 for channel
    and 1 for category, added up. Segment and channel belong to the buyer, so a buyer counts once
    over all months, once a month and once a category: in the first of its rows there. These
    counts add up like purchases, so the subtotals are sums of a few cells and never of buyers.
    The number behind ``buyers_`` is the part of ``level`` for month and category it is meant for.
    """
    def first(*within: str) -> F.Column:
        w = Window.partitionBy("customer_id", *within).orderBy(*[c for c in ("month", "category") if c not in within])
        return (F.row_number().over(w) == 1).cast("long")

    counted = totals.select("customer_id", "month", "category", "n", "s", F.lit(1).alias("buyers_0"),
                            first("month").alias("buyers_1"), first("category").alias("buyers_8"),
                            first().alias("buyers_9"))
    known = (counted.join(segments.select("customer_id", "rfm_segment"), "customer_id", "left")
             .join(customers.select("customer_id", norm("channel").alias("channel")), "customer_id", "left"))
    dimensions = ["month", "rfm_segment", "channel", "category"]
    counts = ["buyers_0", "buyers_1", "buyers_8", "buyers_9"]
    cells = known.groupBy(*dimensions).agg(*[F.sum(c).alias(c) for c in ["n", "s", *counts]])
    summed_over = F.col("level").bitwiseAND(F.lit(9))
    return (cells.cube(*dimensions)
            .agg(F.grouping_id().cast("int").alias("level"), F.sum("n").alias("purchases"),
                 F.sum("s").cast("decimal(20,2)").alias("revenue"), *[F.sum(c).alias(c) for c in counts])
            .select("level", *dimensions, "purchases",
                    F.coalesce(*[F.when(summed_over == int(c[-1]), F.col(c)) for c in counts]).alias("buyers"), "revenue"))
