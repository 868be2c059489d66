"""What campaigns ask of the data: who comes back, who left a cart, who drops out, what to offer.

All operators reduce purchases or events to one row per customer (and month, or step)
before they compare anything, so accounts with a large share of all rows cost one row
per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentum.functions.text import norm, norm_event_type
from segmentum.functions.time import zoneless
from segmentum.operators import rfm

# Steps from opening the shop to a purchase; the last one is a purchase, not an event.
FUNNEL_EVENTS = ["session_start", "page_view", "wishlist_add"]


def _between(column: str, as_of: dt.date, days: int) -> Column:
    """Whether a timestamp lies in the ``days`` days before ``as_of``, in any session time zone."""
    end = dt.datetime.combine(as_of, dt.time())
    moment = F.col(column)
    return (moment >= zoneless(end - dt.timedelta(days=days))) & (moment < zoneless(end))


def cohort_retention(latest: DataFrame) -> DataFrame:
    """Buyers of each first-purchase month that buy again in later months, and their spend.

    ``latest`` has one row per purchase. Purchases without buyer or date are left out.
    """
    monthly = (latest.where(F.col("customer_id").isNotNull() & F.col("txn_date").isNotNull())
               .groupBy("customer_id", F.trunc("txn_date", "month").alias("month"))
               .agg(F.sum("amount").alias("spend")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.months_between("month", "cohort_month")).cast("int")
    rows = (monthly.withColumn("cohort_month", first)
            .groupBy("cohort_month", since.alias("months_since"))
            .agg(F.count(F.lit(1)).alias("active_buyers"), F.sum("spend").cast("decimal(20,2)").alias("revenue")))
    # Every buyer is active in the month of its first purchase.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_buyers"))).over(Window.partitionBy("cohort_month"))
    return (rows.withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "cohort_size", "active_buyers",
                    (F.col("active_buyers") / F.col("cohort_size")).alias("retention"), "revenue"))


def cart_recovery_targets(events: DataFrame, latest: DataFrame, as_of: dt.date = rfm.DEFAULT_AS_OF,
                          days: int = 7) -> DataFrame:
    """Customers who left a cart in the last ``days`` days and have not bought since, with their segment.

    A purchase on the day of the last cart, of any amount, counts as bought since; one
    without date doesn't. One roll-up of ``latest`` gives both the last purchase day and
    the segments; what was bought since shows in the last day alone.
    """
    left = (events.where(F.col("customer_id").isNotNull() & _between("event_ts", as_of, days)
                         & (norm_event_type("event_type") == "cart_abandon"))
            .select("event_id", "customer_id", "event_ts").distinct()
            .groupBy("customer_id").agg(F.max("event_ts").alias("last_abandon"), F.count(F.lit(1)).alias("abandons")))
    buyers = (latest.groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"), F.max("txn_date").alias("last"),
                   F.max(F.when(F.col("txn_date") < F.lit(as_of), F.col("txn_date"))).alias("last_bought"))
              .checkpoint())
    groups = rfm.groups_from_dim(buyers, as_of)
    segments = rfm.score_ntile(groups.select("customer_id", F.col("recency").alias("recency_days"),
                                             "frequency", "monetary"))
    bought = F.col("last_bought") >= F.to_date("last_abandon")
    return (left.join(buyers.select("customer_id", "last_bought"), "customer_id", "left")
            .where(~F.coalesce(bought, F.lit(False)))
            .join(segments.select("customer_id", "rfm_segment"), "customer_id", "left")
            .select("customer_id", "last_abandon", "abandons", "rfm_segment"))


def purchase_funnel(events: DataFrame, latest: DataFrame, registered: DataFrame,
                    as_of: dt.date = rfm.DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """How many customers of each channel get from opening the shop to a purchase.

    A customer reaches a step with an event no earlier than the one that reached the step
    before, so the earliest fitting event of every step decides; redelivered events change
    nothing. ``registered`` has one row per known customer. Customers without channel form
    a group of their own.
    """
    moment = F.col("event_ts").cast("timestamp_ntz")
    steps = (events.where(F.col("customer_id").isNotNull() & _between("event_ts", as_of, days))
             .select("customer_id", norm_event_type("event_type").alias("event_type"), moment.alias("at")))
    reached = None
    for number, name in enumerate(FUNNEL_EVENTS, 1):
        fitting = steps.where(F.col("event_type") == name).select("customer_id", "at")
        if reached is not None:
            fitting = fitting.join(reached.where(F.col(f"step_{number - 1}").isNotNull())
                                   .select("customer_id", f"step_{number - 1}"), "customer_id").where(
                F.col("at") >= F.col(f"step_{number - 1}"))
        first = fitting.groupBy("customer_id").agg(F.min("at").alias(f"step_{number}"))
        reached = (first if reached is None else reached.join(first, "customer_id", "left")).checkpoint()
    start = as_of - dt.timedelta(days=days)
    bought = (latest.where((F.col("txn_date") >= F.lit(start)) & (F.col("txn_date") < F.lit(as_of)))
              .groupBy("customer_id").agg(F.max("txn_date").alias("bought")))
    buys = F.when(F.col("bought") >= F.to_date(f"step_{len(FUNNEL_EVENTS)}"), F.col("bought"))
    columns = [F.col(f"step_{n}") for n in range(1, len(FUNNEL_EVENTS) + 1)] + [buys]
    per_channel = (reached.join(bought, "customer_id", "left")
                   .join(registered.select("customer_id", norm("channel").alias("channel")), "customer_id", "left")
                   .groupBy("channel").agg(*(F.count(c).alias(f"n_{n}") for n, c in enumerate(columns, 1))))
    rows = F.explode(F.array(*(F.struct(F.lit(n).alias("step"), F.col(f"n_{n}").alias("customers"))
                               for n in range(1, len(columns) + 1))))
    return (per_channel.select("channel", "n_1", rows.alias("row"))
            .select("channel", "row.step", "row.customers", (100 * F.col("row.customers") / F.col("n_1")).alias("pct")))


def recommend_categories(latest: DataFrame, limit: int = 3) -> DataFrame:
    """Categories that buyers of a buyer's own categories most often buy too, with the reason.

    A category's score is the highest share of buyers of one of the buyer's categories
    that bought it as well. Buyers with the same categories get the same advice, so all
    counting and ranking runs once per distinct set of categories.
    """
    buyers = (latest.select("customer_id", norm("category").alias("category")).dropna()
              .groupBy("customer_id").agg(F.sort_array(F.collect_set("category")).alias("bought"))
              .checkpoint())
    sets = buyers.groupBy("bought").agg(F.count(F.lit(1)).alias("buyers"))
    together = (sets.select("bought", "buyers", F.explode("bought").alias("because"))
                .select("because", "buyers", F.explode("bought").alias("category"))
                .groupBy("because", "category").agg(F.sum("buyers").alias("both")).checkpoint())
    sizes = together.where("because = category").select("because", F.col("both").alias("size"))
    shares = (together.where("because <> category").join(sizes, "because")
              .select("because", "category", (F.col("both") / F.col("size")).alias("score")))
    best = F.min(F.struct((-F.col("score")).alias("lost"), "because"))  # the highest score, then the first reason
    place = F.row_number().over(Window.partitionBy("bought").orderBy(F.desc("score"), "category"))
    advice = (sets.select("bought", F.explode("bought").alias("because")).join(shares, "because")
              .where(~F.array_contains("bought", F.col("category")))
              .groupBy("bought", "category").agg(best.alias("best"))
              .select("bought", "category", (-F.col("best.lost")).alias("score"), "best.because")
              .withColumn("place", place).where(F.col("place") <= limit))
    return buyers.join(advice, "bought").select("customer_id", "place", "category", "score", "because")
