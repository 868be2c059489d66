"""Jobs that maintain stored tables: segment history, customer 360, purchase facts and the dashboard cube."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum.operators import engagement, facts, profiles, rfm
from segmentum.plans import jobs
from segmentum.runtime import checkpoint_root, run_folder, shuffles_sized_for
from segmentum.sources import snapshots
from segmentum.sources.tables import read_table, stored_bytes


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    out, d = [], first
    while d <= last:
        out.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


HISTORY_DATES = month_starts(dt.date(2023, 2, 1), dt.date(2025, 1, 1))


def write_segment_history(spark: SparkSession, root: str, table_dir: str,
                          as_of_dates=HISTORY_DATES) -> None:
    """Compute the snapshots for ``as_of_dates`` and replace just their partitions."""
    with shuffles_sized_for(spark, stored_bytes(spark, root, "purchases")):
        snap = rfm.monthly_snapshots(jobs.latest_purchases(spark, root), list(as_of_dates))
        (snap.select("as_of", "customer_id", "r_score", "f_score", "m_score", "rfm_segment")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("as_of").parquet(table_dir))


def segment_snapshot_history(spark: SparkSession, root: str,
                             table_dir: str | None = None) -> DataFrame:
    """Script-profile segments of every buyer at each month start, as a table partitioned by as_of."""
    table_dir = table_dir or run_folder(spark, "segment_snapshot_history")
    write_segment_history(spark, root, table_dir)
    return spark.read.parquet(table_dir).select(
        "as_of", "customer_id", "r_score", "f_score", "m_score", "rfm_segment")


def segment_migration(spark: SparkSession, root: str, from_date=dt.date(2024, 7, 1),
                      to_date=dt.date(2025, 1, 1)) -> DataFrame:
    """Buyers moving between segments from one date to a later one ('New' if absent before)."""
    snap = rfm.monthly_snapshots(jobs.latest_purchases(spark, root), [from_date, to_date])
    before = snap.where(F.col("as_of") == F.lit(from_date)).select(
        "customer_id", F.col("rfm_segment").alias("from_segment"))
    after = snap.where(F.col("as_of") == F.lit(to_date)).select(
        "customer_id", F.col("rfm_segment").alias("to_segment"))
    return (after.join(before, "customer_id", "left")
            .groupBy(F.coalesce("from_segment", F.lit("New")).alias("from_segment"), "to_segment")
            .agg(F.count(F.lit(1)).alias("customers")))


def approx_rfm_scores(spark: SparkSession, root: str, eps: float = 0.01) -> DataFrame:
    feats = rfm.rfm_features(jobs.latest_purchases(spark, root)).checkpoint()
    return rfm.approx_scores_qcut(feats, eps)


def customer_360(spark: SparkSession, root: str, as_of=rfm.DEFAULT_AS_OF) -> DataFrame:
    """Current profile, RFM segment and rebuilt 30-day engagement of every customer."""
    state = jobs.customer_profile_state(spark, root)
    current = profiles.current_profiles(state)
    seg = jobs.qcut_segments(spark, root, as_of).select(
        "customer_id", "recency", "frequency", "monetary", "rfm_segment")
    eng = engagement.behavior_rollup(read_table(spark, root, "engagement_events"), as_of)
    counts = ["app_sessions_30d", "pages_viewed_30d", "cart_abandons_30d", "email_opens_30d"]
    return (current.join(seg, "customer_id", "left")
            .join(eng.select("customer_id", *counts), "customer_id", "left")
            .select("customer_id", "age", "gender", "city", "signup_date", "channel",
                    "recency", "frequency", "monetary", "rfm_segment",
                    *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts]))


def customer_360_table(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Publish the 360 table as a new whole version and return the published rows."""
    table_dir = table_dir or run_folder(spark, "customer_360_table")
    snapshots.publish(customer_360(spark, root), table_dir)
    return snapshots.read_current(spark, table_dir)


def purchase_facts(spark: SparkSession, root: str, table_dir: str | None = None,
                   months=HISTORY_DATES) -> DataFrame:
    """Publish all purchases with the city, channel and segment their buyers had at the time.

    ``months`` are the first days of the months for which segments are computed.
    """
    table_dir = table_dir or run_folder(spark, "purchase_facts")
    with shuffles_sized_for(spark, stored_bytes(spark, root, "purchases")):
        # Stored once for the segments and the facts.
        latest_dir = run_folder(spark, "latest_purchases")
        (jobs.latest_purchases(spark, root).select("txn_id", "customer_id", "txn_date", "amount", "category")
         .write.parquet(latest_dir))
        latest = spark.read.parquet(latest_dir)
        history = profiles.profile_history(read_table(spark, root, "customers"),
                                           read_table(spark, root, "customer_updates"))
        found = facts.purchase_facts(latest, history, rfm.monthly_snapshots(latest, list(months)))
        snapshots.publish(found, table_dir)
    return snapshots.read_current(spark, table_dir)


def dashboard_cube(spark: SparkSession, root: str, table_dir: str | None = None,
                   as_of=rfm.DEFAULT_AS_OF) -> DataFrame:
    """Publish purchases, buyers and revenue by month, segment, channel and category, with all subtotals."""
    table_dir = table_dir or run_folder(spark, "dashboard_cube")
    with shuffles_sized_for(spark, stored_bytes(spark, root, "purchases")):
        checkpoint_root(spark)
        totals = facts.buyer_totals(jobs.latest_purchases(spark, root)).checkpoint()
        segments = rfm.score_qcut(rfm.groups_from_dim(totals, as_of, keep_null_id=False))
        snapshots.publish(facts.dashboard_cube(totals, segments, jobs._customers(spark, root)), table_dir)
    return snapshots.read_current(spark, table_dir)
