"""Batch jobs over the retail tables.

Every job takes ``(spark, root)`` where ``root`` holds ``<table>.parquet`` for
customers, purchases, behavior, engagement_events and customer_updates, and
returns a lazy DataFrame. Parameters keep the defaults of the analysis (as-of
date 2025-01-01, five tiles, a 2x high-value cut, top 15).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum.operators import engagement, profiles, reports, rfm
from segmentum.operators.dedup import clean_behavior, latest_deliveries, registered_customers
from segmentum.operators.features import customer_features as build_features
from segmentum.operators.features import standardize
from segmentum.operators.ranking import Ordering, exact_ranks
from segmentum.runtime import run_folder
from segmentum.sources import quality
from segmentum.sources.tables import read_table
from segmentum.streaming.state import KeyedTable

AS_OF = rfm.DEFAULT_AS_OF


def latest_purchases(spark: SparkSession, root: str) -> DataFrame:
    return latest_deliveries(read_table(spark, root, "purchases"))


def qcut_segments(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return rfm.rfm_segments_qcut(latest_purchases(spark, root), as_of)


def ntile_segments(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return rfm.rfm_segments_ntile(latest_purchases(spark, root), as_of)


def _customers(spark, root):
    return registered_customers(read_table(spark, root, "customers"))


def _behavior(spark, root):
    return clean_behavior(read_table(spark, root, "behavior"))


# RFM features, scores and segments

def rfm_features(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return rfm.rfm_features(latest_purchases(spark, root), as_of)


def rfm_segments_qcut(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return qcut_segments(spark, root, as_of)


def rfm_segments_ntile(spark: SparkSession, root: str, as_of=AS_OF,
                       reverse_recency: bool = False) -> DataFrame:
    return rfm.rfm_segments_ntile(latest_purchases(spark, root), as_of, reverse_recency)


def rfm_total_by_customer(spark: SparkSession, root: str) -> DataFrame:
    return ntile_segments(spark, root).select("customer_id", "rfm_total")


def global_spend_rank(spark: SparkSession, root: str) -> DataFrame:
    feats = rfm.rfm_features(latest_purchases(spark, root))
    ranked = exact_ranks(feats.select("customer_id", "monetary"), "customer_id",
                         [Ordering("s", "monetary", descending=True)])
    return reports.global_spend_rank(ranked)


def rfm_stats(spark: SparkSession, root: str) -> DataFrame:
    ranked = rfm.score_qcut(rfm.rfm_features(latest_purchases(spark, root)), keep_ranks=True)
    return reports.rfm_stats(ranked)


def approx_rfm_stats(spark: SparkSession, root: str) -> DataFrame:
    feats = rfm.rfm_features(latest_purchases(spark, root))
    base = feats.select("customer_id", F.coalesce("recency", F.lit(0)).alias("recency"),
                        "frequency", F.coalesce("monetary", F.lit(0)).alias("monetary"))
    return reports.approx_rfm_stats(base)


# SQL-profile segment reports

def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_summary(ntile_segments(spark, root))


def _per_dim(spark, root, dim):
    """Deduplicated purchases rolled up per customer id and ``dim``, materialised once
    so the segment ranking and the report share one scan of the purchases."""
    return reports.per_customer_dim(latest_purchases(spark, root), dim).checkpoint()


def _ntile_from(per, as_of=AS_OF):
    g = rfm.groups_from_dim(per, as_of)
    return rfm.score_ntile(g.select("customer_id", F.col("recency").alias("recency_days"),
                                    "frequency", "monetary"))


def _qcut_from(per, as_of=AS_OF):
    return rfm.score_qcut(rfm.groups_from_dim(per, as_of, keep_null_id=False))


def category_by_segment(spark: SparkSession, root: str) -> DataFrame:
    per = _per_dim(spark, root, "category")
    return reports.category_by_segment(None, _ntile_from(per), per)


def payment_by_segment(spark: SparkSession, root: str) -> DataFrame:
    per = _per_dim(spark, root, "payment")
    return reports.payment_by_segment(None, _ntile_from(per), per)


def behavior_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return reports.behavior_by_segment(_behavior(spark, root), ntile_segments(spark, root))


# Channel, city and high-value reports

def city_channel_ltv(spark: SparkSession, root: str, limit: int = 15) -> DataFrame:
    return reports.city_channel_ltv(latest_purchases(spark, root), _customers(spark, root), limit)


def approx_city_channel_buyers(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_city_channel_buyers(latest_purchases(spark, root),
                                              _customers(spark, root))


def channel_ltv(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_ltv(latest_purchases(spark, root), _customers(spark, root))


def channel_uplift(spark: SparkSession, root: str, a: str = "app", b: str = "web") -> DataFrame:
    return reports.channel_uplift(channel_ltv(spark, root), a, b)


def high_value_customers(spark: SparkSession, root: str, multiple=2) -> DataFrame:
    return reports.high_value_customers(latest_purchases(spark, root), multiple)


def high_value_profile(spark: SparkSession, root: str, multiple=2, limit: int = 15) -> DataFrame:
    hv = reports.high_value_customers(latest_purchases(spark, root), multiple)
    return reports.high_value_profile(hv, _customers(spark, root), limit)


# Script-profile segment reports

def category_pivot(spark: SparkSession, root: str) -> DataFrame:
    per = _per_dim(spark, root, "category")
    return reports.category_pivot(per, _qcut_from(per), per)


def category_share(spark: SparkSession, root: str) -> DataFrame:
    per = _per_dim(spark, root, "category")
    return reports.category_share(per, _qcut_from(per), per)


def segment_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_distribution(qcut_segments(spark, root))


def segment_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_revenue(qcut_segments(spark, root))


def segment_revenue_ntile(spark: SparkSession, root: str) -> DataFrame:
    """Spend per segment of the five equal score groups, beside ``segment_revenue``'s quantile cuts."""
    return reports.segment_revenue(ntile_segments(spark, root))


def segment_concentration(spark: SparkSession, root: str, segment: str = "Champion") -> DataFrame:
    return reports.segment_concentration(qcut_segments(spark, root), segment)


def recency_monetary_scatter(spark: SparkSession, root: str) -> DataFrame:
    return reports.recency_monetary_scatter(qcut_segments(spark, root))


def segment_members(spark: SparkSession, root: str, segment: str = "At Risk") -> DataFrame:
    return reports.segment_members(qcut_segments(spark, root), _customers(spark, root), segment)


def true_segment_agreement(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_purchases(spark, root)
    return reports.true_segment_agreement(latest, rfm.rfm_segments_qcut(latest))


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    return build_features(qcut_segments(spark, root), _behavior(spark, root),
                          _customers(spark, root))


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    feats = customer_features(spark, root).checkpoint()
    return standardize(feats)


# Feed health and data quality

def late_arrivals(spark: SparkSession, root: str, lateness_days: int = 7) -> DataFrame:
    return reports.late_arrivals(read_table(spark, root, "purchases"), lateness_days)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_counts({n: read_table(spark, root, n)
                                 for n in ("customers", "purchases", "behavior")})


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_constraints(read_table(spark, root, "customers"),
                                     read_table(spark, root, "purchases"),
                                     read_table(spark, root, "behavior"))


def dimension_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.dimension_values(read_table(spark, root, "customers"),
                                    read_table(spark, root, "purchases"))


def load_retail_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or run_folder(spark, "load_retail_tables")
    tables = [read_table(spark, root, name, complete=True) for name in ("customers", "purchases", "behavior")]
    return quality.load_retail_tables(*tables, out_dir)


# Engagement

def behavior_rollup_30d(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return engagement.behavior_rollup(read_table(spark, root, "engagement_events"), as_of)


def behavior_snapshot_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return engagement.reconcile_snapshot(_behavior(spark, root),
                                         behavior_rollup_30d(spark, root))


# Customer profiles

def customer_profile_state(spark: SparkSession, root: str) -> DataFrame:
    base = profiles.base_profiles(read_table(spark, root, "customers"))
    return profiles.apply_changes(base, read_table(spark, root, "customer_updates"))


def customer_profile_upsert(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Merge the change feed into a customers table keyed by customer_id; return live rows.

    Customers of the register that the table lacks are added first, so a load that broke
    off is completed; then every feed merge touches only the customers it changes. Changes apply by (changed_at, update_id), so
    arrival order does not matter and replaying a feed leaves the table as it is.
    """
    table = KeyedTable(spark, table_dir or run_folder(spark, "customer_profile_upsert"),
                       profiles.PROFILE_STATE, ["customer_id"])
    base = profiles.base_state(read_table(spark, root, "customers"))
    new = base.join(table.read().select("customer_id"), "customer_id", "left_anti").select(*base.columns)
    table.replace(new.select("customer_id"), new)
    merge_profile_feed(table, read_table(spark, root, "customer_updates"))
    return profiles.current_profiles(table.read())


def merge_profile_feed(table: KeyedTable, updates: DataFrame) -> None:
    """Apply a batch of profile changes to a stored profile state table."""
    ids = updates.select("customer_id").distinct()
    merged = profiles.merge_profile_state(table.rows_for(ids), updates)
    table.replace(ids, merged)


def customer_history_scd2(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Versioned profile history, written as a table keyed by customer_id and version."""
    table = KeyedTable(spark, table_dir or run_folder(spark, "customer_history_scd2"),
                       profiles.HISTORY, ["customer_id", "version"], bucket_by=["customer_id"])
    history = profiles.profile_history(read_table(spark, root, "customers"),
                                       read_table(spark, root, "customer_updates"))
    table.replace(history.select("customer_id", "version"), history)
    return table.read()
