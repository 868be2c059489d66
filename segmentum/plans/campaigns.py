"""Jobs for campaigns: who comes back, who left a cart, what to offer, who is about to leave."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum.functions.scoring import segment_position
from segmentum.operators import campaigns, outlook, rfm, saved_clusters
from segmentum.operators.features import customer_features
from segmentum.plans import jobs
from segmentum.runtime import run_folder
from segmentum.sources.tables import read_table


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many buyers of each first-purchase month come back in later months, and what they spend."""
    return campaigns.cohort_retention(jobs.latest_purchases(spark, root))


def cart_recovery_targets(spark: SparkSession, root: str, as_of: dt.date = jobs.AS_OF, days: int = 7) -> DataFrame:
    """Customers to remind of a cart they left in the last days, with their segment."""
    return campaigns.cart_recovery_targets(read_table(spark, root, "engagement_events"),
                                           jobs.latest_purchases(spark, root), as_of, days)


def purchase_funnel(spark: SparkSession, root: str, as_of: dt.date = jobs.AS_OF, days: int = 30) -> DataFrame:
    """Customers per channel that open the shop, view a page, wish for something and buy, in this order."""
    return campaigns.purchase_funnel(read_table(spark, root, "engagement_events"), jobs.latest_purchases(spark, root),
                                     jobs._customers(spark, root), as_of, days)


def recommend_categories(spark: SparkSession, root: str, limit: int = 3) -> DataFrame:
    """Up to ``limit`` new categories for every buyer, each with the owned category that suggests it."""
    return campaigns.recommend_categories(jobs.latest_purchases(spark, root), limit)


def churn_scores(spark: SparkSession, root: str, cut: dt.date = outlook.CUT, days: int = outlook.DAYS) -> DataFrame:
    """Every buyer's probability to buy nothing in the days after the cut, beside what happened."""
    return outlook.churn_scores(jobs.latest_purchases(spark, root), cut, days)


def future_value_scores(spark: SparkSession, root: str, cut: dt.date = outlook.CUT,
                        days: int = outlook.DAYS) -> DataFrame:
    """What every buyer is expected to spend in the days after the cut, beside what it did spend."""
    return outlook.future_value_scores(jobs.latest_purchases(spark, root), cut, days)


def save_cluster_model(spark: SparkSession, root: str, model_dir: str, fit_date: dt.date = dt.date(2024, 7, 1)) -> None:
    """Save the clusters of buyers as of ``fit_date`` to the new folder ``model_dir``.

    Segments stand in for clusters, Lost 0 to Champion 4. Only purchases dated before
    ``fit_date`` count.
    """
    past = jobs.latest_purchases(spark, root).where(F.col("txn_date") < F.lit(fit_date))
    segments = rfm.rfm_segments_qcut(past, fit_date).checkpoint()
    features = customer_features(segments, jobs._behavior(spark, root), jobs._customers(spark, root))
    labels = segments.select("customer_id", segment_position("rfm_segment").alias("cluster"))
    saved_clusters.save_model(saved_clusters.cluster_model(features, labels), model_dir)


def assign_saved_clusters(spark: SparkSession, root: str, model_dir: str) -> DataFrame:
    """Today's buyers in the clusters of a saved model, which stays as it is."""
    return saved_clusters.nearest_clusters(jobs.customer_features(spark, root),
                                           saved_clusters.load_model(spark, model_dir))


def score_saved_clusters(spark: SparkSession, root: str, fit_date: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Save a model as of ``fit_date`` and assign today's buyers by the saved file alone."""
    model_dir = run_folder(spark, "cluster_model")
    save_cluster_model(spark, root, model_dir, fit_date)
    return assign_saved_clusters(spark, root, model_dir)
