"""A clustering that outlives the run that made it.

The model is a small table with a row per feature: its mean and deviation when the model was
made, and its standardised value at every cluster's centre. Whoever has the table can assign
buyers to the same clusters at any later date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum.operators import clustering
from segmentum.operators.features import CLUSTER_FEATURES, feature_stats, standardize

MODEL = "feature string, mean double, deviation double, centers map<int, double>"


def cluster_model(features: DataFrame, labels: DataFrame) -> DataFrame:
    """The model of clusters given by ``labels`` (``customer_id``, ``cluster``) over buyers' features."""
    features = features.checkpoint()
    stats = feature_stats(features)
    points = standardize(features, stats=stats).join(labels, "customer_id")
    centers = points.groupBy("cluster").agg(*(F.avg(f"z_{c}").alias(c) for c in CLUSTER_FEATURES)).collect()
    rows = [(c, *stats[c], {row["cluster"]: row[c] for row in centers}) for c in CLUSTER_FEATURES]
    return features.sparkSession.createDataFrame(rows, MODEL)


def save_model(model: DataFrame, path: str) -> None:
    """Write a model to a new folder; an existing one is never replaced."""
    model.coalesce(1).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL).parquet(path)


def nearest_clusters(features: DataFrame, model: DataFrame) -> DataFrame:
    """``kmeans_cluster`` and ``distance`` of every buyer: its nearest centre under the model's own scale.

    Ties go to the lower cluster. A feature that did not vary when the model was made
    counts as 0. A model without clusters assigns no buyers.
    """
    rows = {row.feature: row for row in model.collect()}
    clusters = sorted(rows[CLUSTER_FEATURES[0]].centers or {})
    if not clusters:
        features, clusters = features.limit(0), [0]
        rows = {c: rows[c].asDict() | {"centers": {0: 0.0}} for c in CLUSTER_FEATURES}
    stats = {c: (rows[c]["mean"], rows[c]["deviation"]) for c in CLUSTER_FEATURES}
    points = clustering.to_points(standardize(features, stats=stats), [f"z_{c}" for c in CLUSTER_FEATURES])
    found = clustering.assign(points, [[rows[c]["centers"][k] for c in CLUSTER_FEATURES] for k in clusters], "nearest")
    ids = F.array(*map(F.lit, clusters))
    return found.select("customer_id", F.get(ids, F.col("nearest")).cast("int").alias("kmeans_cluster"), "distance")
