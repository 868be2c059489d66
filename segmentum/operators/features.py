"""Per-buyer model input and its standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentum.functions.scoring import channel_code
from segmentum.sources.schemas import BEHAVIOR_COUNTS

# The nine clustering features, in model order. Support tickets, age and
# channel stay out of the model.
CLUSTER_FEATURES = ["recency", "frequency", "monetary", "app_sessions_30d", "pages_viewed_30d",
                    "cart_abandons_30d", "wishlist_items", "email_opens_30d", "referrals_made"]


def customer_features(segments: DataFrame, behavior: DataFrame, customers: DataFrame) -> DataFrame:
    """RFM values of every scored buyer with zero-filled behaviour and demographics.

    ``segments`` are script-profile rows (null recency and spend already 0);
    ``behavior`` and ``customers`` are the cleaned one-row-per-id tables. Both
    joins are left joins on the buyer key, so every buyer is kept.
    """
    rfm = segments.select("customer_id", F.col("recency").cast("double").alias("recency"),
                          F.col("frequency").cast("double").alias("frequency"),
                          F.col("monetary").cast("double").alias("monetary"))
    joined = (rfm.join(behavior, "customer_id", "left")
              .join(customers.select("customer_id", "age", "channel"), "customer_id", "left"))
    return joined.select(
        "customer_id", "recency", "frequency", "monetary",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in BEHAVIOR_COUNTS],
        "age", "channel", channel_code("channel").alias("channel_enc"))


def feature_stats(features: DataFrame, cols=CLUSTER_FEATURES) -> dict:
    """Mean and population deviation of each feature: one aggregate row to the driver."""
    row = features.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                       *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    return {c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0) for c in cols}


def standardize(features: DataFrame, cols=CLUSTER_FEATURES, stats: dict | None = None) -> DataFrame:
    """z = (x - mean) / population deviation per column; 0 where the deviation is 0."""
    stats = stats or feature_stats(features, cols)
    out = []
    for c in cols:
        mean, sd = stats[c]
        z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0)
        out.append(z.alias(f"z_{c}"))
    return features.select("customer_id", *out)
