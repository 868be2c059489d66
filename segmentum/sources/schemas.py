"""Declared schemas of the raw retail tables.

Reading with a declared schema (instead of inference) keeps types stable across
files and lets Parquet scans prune columns and push filters.
"""

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("channel", T.StringType()),
])

PURCHASES = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("category", T.StringType()),
    T.StructField("payment", T.StringType()),
    T.StructField("true_segment", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

BEHAVIOR_COUNTS = [
    "app_sessions_30d", "pages_viewed_30d", "cart_abandons_30d", "wishlist_items",
    "support_tickets", "email_opens_30d", "referrals_made",
]

BEHAVIOR = T.StructType(
    [T.StructField("customer_id", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c in BEHAVIOR_COUNTS]
)

ENGAGEMENT_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("page_path", T.StringType()),
])

CUSTOMER_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("channel", T.StringType()),
])

SCHEMAS = {
    "customers": CUSTOMERS,
    "purchases": PURCHASES,
    "behavior": BEHAVIOR,
    "engagement_events": ENGAGEMENT_EVENTS,
    "customer_updates": CUSTOMER_UPDATES,
}

# Declared maximum lengths, in characters, of the text columns of the three
# core tables.
DECLARED_LENGTHS = {
    "customers": {"gender": 10, "city": 30, "channel": 20},
    "purchases": {"category": 30, "payment": 20, "true_segment": 20},
    "behavior": {},
}
