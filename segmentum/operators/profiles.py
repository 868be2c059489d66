"""Customer register plus change feed: current profiles and versioned history.

Changes apply by ``(changed_at, update_id)``, never by arrival order, so the
merge is commutative and idempotent: replaying the feed changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE = ["age", "gender", "city", "channel"]

# Stored profile state: the live profile plus the applied change's version and
# a tombstone flag, so later merges of the same or older changes are no-ops.
PROFILE_STATE = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("signup_date", T.DateType()),
    T.StructField("is_deleted", T.BooleanType()),
    T.StructField("changed_at", T.TimestampNTZType()), T.StructField("update_id", T.LongType()),
])

HISTORY = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("version", T.IntegerType()),
    T.StructField("valid_from", T.TimestampNTZType()), T.StructField("valid_to", T.TimestampNTZType()),
    T.StructField("is_deleted", T.BooleanType()), T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("signup_date", T.DateType()), T.StructField("channel", T.StringType()),
])


def base_state(customers: DataFrame) -> DataFrame:
    """Profile state of the register alone: base rows, no change applied."""
    b = base_profiles(customers)
    return b.select("customer_id", *PROFILE, "signup_date", F.lit(False).alias("is_deleted"),
                    F.lit(None).cast("timestamp_ntz").alias("changed_at"),
                    F.lit(None).cast("long").alias("update_id"))


def base_profiles(customers: DataFrame) -> DataFrame:
    """One row per customer id; differing rows resolve to the least row, nulls last."""
    cols = ["age", "gender", "city", "signup_date", "channel"]
    key = F.struct(*[x for c in cols for x in (F.col(c).isNull().alias(f"_n_{c}"), F.col(c))])
    return (customers.groupBy("customer_id").agg(F.min(key).alias("_b"))
            .select("customer_id", *[F.col("_b")[c].alias(c) for c in cols]))


def distinct_changes(updates: DataFrame) -> DataFrame:
    """The change feed with exact repeats removed and the op code normalised."""
    return (updates.dropDuplicates()
            .withColumn("op", F.upper(F.trim(F.col("op")))))


def latest_changes(updates: DataFrame) -> DataFrame:
    """The winning change of every customer: latest changed_at, then greatest update_id."""
    cols = ["changed_at", "update_id", "op"] + PROFILE
    return (distinct_changes(updates).groupBy("customer_id")
            .agg(F.max(F.struct(*cols)).alias("_u"))
            .select("customer_id", *[F.col("_u")[c].alias(c) for c in cols]))


def apply_changes(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Current profile of every customer after the feed; deleted customers are gone.

    Carries ``changed_at`` and ``update_id`` of the applied change (null for an
    untouched base row) and ``is_deleted`` tombstones, so a later merge of the
    same or older changes leaves the state unchanged.
    """
    win = latest_changes(updates)
    b = base.select("customer_id", *[F.col(c).alias(f"b_{c}") for c in PROFILE], "signup_date")
    j = b.join(win, "customer_id", "full")
    has_update = F.col("op").isNotNull()
    return j.select(
        "customer_id",
        *[F.when(has_update, F.col(c)).otherwise(F.col(f"b_{c}")).alias(c) for c in PROFILE],
        "signup_date",
        F.coalesce(F.col("op") == "D", F.lit(False)).alias("is_deleted"),
        "changed_at", "update_id")


def current_profiles(state: DataFrame) -> DataFrame:
    """Live rows of a merged profile state, in register column order."""
    live = state.where(~F.col("is_deleted"))
    return live.select("customer_id", "age", "gender", "city", "signup_date", "channel")


def merge_profile_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge more changes into a state produced by :func:`apply_changes`.

    Per customer the greatest ``(changed_at, update_id)`` wins; base rows rank
    lowest. The base signup date carries over.
    """
    incoming = latest_changes(updates).select(
        "customer_id", *PROFILE, F.lit(None).cast("date").alias("signup_date"),
        (F.col("op") == "D").alias("is_deleted"), "changed_at", "update_id")
    both = state.select(*incoming.columns).unionByName(incoming)
    rank_key = F.struct(F.col("changed_at").isNotNull(), "changed_at", "update_id")
    w = Window.partitionBy("customer_id")
    return (both
            .withColumn("_signup", F.max("signup_date").over(w))
            .withColumn("_best", F.max(rank_key).over(w))
            .where(rank_key == F.col("_best"))
            .dropDuplicates(["customer_id"])
            .withColumn("signup_date", F.col("_signup"))
            .drop("_signup", "_best"))


def profile_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Versioned history (SCD type 2) of every profile from the register and the feed.

    Version 1 is the base row (valid_from null) or, for ids absent from the
    register, the first change. Of changes sharing a changed_at only the greatest
    update_id is kept. A delete gives a version with null profile columns.
    """
    base = base_profiles(customers)
    ch = distinct_changes(updates)
    per_instant = Window.partitionBy("customer_id", "changed_at").orderBy(F.col("update_id").desc())
    ch = (ch.withColumn("_r", F.row_number().over(per_instant)).where("_r = 1")
          .select("customer_id", "changed_at", "op", *PROFILE))
    base_rows = base.select("customer_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                            F.lit(False).alias("is_deleted"), *PROFILE,
                            F.lit(0).alias("_src"))
    deleted = F.col("op") == "D"
    change_rows = ch.select("customer_id", F.col("changed_at").alias("valid_from"),
                            deleted.alias("is_deleted"),
                            *[F.when(deleted, F.lit(None)).otherwise(F.col(c)).alias(c)
                              for c in PROFILE],
                            F.lit(1).alias("_src"))
    rows = base_rows.unionByName(change_rows)
    signup = base.select("customer_id", "signup_date")
    order = Window.partitionBy("customer_id").orderBy(F.col("_src"), F.col("valid_from"))
    versioned = (rows.withColumn("version", F.row_number().over(order).cast("int"))
                 .withColumn("valid_to", F.lead("valid_from").over(order)))
    return (versioned.join(signup, "customer_id", "left")
            .select("customer_id", "version", "valid_from", "valid_to", "is_deleted",
                    "age", "gender", "city",
                    F.when(F.col("is_deleted"), F.lit(None).cast("date"))
                    .otherwise(F.col("signup_date")).alias("signup_date"),
                    "channel"))
