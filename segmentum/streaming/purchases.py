"""Purchase feed merges: latest delivery per txn_id, per-buyer RFM state, daily revenue.

Each batch of purchase rows goes through :func:`apply_purchase_batch`, which
keeps these tables under one folder:

* ``purchases``: one row per txn_id, its latest delivery (in ranges of txn_id, which
  rises with time, so that a batch rewrites recent ranges only);
* ``daily``: per buyer and purchase date, purchase count, priced count and spend
  (bucketed by buyer), so a correction that moves or changes a purchase is a
  subtraction and an addition, never a rescan;
* ``rfm``: per buyer last purchase, frequency and spend, recomputed from
  ``daily`` for the buyers a batch touched;
* ``revenue``: purchases and spend per purchase date and normalised category.

Batches may be cut anywhere, arrive in any order and be replayed: deliveries
are compared by (loaded_at, amount, ...) and applied through staged,
idempotent replacements.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentum.functions.text import norm
from segmentum.operators.dedup import comes_first, latest_deliveries
from segmentum.sources.schemas import PURCHASES
from segmentum.streaming.state import BatchLog, KeyedTable

DAILY = T.StructType([T.StructField("customer_id", T.LongType()),
                      T.StructField("txn_date", T.DateType()),
                      T.StructField("n", T.LongType()), T.StructField("na", T.LongType()),
                      T.StructField("s", T.DecimalType(20, 2))])
RFM_STATE = T.StructType([T.StructField("customer_id", T.LongType()),
                          T.StructField("last_purchase", T.DateType()),
                          T.StructField("frequency", T.LongType()),
                          T.StructField("monetary", T.DecimalType(20, 2))])
REVENUE = T.StructType([T.StructField("txn_date", T.DateType()),
                        T.StructField("category", T.StringType()),
                        T.StructField("purchases", T.LongType()),
                        T.StructField("na", T.LongType()),
                        T.StructField("revenue", T.DecimalType(20, 2))])


class PurchaseTables:
    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16,
                 ids_per_bucket: int = 20_000_000):
        folder = folder.rstrip("/")
        self.purchases = KeyedTable(spark, f"{folder}/purchases", PURCHASES, ["txn_id"],
                                    ids_per_bucket=ids_per_bucket)
        self.daily = KeyedTable(spark, f"{folder}/daily", DAILY, ["customer_id", "txn_date"],
                                bucket_by=["customer_id"], buckets=buckets)
        self.rfm = KeyedTable(spark, f"{folder}/rfm", RFM_STATE, ["customer_id"], buckets=buckets)
        self.revenue = KeyedTable(spark, f"{folder}/revenue", REVENUE, ["txn_date", "category"],
                                  bucket_by=["txn_date"], buckets=buckets)
        self.log = BatchLog(spark, f"{folder}/_log")


# For rows that are dealt out by ranges of txn_id.
pick_latest = partial(latest_deliveries, gathered=True)


def _changes(batch: DataFrame, tables: PurchaseTables) -> DataFrame:
    """Rows of the batch that win over the stored delivery, with the row they replace.

    Output: the winning row's columns plus ``old`` (struct of the replaced row,
    null for a new txn_id).
    """
    rest = [c for c in PURCHASES.fieldNames() if c != "txn_id"]
    stored = tables.purchases.bucket_rows(batch.select("txn_id")).select("txn_id", F.struct(*rest).alias("old"))
    if stored.isEmpty():
        # In ranges of txn_id, as the table will hold them.
        return (pick_latest(batch.repartitionByRange("txn_id"))
                .withColumn("old", F.lit(None).cast(stored.schema["old"].dataType)))
    return (latest_deliveries(batch).join(stored, "txn_id", "left")
            .where(F.col("old").isNull() | comes_first(F.col, lambda c: F.col("old")[c])))


def _signed(changes: DataFrame) -> DataFrame:
    """+1 rows for winners and -1 rows for the deliveries they replace."""
    cols = [c for c in PURCHASES.fieldNames() if c != "txn_id"]
    plus = changes.select("txn_id", *cols, F.lit(1).alias("sign"))
    minus = changes.where(F.col("old").isNotNull()).select(
        "txn_id", *[F.col("old")[c].alias(c) for c in cols], F.lit(-1).alias("sign"))
    return plus.unionByName(minus)


def _apply_deltas(table: KeyedTable, changed: DataFrame, deltas: DataFrame, keys: list[str],
                  sums: list[str]) -> DataFrame:
    """New content of every bucket a batch touches: stored values plus signed deltas.

    ``changed`` has the bucket column of every delta. A key whose count falls to 0 keeps a
    row with a 0 count, so the staged frame lists every touched bucket; only rows with a
    non-zero count are stored. Rows are shuffled once, so that those of a bucket lie together.
    """
    stored = table.bucket_rows(changed)
    both = stored.unionByName(deltas.select(*stored.columns))
    return (both.withColumn("bucket", table.bucket_of(both)).repartitionByRange("bucket", *keys)
            .groupBy("bucket", *keys).agg(*[F.sum(c).alias(c) for c in sums]).drop("bucket"))


def apply_purchase_batch(batch: DataFrame, tables: PurchaseTables, batch_id,
                         rfm: bool = True, revenue: bool = True) -> None:
    """Merge one batch of purchase deliveries into the tables, exactly once."""
    log = tables.log
    if log.done(batch_id):
        return
    if not rfm and not revenue:
        # Merging a delivery again changes nothing, so nothing needs to be staged.
        tables.purchases.merge(batch, pick_latest)
        log.mark_done(batch_id)
        return
    changes = log.stage(batch_id, "changes", lambda: _changes(batch, tables))
    signed = _signed(changes)
    stage_daily = stage_rev = None
    if rfm:
        def daily_values():
            d = signed.where(F.col("customer_id").isNotNull())
            priced = F.col("amount").isNotNull()
            deltas = d.select("customer_id", "txn_date", F.col("sign").cast("long").alias("n"),
                              F.when(priced, F.col("sign")).otherwise(0).cast("long").alias("na"),
                              F.when(priced, F.col("amount") * F.col("sign")).otherwise(0).cast("decimal(20,2)").alias("s"))
            return _apply_deltas(tables.daily, d, deltas, ["customer_id", "txn_date"], ["n", "na", "s"])
        stage_daily = log.stage(batch_id, "daily", daily_values)
    if revenue:
        def revenue_values():
            r = (signed.where(F.col("txn_date").isNotNull())
                 .groupBy("txn_date", norm("category").alias("category"))
                 .agg(F.sum("sign").alias("purchases"),
                      F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))).alias("na"),
                      F.sum(F.col("amount") * F.col("sign")).alias("revenue")))
            r = r.select("txn_date", "category", F.col("purchases").cast("long"),
                         F.coalesce(F.col("na"), F.lit(0)).cast("long").alias("na"),
                         F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
            return _apply_deltas(tables.revenue, signed.where("txn_date is not null"), r, ["txn_date", "category"],
                                 ["purchases", "na", "revenue"])
        stage_rev = log.stage(batch_id, "revenue", revenue_values)
    tables.purchases.merge(changes, pick_latest, picked=True)
    if rfm:
        per_day = stage_daily.where(F.col("n") != 0)
        tables.daily.replace(stage_daily, per_day, whole=True, gathered=True)
        state = (per_day.groupBy("customer_id")
                 .agg(F.max("txn_date").alias("last_purchase"), F.sum("n").alias("frequency"),
                      F.sum("na").alias("na"), F.sum("s").alias("s"))
                 .select("customer_id", "last_purchase", "frequency",
                         F.when(F.col("na") > 0, F.col("s")).cast("decimal(20,2)").alias("monetary")))
        # Both tables have the same buckets.
        tables.rfm.replace(stage_daily, state, whole=True)
    if revenue:
        tables.revenue.replace(stage_rev, stage_rev.where(F.col("purchases") != 0), whole=True, gathered=True)
    log.mark_done(batch_id)


def rfm_state(tables: PurchaseTables) -> DataFrame:
    return tables.rfm.read()


def daily_revenue(tables: PurchaseTables) -> DataFrame:
    r = tables.revenue.read()
    return r.select("txn_date", "category", "purchases",
                    F.when(F.col("na") > 0, F.col("revenue")).cast("decimal(20,2)").alias("revenue"))
