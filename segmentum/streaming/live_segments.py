"""RFM segments that follow the purchase stream.

After every batch the buyers' current values are scored against rank boundaries from a
sample, in one pass and without ranking all buyers. Rows that changed are replaced in a
table keyed by buyer, and buyers whose segment changed are written to a log of moves, from
which campaigns can react.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentum.operators import rfm
from segmentum.streaming.purchases import PurchaseTables, apply_purchase_batch, rfm_state
from segmentum.streaming.state import BatchLog, KeyedTable

SCORES = ["r_score", "f_score", "m_score", "rfm_total"]
SEGMENTS = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("recency", T.IntegerType()),
                         T.StructField("frequency", T.LongType()), T.StructField("monetary", T.DecimalType(20, 2))]
                        + [T.StructField(c, T.IntegerType()) for c in SCORES]
                        + [T.StructField("rfm_segment", T.StringType())])
MOVES = "customer_id long, old_segment string, new_segment string, batch string"


class LiveSegments:
    """The purchase tables, the segments made from them and the log of moves, in one folder."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 16):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.purchases = PurchaseTables(spark, f"{self.folder}/state", buckets)
        self.segments = KeyedTable(spark, f"{self.folder}/segments", SEGMENTS, ["customer_id"], buckets=buckets)
        self.log = BatchLog(spark, f"{self.folder}/_log")

    def moves(self) -> DataFrame:
        """Buyers that changed segment, by batch; null stands for no segment before or after."""
        self.spark.createDataFrame([], MOVES).write.mode("append").partitionBy("batch").parquet(f"{self.folder}/moves")
        return self.spark.read.schema(MOVES).parquet(f"{self.folder}/moves")


def current_segments(tables: PurchaseTables, as_of: dt.date, eps: float) -> DataFrame:
    """Values, scores and segment of every buyer; a score is off by one at most, within ``eps`` of a boundary."""
    values = rfm_state(tables).select(
        "customer_id", F.coalesce(F.datediff(F.lit(as_of), "last_purchase"), F.lit(0)).alias("recency"), "frequency",
        F.coalesce("monetary", F.lit(0)).cast("decimal(20,2)").alias("monetary")).checkpoint()
    return values.join(rfm.approx_scores_qcut(values, eps), "customer_id").select(*SEGMENTS.names)


def apply_live_batch(batch: DataFrame, live: LiveSegments, batch_id: str, as_of: dt.date = rfm.DEFAULT_AS_OF,
                     eps: float = 0.01) -> None:
    """Merge a batch of purchase deliveries and bring all segments up to date, exactly once."""
    if live.log.done(batch_id):
        return
    apply_purchase_batch(batch, live.purchases, batch_id, revenue=False)

    def changed() -> DataFrame:
        new = current_segments(live.purchases, as_of, eps).select("customer_id", F.struct(*SEGMENTS.names[1:]).alias("new"))
        old = live.segments.read().select("customer_id", F.struct(*SEGMENTS.names[1:]).alias("old"))
        return new.join(old, "customer_id", "full").where(~F.col("new").eqNullSafe(F.col("old")))

    changes = live.log.stage(batch_id, "changes", changed)
    live.segments.replace(changes.select("customer_id"),
                          changes.where("new is not null").select("customer_id", "new.*"))
    moved = changes.select("customer_id", F.col("old.rfm_segment").alias("old_segment"),
                           F.col("new.rfm_segment").alias("new_segment"))
    (moved.where(~F.col("old_segment").eqNullSafe(F.col("new_segment")))
     .write.mode("overwrite").parquet(f"{live.folder}/moves/batch={batch_id}"))
    live.log.mark_done(batch_id)
