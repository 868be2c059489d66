"""Recency, frequency and monetary (RFM) features, scores and segments.

Two scoring profiles:

* ``qcut`` (default): per-buyer features with null recency and spend as 0,
  rank quintiles, recency scored 5 for the most recent, script thresholds.
* ``ntile``: per customer id (the null id is one group), five equal-count tiles
  with every metric ascending (so the most recent buyers get R = 1 unless
  ``reverse_recency``), SQL thresholds.

Ranking is exact and distributed (:mod:`segmentum.operators.ranking`).
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentum.functions.scoring import (ntile_bucket, qcut_bucket, qcut_starts, segment_ntile,
                                          segment_qcut)
from segmentum.operators.ranking import Ordering, bucket_starts, exact_ranks
from segmentum.runtime import checkpoint_root

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def _as_of(as_of) -> F.Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def per_customer(latest: DataFrame, as_of=DEFAULT_AS_OF, keep_null_id: bool = False) -> DataFrame:
    """Latest purchase date, days since it, purchase count and exact spend per customer id.

    ``latest`` holds one row per txn_id. Refunds count; no date filter applies.
    The spend is null when every amount is null. Partial aggregation runs before
    the shuffle, so a customer with a third of all rows costs one row per task.
    """
    rows = latest if keep_null_id else latest.where(F.col("customer_id").isNotNull())
    return (rows.groupBy("customer_id")
            .agg(F.max("txn_date").alias("last_purchase"),
                 F.count(F.lit(1)).alias("frequency"),
                 F.sum("amount").alias("monetary"))
            .withColumn("recency", F.datediff(_as_of(as_of), F.col("last_purchase"))))


def groups_from_dim(per_dim: DataFrame, as_of=DEFAULT_AS_OF, keep_null_id: bool = True) -> DataFrame:
    """Per customer-id RFM groups rolled up from per (customer, dimension) totals.

    ``per_dim`` has customer_id, n (purchases), s (spend) and last (latest date)
    per customer and dimension value; the result equals :func:`ntile_groups`
    (or the buyers of :func:`rfm_features` with ``keep_null_id=False``).
    """
    rows = per_dim if keep_null_id else per_dim.where(F.col("customer_id").isNotNull())
    return (rows.groupBy("customer_id")
            .agg(F.max("last").alias("last_purchase"), F.sum("n").alias("frequency"),
                 F.sum("s").cast("decimal(20,2)").alias("monetary"))
            .withColumn("recency", F.datediff(_as_of(as_of), F.col("last_purchase"))))


def rfm_features(latest: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per non-null buyer: last_purchase, recency, frequency, monetary."""
    return per_customer(latest, as_of).select(
        "customer_id", "last_purchase", "recency", "frequency", "monetary")


def score_qcut(features: DataFrame, q: int = 5, keep_ranks: bool = False,
               group: str | None = None) -> DataFrame:
    """Script-profile scores and segments of every buyer.

    ``features`` has customer_id, recency, frequency, monetary. Null recency and
    monetary become 0 before ranking. With ``group``, every group is scored on its own.
    """
    base = features.select(
        *([group] if group else []), "customer_id",
        F.coalesce(F.col("recency"), F.lit(0)).alias("recency"),
        F.col("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")
        .alias("monetary"))
    if group and not keep_ranks:
        scored = _group_scores(base, group, q)
    else:
        ranked = exact_ranks(base, "customer_id", [Ordering("r", "recency"),
                                                   Ordering("f", "frequency"),
                                                   Ordering("m", "monetary")], group=group)
        scored = ranked.select(
            *([group] if group else []), "customer_id", "recency", "frequency", "monetary",
            (F.lit(q + 1) - qcut_bucket("r_rank", "n", q)).alias("r_score"),
            qcut_bucket("f_rank", "n", q).alias("f_score"),
            qcut_bucket("m_rank", "n", q).alias("m_score"),
            *(["r_rank", "f_rank", "m_rank", "n"] if keep_ranks else []))
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return scored.withColumn("rfm_total", total).withColumn("rfm_segment", segment_qcut(total))


def _group_scores(base: DataFrame, group: str, q: int) -> DataFrame:
    """Rank quintiles within every group, from the buyers with whom each bucket begins."""
    spark = base.sparkSession
    checkpoint_root(spark)
    stored = base.checkpoint()
    metrics = ["recency", "frequency", "monetary"]
    first = bucket_starts(stored, "customer_id", metrics, group, lambda n: qcut_starts(n, q))
    buyers = "array<struct<v:decimal(20,2),k:bigint>>"
    starts = spark.createDataFrame(
        [(g, *[first[g, c] for c in metrics]) for g in {g for g, _ in first}],
        f"_group {base.schema[group].dataType.simpleString()}, " + ", ".join(f"_{c} {buyers}" for c in metrics))

    def bucket(c: str) -> F.Column:
        buyer = F.struct(F.col(c).cast("decimal(20,2)").alias("v"), F.col("customer_id").cast("long").alias("k"))
        return sum((F.when(buyer >= F.get(f"_{c}", F.lit(j)), 1).otherwise(0) for j in range(q - 1)), F.lit(1))

    return (stored.join(F.broadcast(starts), F.col(group) == F.col("_group"))
            .select(group, "customer_id", *metrics, (F.lit(q + 1) - bucket("recency")).alias("r_score"),
                    bucket("frequency").alias("f_score"), bucket("monetary").alias("m_score")))


def score_ntile(groups: DataFrame, reverse_recency: bool = False, q: int = 5) -> DataFrame:
    """SQL-profile scores and segments of every customer-id group.

    ``groups`` has customer_id (nullable), recency_days, frequency, monetary.
    Each metric is tiled ascending, nulls last, ties by customer id.
    """
    ranked = exact_ranks(groups, "customer_id", [
        Ordering("r", "recency_days", descending=reverse_recency),
        Ordering("f", "frequency"),
        Ordering("m", "monetary")])
    scored = ranked.select(
        "customer_id", "recency_days", "frequency", "monetary",
        ntile_bucket("r_rank", "n", q).alias("r_score"),
        ntile_bucket("f_rank", "n", q).alias("f_score"),
        ntile_bucket("m_rank", "n", q).alias("m_score"))
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return scored.withColumn("rfm_total", total).withColumn("rfm_segment", segment_ntile(total))


def rfm_segments_qcut(latest: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Script profile from deduplicated purchases, one row per buyer."""
    return score_qcut(rfm_features(latest, as_of))


def ntile_groups(latest: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per customer-id group, the null id included, as the SQL profile aggregates."""
    return per_customer(latest, as_of, keep_null_id=True).select(
        "customer_id", F.col("recency").alias("recency_days"), "frequency", "monetary")


def rfm_segments_ntile(latest: DataFrame, as_of=DEFAULT_AS_OF,
                       reverse_recency: bool = False) -> DataFrame:
    """SQL profile from deduplicated purchases, one row per customer-id group."""
    return score_ntile(ntile_groups(latest, as_of), reverse_recency)


def monthly_snapshots(latest: DataFrame, as_of_dates: list[dt.date]) -> DataFrame:
    """Script-profile segments of every buyer as of each date, in one ranking pass.

    A snapshot at ``as_of`` uses dated purchases before it. Purchases are first
    reduced to one row per buyer and period (the first snapshot date after the
    purchase) and summed up over time; a buyer's totals then serve all snapshot
    dates up to its next purchase, and all snapshots are scored together by
    rank per date.
    """
    dates = sorted(set(as_of_dates))
    first_after = F.lit(None).cast("date")
    for d in reversed(dates):
        first_after = F.when(F.col("txn_date") < F.lit(d), F.lit(d)).otherwise(first_after)
    dated = (latest.where(F.col("customer_id").isNotNull() & F.col("txn_date").isNotNull())
             .withColumn("first_as_of", first_after)
             .where(F.col("first_as_of").isNotNull()))
    per_period = (dated.groupBy("customer_id", "first_as_of")
                  .agg(F.max("txn_date").alias("last_purchase"),
                       F.count(F.lit(1)).alias("frequency"), F.sum("amount").alias("monetary")))
    periods = Window.partitionBy("customer_id").orderBy("first_as_of")
    so_far = periods.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_period.select("customer_id", "first_as_of", F.lead("first_as_of").over(periods).alias("next_as_of"),
                               F.max("last_purchase").over(so_far).alias("last_purchase"),
                               F.sum("frequency").over(so_far).alias("frequency"),
                               F.sum("monetary").over(so_far).alias("monetary"))
    served = F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: (d >= F.col("first_as_of"))
                      & (F.col("next_as_of").isNull() | (d < F.col("next_as_of"))))
    state = (totals.select("customer_id", "last_purchase", "frequency", "monetary", F.explode(served).alias("as_of"))
             .withColumn("recency", F.datediff(F.col("as_of"), F.col("last_purchase"))))
    return score_qcut(state, group="as_of")


def approx_scores_qcut(features: DataFrame, eps: float = 0.01, q: int = 5,
                       seed: int = 7) -> DataFrame:
    """Script-profile scores from sampled rank boundaries instead of exact global ranks.

    A Bernoulli sample of about ``16 / eps^2`` buyers (all of them when fewer)
    gives, per metric, the (value, id) pairs at the q - 1 rank boundaries; every
    buyer is then scored by comparing its pair with them, in one linear pass.
    The rank error is about ``N / (2 sqrt(sample))``, a quarter of ``eps * N``
    at the default size; with the full sample the scores are exact.
    """
    base = features.select(
        "customer_id",
        F.coalesce(F.col("recency"), F.lit(0)).cast("decimal(38,2)").alias("recency"),
        F.col("frequency").cast("decimal(38,2)").alias("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0)).cast("decimal(38,2)").alias("monetary"))
    n = base.count()
    if n == 0:
        return base.select("customer_id", *[F.lit(None).cast("int").alias(c) for c in
                                             ("r_score", "f_score", "m_score", "rfm_total")],
                           F.lit(None).cast("string").alias("rfm_segment"))
    target = math.ceil(16 / eps ** 2)
    fraction = min(1.0, target / n)
    if fraction < 1.0:
        h = F.pmod(F.xxhash64("customer_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
        sample = base.where(h < fraction)
    else:
        sample = base
    metrics = ["recency", "frequency", "monetary"]
    long = sample.select("customer_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("v")) for m in metrics])).alias("x")
    ).select("customer_id", "x.metric", "x.v")
    s = long.groupBy("metric").agg(F.count(F.lit(1)).alias("s")).collect()
    size = {r.metric: r.s for r in s}
    # First rank (1-based, of N) whose bucket reaches j, for j = 2..q.
    firsts = []
    for j in range(2, q + 1):
        r = 1
        if n > 1:
            r = max(1, math.ceil((j * (n - 1) - n + 2) / q) + 1)
        firsts.append(r)
    # One boundary per bucket: with few buyers several buckets begin at the same one.
    wanted = {m: [min(size[m] - 1, max(0, round((r - 1) * size[m] / n))) for r in firsts
                  if r <= n] for m in metrics}
    w = Window.partitionBy("metric").orderBy("v", "customer_id")
    picked = (long.withColumn("pos", F.row_number().over(w) - 1)
              .where(F.col("pos").isin(sorted({p for v in wanted.values() for p in v})))
              .collect())
    bounds = {m: [] for m in metrics}
    for row in picked:
        if row.pos in wanted[row.metric]:
            bounds[row.metric] += [(row.v, row.customer_id)] * wanted[row.metric].count(row.pos)
    cols = []
    for m, name in zip(metrics, ("r_score", "f_score", "m_score")):
        b = F.lit(1)
        for v, cid in sorted(bounds[m]):
            ge = (F.col(m) > F.lit(v)) | ((F.col(m) == F.lit(v)) & (F.col("customer_id") >= cid))
            b = b + F.when(ge, 1).otherwise(0)
        cols.append((F.lit(q + 1) - b if m == "recency" else b).cast("int").alias(name))
    scored = base.select("customer_id", *cols)
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return scored.withColumn("rfm_total", total).withColumn("rfm_segment", segment_qcut(total))
