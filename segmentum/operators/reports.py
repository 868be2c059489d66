"""Segment, category, payment, channel and high-value reports.

Every report that joins purchases to a per-customer table first reduces the
purchases to one row per customer (or per customer and dimension value), so the
join and the final grouping move one small row per customer instead of every
purchase; this also removes the skew of very active accounts before the join.
Money stays decimal; rounded means come from exact sums and counts.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentum.functions.numeric import ratio, round_ratio
from segmentum.functions.scoring import SEGMENTS
from segmentum.functions.text import norm, trim_blanks


def _whole():
    """The window over all rows; only used on a handful of grouped rows."""
    return Window.partitionBy()


def per_customer_dim(latest: DataFrame, dim: str) -> DataFrame:
    """Purchases, spend, priced purchases and latest date per customer id and normalised ``dim``.

    The null customer id is kept as a group, so the per-customer RFM groups can
    be derived from this table too (see :func:`segmentum.operators.rfm.groups_from_dim`)
    and the purchases are scanned and deduplicated once for both.
    """
    return (latest.groupBy("customer_id", norm(dim).alias(dim))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"),
                 F.count("amount").alias("na"), F.max("txn_date").alias("last")))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Size, share, spend, orders and recency of each SQL-profile segment."""
    g = segments.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").alias("spend"), F.count("monetary").alias("priced"),
        F.sum("frequency").alias("orders"), F.count("frequency").alias("counted"),
        F.sum("recency_days").alias("days"), F.count("recency_days").alias("dated"))
    g = g.withColumn("base", F.sum("customers").over(_whole()))
    return g.select(
        "rfm_segment", "customers",
        round_ratio(F.col("customers") * 100, "base", 1).cast("decimal(10,1)").alias("pct_of_base"),
        round_ratio("spend", "priced", 2, num_scale=2).alias("avg_spend"),
        F.col("spend").cast("decimal(20,2)").alias("total_revenue"),
        round_ratio("orders", "counted", 1).alias("avg_orders"),
        round_ratio("days", "dated", 0).alias("avg_days_since_purchase"),
    ).orderBy(F.col("avg_spend").desc_nulls_last(), "rfm_segment")


def category_by_segment(latest: DataFrame, segments: DataFrame, per: DataFrame | None = None) -> DataFrame:
    """Purchases, spend and average order value per segment and normalised category."""
    per = per if per is not None else per_customer_dim(latest, "category")
    g = (per.join(segments.select("customer_id", "rfm_segment"), "customer_id")
         .groupBy("rfm_segment", "category")
         .agg(F.sum("n").alias("transactions"), F.sum("s").alias("s"), F.sum("na").alias("na")))
    return g.select(
        "rfm_segment", "category", "transactions",
        F.col("s").cast("decimal(20,2)").alias("total_spend"),
        round_ratio("s", "na", 2, num_scale=2).alias("avg_order_value"),
    ).orderBy("rfm_segment", F.col("total_spend").desc_nulls_last(), "category")


def payment_by_segment(latest: DataFrame, segments: DataFrame, per: DataFrame | None = None) -> DataFrame:
    """Payment method mix within each segment."""
    per = per if per is not None else per_customer_dim(latest, "payment")
    g = (per.join(segments.select("customer_id", "rfm_segment"), "customer_id")
         .groupBy("rfm_segment", "payment")
         .agg(F.sum("n").alias("txn_count"), F.sum("s").alias("s"), F.sum("na").alias("na")))
    g = g.withColumn("seg_total", F.sum("txn_count").over(Window.partitionBy("rfm_segment")))
    return g.select(
        "rfm_segment", "payment", "txn_count",
        round_ratio("s", "na", 2, num_scale=2).alias("avg_amount"),
        round_ratio(F.col("txn_count") * 100, "seg_total", 1).cast("decimal(10,1)")
        .alias("pct_in_segment"),
    ).orderBy("rfm_segment", F.col("txn_count").desc(), "payment")


def behavior_by_segment(behavior: DataFrame, segments: DataFrame) -> DataFrame:
    """Mean engagement signals of each segment over buyers that have a behaviour row."""
    names = {"app_sessions_30d": ("avg_app_sessions", 1), "pages_viewed_30d": ("avg_pages_viewed", 1),
             "cart_abandons_30d": ("avg_cart_abandons", 1), "wishlist_items": ("avg_wishlist", 1),
             "email_opens_30d": ("avg_email_opens", 1), "referrals_made": ("avg_referrals", 2),
             "support_tickets": ("avg_support_tickets", 2)}
    joined = behavior.join(segments.select("customer_id", "rfm_segment"), "customer_id")
    aggs = []
    for c in names:
        aggs += [F.sum(c).alias(f"s_{c}"), F.count(c).alias(f"n_{c}")]
    g = joined.groupBy("rfm_segment").agg(*aggs)
    return g.select("rfm_segment", *[
        round_ratio(f"s_{c}", f"n_{c}", places).alias(alias)
        for c, (alias, places) in names.items()
    ]).orderBy(F.col("avg_app_sessions").desc_nulls_last(), "rfm_segment")


def _buyers_with_profile(latest: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per registered buyer: purchases, spend and priced purchases, plus profile."""
    per = (latest.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"),
                F.count("amount").alias("na")))
    return per.join(customers, "customer_id")


def city_channel_ltv(latest: DataFrame, customers: DataFrame, limit: int = 15) -> DataFrame:
    """Buyers, revenue, order value and revenue per buyer by city and channel; top ``limit``."""
    g = city_channel_groups(latest, customers)
    out = g.select(
        "city", "channel", "customers",
        F.col("s").cast("decimal(20,2)").alias("total_revenue"),
        round_ratio("s", "na", 2, num_scale=2).alias("avg_order_value"),
        round_ratio("s", "customers", 2, num_scale=2).alias("ltv_per_customer"))
    return out.orderBy(F.col("ltv_per_customer").desc_nulls_last(), F.col("city").asc_nulls_last(),
                       F.col("channel").asc_nulls_last()).limit(limit)


def city_channel_groups(latest: DataFrame, customers: DataFrame) -> DataFrame:
    """Per normalised city and channel: buyers, spend and priced purchases."""
    b = _buyers_with_profile(latest, customers)
    return (b.groupBy(norm("city").alias("city"), norm("channel").alias("channel"))
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("s").alias("s"),
                 F.sum("na").alias("na")))


def approx_city_channel_buyers(latest: DataFrame, customers: DataFrame) -> DataFrame:
    """Every city and channel group: buyer count, exact revenue and revenue per buyer.

    Purchases are reduced to one row per buyer before the join to customers (the
    join needs that shuffle anyway), so the buyer count costs nothing extra and
    is exact; the estimate therefore meets any error bound.
    """
    g = city_channel_groups(latest, customers)
    return g.select("city", "channel", F.col("customers").alias("approx_customers"),
                    F.col("s").cast("decimal(20,2)").alias("total_revenue"),
                    ratio(F.col("s").cast("double"), "customers").alias("approx_ltv"))


def channel_ltv(latest: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, average order, purchases and revenue per registered customer by channel."""
    b = _buyers_with_profile(latest, customers)
    g = (b.where(F.col("channel").isNotNull())
         .groupBy(norm("channel").alias("channel"))
         .agg(F.sum("s").alias("total_revenue"), F.sum("na").alias("na"),
              F.sum("n").alias("transactions")))
    registered = (customers.where(F.col("channel").isNotNull())
                  .groupBy(norm("channel").alias("channel"))
                  .agg(F.count(F.lit(1)).alias("registered")))
    return g.join(registered, "channel", "left").select(
        "channel", F.col("total_revenue").cast("decimal(20,2)").alias("total_revenue"),
        ratio(F.col("total_revenue").cast("double"), "na").alias("avg_order"),
        "transactions",
        ratio(F.col("total_revenue").cast("double"), "registered").alias("ltv_per_customer"))


def channel_uplift(channels: DataFrame, a: str = "app", b: str = "web") -> DataFrame:
    """Percent by which channel ``a``'s average order value exceeds channel ``b``'s."""
    a_n, b_n = a.strip().lower(), b.strip().lower()
    one = channels.agg(
        F.max(F.when(F.col("channel") == a_n, F.col("avg_order"))).alias("a"),
        F.max(F.when(F.col("channel") == b_n, F.col("avg_order"))).alias("b"))
    return one.select(F.lit(a_n).alias("channel_a"), F.lit(b_n).alias("channel_b"),
                      ((ratio("a", F.when(F.col("b") != 0, F.col("b"))) - 1) * 100)
                      .alias("avg_order_uplift_pct"))


def high_value_customers(latest: DataFrame, multiple=2) -> DataFrame:
    """Customer-id groups whose spend is strictly above ``multiple`` x mean spend per group.

    The cut is exact: ``spend * groups > multiple * total`` in decimal arithmetic,
    with the totals from a scalar subquery over the same aggregate.
    """
    per = (latest.groupBy("customer_id")
           .agg(F.sum("amount").alias("total_spend"), F.count(F.lit(1)).alias("orders")))
    tot = per.agg(F.sum("total_spend").alias("t"), F.count("total_spend").alias("g"))
    m = Decimal(str(multiple))
    scale = max(0, -m.as_tuple().exponent)
    m_int = int(m.scaleb(scale))
    both = tot.select(F.struct((F.col("t") * 100).cast("decimal(38,0)").alias("t"),
                               F.col("g").cast("decimal(38,0)").alias("g"))).scalar()
    total, groups = both["t"], both["g"]
    lhs = (F.col("total_spend") * 100).cast("decimal(38,0)") * groups * F.lit(10 ** scale)
    rhs = total * F.lit(m_int)
    return (per.where(F.col("total_spend").isNotNull() & (lhs > rhs))
            .select("customer_id", F.col("total_spend").cast("decimal(20,2)"), "orders"))


def high_value_profile(high_value: DataFrame, customers: DataFrame, limit: int = 15) -> DataFrame:
    """High-value buyers grouped by exact age, gender, city and channel; largest ``limit``."""
    keys = ["age", "gender", "city", "channel"]
    g = (high_value.join(customers, "customer_id").groupBy(*keys)
         .agg(F.count(F.lit(1)).alias("high_value_count"), F.sum("total_spend").alias("s"),
              F.count("total_spend").alias("ns"), F.sum("orders").alias("o")))
    out = g.select(*keys, "high_value_count",
                   round_ratio("s", "ns", 2, num_scale=2).alias("avg_spend"),
                   round_ratio("o", "high_value_count", 1).alias("avg_orders"))
    return out.orderBy(F.col("high_value_count").desc(),
                       *[F.col(k).asc_nulls_last() for k in keys]).limit(limit)


def _segment_category_spend(latest: DataFrame, segments: DataFrame, per=None) -> DataFrame:
    per = per if per is not None else per_customer_dim(latest, "category")
    per = per.where(F.col("category").isNotNull())
    return (per.join(segments.select("customer_id", "rfm_segment"), "customer_id")
            .groupBy("rfm_segment", "category")
            .agg(F.coalesce(F.sum("s"), F.lit(0)).cast("decimal(20,2)").alias("spend")))


def _segment_category_grid(latest: DataFrame, segments: DataFrame, per=None) -> DataFrame:
    """All five segments x every category bought by a scored buyer, spend 0 where none."""
    spend = _segment_category_spend(latest, segments, per)
    grid = (spend.select("category").distinct()
            .select("category", F.explode(F.array(*[F.lit(s) for s in SEGMENTS]))
                    .alias("rfm_segment")))
    return (grid.join(spend, ["rfm_segment", "category"], "left")
            .select("rfm_segment", "category",
                    F.coalesce("spend", F.lit(0).cast("decimal(20,2)")).alias("spend")))


def category_pivot(latest: DataFrame, segments: DataFrame, per: DataFrame | None = None) -> DataFrame:
    """Segment x category spend grid, one map per segment; all five segments appear."""
    grid = _segment_category_grid(latest, segments, per)
    rows = (grid.groupBy("rfm_segment")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("category", "spend"))))
                 .alias("spend")))
    seg = _segment_frame(latest)
    return (seg.join(rows, "rfm_segment", "left")
            .select("rfm_segment",
                    F.coalesce("spend", F.create_map().cast("map<string,decimal(20,2)>"))
                    .alias("spend"))
            .orderBy(_segment_order("rfm_segment")))


def category_share(latest: DataFrame, segments: DataFrame, per: DataFrame | None = None) -> DataFrame:
    """Each category's percent of every segment's spend, zero cells included."""
    grid = _segment_category_grid(latest, segments, per)
    seg_total = F.sum("spend").over(Window.partitionBy("rfm_segment"))
    return grid.select("rfm_segment", "category", "spend",
                       (F.col("spend").cast("double") * 100 /
                        F.when(seg_total != 0, seg_total.cast("double"))).alias("pct"))


def _segment_frame(like: DataFrame) -> DataFrame:
    spark = like.sparkSession
    return spark.createDataFrame([(s,) for s in SEGMENTS], "rfm_segment string")


def _segment_order(c):
    expr = F.lit(len(SEGMENTS))
    for i, name in reversed(list(enumerate(SEGMENTS))):
        expr = F.when(F.col(c) == name, i).otherwise(expr)
    return expr


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Buyers and percent of buyers per segment; all five segments appear."""
    g = segments.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("customers"))
    full = (_segment_frame(segments).join(g, "rfm_segment", "left")
            .select("rfm_segment", F.coalesce("customers", F.lit(0)).alias("customers")))
    return (full.withColumn("pct", F.coalesce(
        F.try_divide(F.col("customers") * 100.0, F.sum("customers").over(_whole())), F.lit(0.0)))
            .orderBy(_segment_order("rfm_segment")))


def segment_revenue(segments: DataFrame) -> DataFrame:
    """Spend per segment, exact and in millions; all five segments appear."""
    g = segments.groupBy("rfm_segment").agg(F.sum("monetary").alias("revenue"))
    full = _segment_frame(segments).join(g, "rfm_segment", "left").select(
        "rfm_segment", F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    return (full.withColumn("revenue_m", F.col("revenue").cast("double") / 1_000_000)
            .orderBy("revenue", _segment_order("rfm_segment")))


def segment_concentration(segments: DataFrame, segment: str = "Champion") -> DataFrame:
    """Share of buyers and of spend held by one segment."""
    inside = F.col("rfm_segment") == segment
    one = segments.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(inside).alias("k"),
        F.sum("monetary").alias("t"),
        F.coalesce(F.sum(F.when(inside, F.col("monetary"))), F.lit(0)).alias("s"))
    return one.select(
        F.lit(segment).alias("segment"),
        ratio(F.col("k") * 100.0, "n").alias("pct_customers"),
        (F.col("s").cast("double") * 100 / F.when(F.col("t") != 0, F.col("t").cast("double")))
        .alias("pct_revenue"))


def recency_monetary_scatter(segments: DataFrame) -> DataFrame:
    """Per buyer: recency, spend in thousands and segment."""
    return segments.select("customer_id", "recency",
                           (F.col("monetary").cast("double") / 1000).alias("monetary_k"),
                           "rfm_segment")


def segment_members(segments: DataFrame, customers: DataFrame, segment: str = "At Risk") -> DataFrame:
    """Members of one segment with their RFM values and stored channel."""
    members = segments.where(F.col("rfm_segment") == segment)
    return (members.join(customers.select("customer_id", "channel"), "customer_id", "left")
            .select("customer_id", "recency", "frequency", "monetary", "rfm_total", "channel"))


_METRICS = (("recency", "r_rank"), ("frequency", "f_rank"), ("monetary", "m_rank"))


def _metric_rows(one_row: DataFrame) -> DataFrame:
    """Explode a one-row frame with ``mean_<m>`` and ``median_<m>`` into one row per metric."""
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"mean_{m}").alias("mean"),
                 F.col(f"median_{m}").alias("median")) for m, _ in _METRICS])).alias("r")
    ).select("r.*")


def rfm_stats(ranked: DataFrame) -> DataFrame:
    """Mean and exact median of recency, frequency and monetary.

    ``ranked`` carries the exact ascending ranks from scoring, so the median is
    the value at rank ceil(N/2) (and the next one when N is even) without
    gathering all values in one task. All six figures come from one aggregation.
    """
    aggs = []
    for metric, rank in _METRICS:
        mid = ((F.col(rank) == F.floor((F.col("n") + 1) / 2)) |
               (F.col(rank) == F.floor(F.col("n") / 2) + 1))
        aggs += [(F.sum(metric).cast("double") / F.count(metric)).alias(f"mean_{metric}"),
                 F.avg(F.when(mid, F.col(metric).cast("decimal(38,2)"))).cast("double")
                 .alias(f"median_{metric}")]
    return _metric_rows(ranked.agg(*aggs))


def approx_rfm_stats(segments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact mean and sketch-based median (rank error about N / accuracy), in one aggregation."""
    aggs = []
    for metric, _ in _METRICS:
        aggs += [(F.sum(metric).cast("double") / F.count(metric)).alias(f"mean_{metric}"),
                 F.percentile_approx(F.col(metric).cast("double"), 0.5, accuracy)
                 .alias(f"median_{metric}")]
    return _metric_rows(segments.agg(*aggs))


def true_segment_agreement(latest: DataFrame, segments: DataFrame) -> DataFrame:
    """Computed segments against each buyer's most frequent marketing tag."""
    tags = (latest.where(F.col("customer_id").isNotNull() & F.col("true_segment").isNotNull())
            .groupBy("customer_id", trim_blanks("true_segment").alias("tag"))
            .agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy("customer_id").orderBy(F.col("c").desc(), F.col("tag"))
    top = tags.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("customer_id", "tag")
    g = (top.join(segments.select("customer_id", "rfm_segment"), "customer_id")
         .groupBy("rfm_segment", "tag").agg(F.count(F.lit(1)).alias("customers")))
    return g.withColumn("share", F.col("customers") /
                        F.sum("customers").over(Window.partitionBy("rfm_segment")))


def late_arrivals(purchases: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Per load day: rows, rows later than ``lateness_days``, undated rows and the largest lag."""
    load_date = F.to_date("loaded_at")
    lag = F.datediff(load_date, F.col("txn_date"))
    return (purchases.select(load_date.alias("load_date"), lag.alias("lag"), "txn_date")
            .groupBy("load_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lag") > lateness_days).alias("late_rows"),
                 F.count_if(F.col("txn_date").isNull()).alias("undated_rows"),
                 F.max("lag").cast("int").alias("max_lag_days")))


def global_spend_rank(ranked: DataFrame) -> DataFrame:
    """Spend rank 1..N (descending, nulls last, ties by id) and percent rank."""
    return ranked.select(
        "customer_id", "monetary", F.col("s_rank").alias("spend_rank"),
        F.when(F.col("n") <= 1, F.lit(0.0))
        .otherwise((F.col("s_rank") - 1) / (F.col("n") - 1)).alias("pct_rank"))
