"""RFM scoring on small hand-made purchase sets (the rows are made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from segmentum.operators import rfm
from segmentum.operators.ranking import Ordering, exact_ranks
from segmentum.sources.schemas import PURCHASES

# Seven made-up buyers that separate the two scoring profiles.
SEVEN = [
    (1, 1, "2024-12-30", "500.00", "Electronics", "Card"),
    (2, 1, "2024-11-15", "300.00", "Electronics", "Card"),
    (3, 1, "2024-10-01", "200.00", "Grocery", "Cash"),
    (4, 2, "2024-12-30", "60.00", "Grocery", "Cash"),
    (5, 2, "2024-09-10", "40.00", "Grocery", "Card"),
    (6, 3, "2024-12-22", "150.00", "Electronics", "Card"),
    (7, 3, "2024-08-05", "50.00", "Grocery", "Card"),
    (8, 4, "2024-12-02", "80.00", "Grocery", "Cash"),
    (9, 5, "2024-11-02", "80.00", "Electronics", "Cash"),
    (10, 6, "2024-10-03", "30.00", "Grocery", "Card"),
    (11, 7, "2024-01-02", "10.00", "Grocery", "Cash"),
]


def purchases(spark, rows):
    data = [(t, c, dt.date.fromisoformat(d) if d else None, Decimal(a) if a else None, cat, pay,
             None, dt.datetime(2025, 1, 1)) for t, c, d, a, cat, pay in rows]
    return spark.createDataFrame(data, PURCHASES)


def test_seven_buyers_qcut(spark):
    got = {r.customer_id: (r.r_score, r.f_score, r.m_score, r.rfm_segment)
           for r in rfm.rfm_segments_qcut(purchases(spark, SEVEN)).collect()}
    assert got == {1: (5, 5, 5, "Champion"), 2: (5, 4, 4, "Champion"), 3: (4, 5, 5, "Champion"),
                   4: (3, 1, 2, "At Risk"), 5: (2, 1, 3, "At Risk"), 6: (1, 2, 1, "Lost"),
                   7: (1, 3, 1, "Lost")}


def test_seven_buyers_ntile(spark):
    got = {r.customer_id: (r.r_score, r.f_score, r.m_score, r.rfm_segment)
           for r in rfm.rfm_segments_ntile(purchases(spark, SEVEN)).collect()}
    assert got == {1: (1, 5, 5, "Loyal"), 2: (1, 3, 3, "Potential"), 3: (2, 4, 4, "Loyal"),
                   4: (2, 1, 2, "At Risk"), 5: (3, 1, 2, "At Risk"), 6: (4, 2, 1, "Potential"),
                   7: (5, 2, 1, "Potential")}


def test_reverse_recency_flips_recency_tiles(spark):
    got = {r.customer_id: r.r_score
           for r in rfm.rfm_segments_ntile(purchases(spark, SEVEN), reverse_recency=True).collect()}
    assert got[7] == 1 and got[1] == 4 and got[2] == 5


def test_single_buyer_scores_one(spark):
    rows = rfm.rfm_segments_qcut(purchases(spark, [(1, 9, "2024-12-01", "5.00", "x", "y")])).collect()
    assert [(r.r_score, r.f_score, r.m_score) for r in rows] == [(5, 1, 1)]


def test_nulls_follow_each_profile(spark):
    rows = [(1, None, "2024-12-01", "5.00", "a", "b"), (2, 1, None, None, "a", "b"),
            (3, 2, "2025-01-05", "-3.00", "a", "b")]
    q = {r.customer_id: r for r in rfm.rfm_segments_qcut(purchases(spark, rows)).collect()}
    assert set(q) == {1, 2}
    assert q[1].recency == 0 and q[1].monetary == 0
    assert q[2].recency == -4 and q[2].monetary == Decimal("-3.00")
    n = {r.customer_id: r for r in rfm.rfm_segments_ntile(purchases(spark, rows)).collect()}
    assert set(n) == {None, 1, 2}
    assert n[1].recency_days is None and n[1].monetary is None


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_ranks_do_not_depend_on_partitioning(spark, parts):
    df = spark.range(0, 500).select(
        F.col("id").alias("k"), (F.col("id") % 7).alias("v"),
        F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 5).alias("w"))
    ranked = exact_ranks(df.repartition(5), "k", [Ordering("a", "v"),
                                                  Ordering("b", "w", descending=True)],
                         num_partitions=parts).collect()
    got = {r.k: (r.a_rank, r.b_rank) for r in ranked}
    rows = sorted(df.collect(), key=lambda r: (r.v, r.k))
    expect_a = {r.k: i + 1 for i, r in enumerate(rows)}
    rows = sorted(df.collect(), key=lambda r: (r.w is None, -(r.w or 0), r.k))
    expect_b = {r.k: i + 1 for i, r in enumerate(rows)}
    assert got == {k: (expect_a[k], expect_b[k]) for k in expect_a}
    assert all(r.n == 500 for r in ranked)
