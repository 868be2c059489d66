"""Scores within groups, found from the rows at which buckets begin. The buyers are made up for the test."""

import pytest
from pyspark.sql import functions as F

from segmentum.operators import ranking, rfm


def buyers(spark):
    """Three groups of different sizes with many equal values."""
    return (spark.range(0, 6000, numPartitions=5)
            .select(F.when(F.col("id") < 4500, "a").when(F.col("id") < 5999, "b").otherwise("c").alias("g"),
                    (F.col("id") * 7919 % 6007).alias("customer_id"), (F.col("id") % 3).cast("int").alias("recency"),
                    F.when(F.col("id") % 5 > 0, 1).otherwise(F.col("id") % 90).cast("long").alias("frequency"),
                    (F.col("id") * 31 % 977 - 50).cast("decimal(20,2)").alias("monetary")))


# Without any spread most stretches miss their rank.
@pytest.mark.parametrize("spread", [ranking._SPREAD, 0])
def test_starts_are_exact_for_any_sample(spark, monkeypatch, spread):
    monkeypatch.setattr(ranking, "_SPREAD", spread)
    df = buyers(spark)
    found = ranking.bucket_starts(df, "customer_id", ["recency", "monetary"], "g", lambda n: [1, n // 2 + 1, n])
    rows = df.collect()
    for group in "abc":
        for c in ("recency", "monetary"):
            ordered = sorted((r[c], r.customer_id) for r in rows if r.g == group)
            assert found[group, c] == [ordered[0], ordered[len(ordered) // 2], ordered[-1]]


def test_groups_are_scored_as_on_their_own_without_moving_their_buyers(spark):
    df = buyers(spark)
    scored = rfm.score_qcut(df, group="g")
    assert "Exchange hashpartitioning" not in scored._jdf.queryExecution().executedPlan().toString()
    columns = ["customer_id", "recency", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_segment"]
    for group in "abc":
        alone = rfm.score_qcut(df.where(F.col("g") == group).drop("g")).select(columns)
        assert sorted(scored.where(F.col("g") == group).select(columns).collect()) == sorted(alone.collect())
