"""Exact rounding of quotients."""

from decimal import Decimal

from pyspark.sql import functions as F

from segmentum.functions.numeric import round_ratio


def test_half_away_and_half_even(spark):
    df = spark.createDataFrame([(1, 4), (-1, 4), (3, 4), (5, 2), (1, 0), (None, 3)], "a long, b long")
    got = df.select(round_ratio("a", "b", 1).alias("away"),
                    round_ratio("a", "b", 1, half_even=True).alias("even")).collect()
    assert [(r.away, r.even) for r in got] == [
        (Decimal("0.3"), Decimal("0.2")), (Decimal("-0.3"), Decimal("-0.2")),
        (Decimal("0.8"), Decimal("0.8")), (Decimal("2.5"), Decimal("2.5")), (None, None),
        (None, None)]


def test_scaled_numerator(spark):
    df = spark.createDataFrame([(Decimal("1.01"), 2), (Decimal("-0.05"), 2)], "s decimal(20,2), n long")
    got = [r[0] for r in df.select(round_ratio(F.col("s"), "n", 2, num_scale=2)).collect()]
    assert got == [Decimal("0.51"), Decimal("-0.03")]


def test_sums_beyond_64_bits(spark):
    df = spark.createDataFrame([(Decimal("123456789012345678901.25"), 2)], "s decimal(30,2), n long")
    got = df.select(round_ratio(F.col("s"), "n", 2, num_scale=2, precision=30),
                    round_ratio(F.col("s"), "n", 2, num_scale=2, precision=30, half_even=True)).first()
    assert got[0] == Decimal("61728394506172839450.63")
    assert got[1] == Decimal("61728394506172839450.62")
