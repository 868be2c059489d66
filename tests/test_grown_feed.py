"""Jobs that run again in the same folder after their input has grown. All rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from segmentum.operators.reports import segment_distribution
from segmentum.operators.rfm import approx_scores_qcut
from segmentum.sources.schemas import CUSTOMERS, PURCHASES
from segmentum.sources.tables import read_csv_typed
from segmentum.streaming.jobs import incremental_rfm_upsert


@pytest.fixture(params=["UTC", "Asia/Kolkata"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_rows_loaded_after_a_finished_run_are_merged(spark, tmp_path, zone):
    start = dt.datetime(2024, 1, 1, 1)
    rows = [(i, i % 3, (start + dt.timedelta(days=9 * i)).date(), Decimal(i), "Books", "UPI", None,
             start + dt.timedelta(days=9 * (i - i % 2))) for i in range(40)]
    folder = f"{tmp_path}/state"
    for count in (21, 21, 40):  # row 21 shares its moment of loading with row 20
        root = f"{tmp_path}/{count}"
        spark.createDataFrame(rows[:count], PURCHASES).write.mode("overwrite").parquet(f"{root}/purchases.parquet")
        got = {r.customer_id: (r.frequency, r.monetary)
               for r in incremental_rfm_upsert(spark, root, batch_days=100, folder=folder).collect()}
        assert got == {c: (len(own), sum(own)) for c in range(3)
                       for own in [[r[3] for r in rows[:count] if r[1] == c]]}


def test_approximate_scores_of_two_buyers(spark):
    """The exact bucket formula gives the higher of two buyers 5 and the lower 1."""
    two = spark.createDataFrame([(1, 9, 1, 10), (2, 3, 4, 50)], "customer_id long, recency int, frequency int, monetary int")
    got = {r.customer_id: (r.r_score, r.f_score, r.m_score) for r in approx_scores_qcut(two).collect()}
    assert got == {1: (1, 1, 1), 2: (5, 5, 5)}


def test_distribution_of_no_buyers_is_all_zeros(spark):
    none = spark.createDataFrame([], "customer_id long, rfm_segment string")
    assert [(r.customers, r.pct) for r in segment_distribution(none).collect()] == [(0, 0.0)] * 5


def test_csv_columns_are_found_by_name(spark, tmp_path):
    first, second = tmp_path / "customers.csv" / "a.csv", tmp_path / "customers.csv" / "b.csv"
    first.parent.mkdir()
    first.write_text("city,gender,age,customer_id,channel,signup_date\nPune,F,30,1,App,2021-01-02\n")
    row = (1, 30, "F", "Pune", dt.date(2021, 1, 2), "App")
    assert [tuple(r) for r in read_csv_typed(spark, str(first.parent), CUSTOMERS).collect()] == [row]
    # Files of one table must agree on the order.
    second.write_text(",".join(CUSTOMERS.fieldNames()) + "\n2,,,,,\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_typed(spark, str(first.parent), CUSTOMERS).collect()
