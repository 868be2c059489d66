"""CSV sources and sinks: typed round trip, strict failure, inferred read."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from segmentum.sources.schemas import CUSTOMERS, PURCHASES
from segmentum.sources.tables import read_csv_inferred, read_csv_typed, write_csv


def test_typed_round_trip(spark):
    rows = [(1, 2, dt.date(2024, 1, 2), Decimal("10.50"), "Toys", "UPI", None,
             dt.datetime(2024, 1, 3, 4, 5, 6)),
            (2, None, None, Decimal("-3.00"), None, "Card", "Loyal", dt.datetime(2024, 2, 1))]
    df = spark.createDataFrame(rows, PURCHASES)
    path = os.path.join(tempfile.mkdtemp(prefix="segmentum-csv-"), "p")
    write_csv(df, path)
    back = read_csv_typed(spark, path, PURCHASES)
    assert back.schema == PURCHASES
    assert sorted(back.collect()) == sorted(df.collect())


def test_typed_read_fails_on_a_bad_row(spark):
    folder = tempfile.mkdtemp(prefix="segmentum-csv-")
    path = os.path.join(folder, "customers.csv")
    with open(path, "w") as f:
        f.write("customer_id,age,gender,city,signup_date,channel\n")
        f.write("1,30,F,Pune,2021-01-01,App\n")
        f.write("two,thirty,F,Pune,not-a-date,App\n")  # made-up malformed row
    with pytest.raises(Exception):
        read_csv_typed(spark, path, CUSTOMERS).collect()


def test_inferred_read_parses_dates(spark):
    folder = tempfile.mkdtemp(prefix="segmentum-csv-")
    path = os.path.join(folder, "c.csv")
    with open(path, "w") as f:
        f.write("customer_id,signup_date\n1,2021-03-04\n")
    df = read_csv_inferred(spark, path, date_cols=["signup_date"])
    assert df.collect()[0].signup_date == dt.date(2021, 3, 4)
