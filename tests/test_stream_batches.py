"""Streams merge many small files at once and forget nothing between runs. All rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from segmentum.runtime import run_folder
from segmentum.sources.schemas import ENGAGEMENT_EVENTS, PURCHASES
from segmentum.streaming import jobs

START = dt.datetime(2024, 5, 31, 23, 50)


def made_up_events(numbers):
    for n in numbers:
        at = START + dt.timedelta(minutes=5 * n)
        values = {"event_id": n, "customer_id": 1, "event_type": "Page-View", "event_ts": at, "received_at": at}
        yield tuple(values.get(f.name) for f in ENGAGEMENT_EVENTS)


def made_up_purchases(numbers):
    for n in numbers:
        at = START + dt.timedelta(days=n)
        yield n, 1, at.date(), Decimal(10), "Books", "UPI", None, at


def deliver(spark, root, name, rows, schema, files):
    (spark.createDataFrame(list(rows), schema).repartition(files).write.mode("append")
     .parquet(f"{root}/{name}.parquet"))


def batches(folder):
    return len([f for f in os.listdir(f"{folder}/_stream/commits".removeprefix("file:")) if f.isdigit()])


@pytest.mark.parametrize("job, counted", [
    ("streaming_daily_revenue", "sum(purchases)"),
    ("streaming_rfm_state", "sum(frequency)"),
    ("live_rfm_segments", "sum(frequency)"),
    ("streaming_engagement_daily", "sum(page_views)"),
    ("customer_visits", "sum(events)"),
    ("engagement_event_ingest", "count(event_id)")])
def test_small_files_share_a_batch_and_copies_count_once(spark, tmp_path, job, counted):
    sold = counted in ("sum(frequency)", "sum(purchases)")
    name, schema, make = (("purchases", PURCHASES, made_up_purchases) if sold else
                          ("engagement_events", ENGAGEMENT_EVENTS, made_up_events))
    root, folder = str(tmp_path), run_folder(spark, job)
    deliver(spark, root, name, make(range(8)), schema, files=4)
    assert getattr(jobs, job)(spark, root, folder=folder).selectExpr(counted).first()[0] == 8
    assert batches(folder) == 1
    # Half of these came before.
    deliver(spark, root, name, make(range(4, 12)), schema, files=2)
    assert getattr(jobs, job)(spark, root, folder=folder).selectExpr(counted).first()[0] == 12
    assert batches(folder) == 2
