"""Event ingestion over several deliveries. All events are made up for the tests."""

import datetime as dt

from segmentum.runtime import run_folder
from segmentum.sources.schemas import ENGAGEMENT_EVENTS
from segmentum.streaming import events, jobs


def event(number, kind="page_view", day=1, month=12):
    at = dt.datetime(2024, month, day, 23, 59)
    values = {"event_id": number, "customer_id": number % 3, "event_type": kind, "event_ts": at,
              "received_at": at + dt.timedelta(hours=number), "channel": "App", "page_path": None}
    return tuple(values.get(f.name) for f in ENGAGEMENT_EVENTS)


def ids(frame):
    return sorted(r.event_id for r in frame.select("event_id").collect())


def test_late_copies_are_dropped_after_a_restart(spark, tmp_path):
    root, folder = str(tmp_path), run_folder(spark, "ingest_test")

    def deliver(rows):
        frame = spark.createDataFrame(rows, ENGAGEMENT_EVENTS).coalesce(1)
        frame.write.mode("append").parquet(f"{root}/engagement_events.parquet")
        return jobs.engagement_event_ingest(spark, root, folder)

    first = [event(1), event(2, " Page-View "), event(3, "unheard_of"), event(4, month=11), event(1)]
    assert ids(deliver(first)) == [1, 2, 4]
    # Copies of older months, an event that comes a month late, and a copy of a quarantined one.
    clean = deliver([event(1), event(4, month=11), event(5, month=10), event(3, "unheard_of"), event(6)])
    assert ids(clean) == [1, 2, 4, 5, 6]
    assert {r.event_type for r in clean.collect()} == {"page_view"}
    assert ids(events.stored_events(spark, f"{folder}/quarantine")) == [3]


def test_a_replayed_batch_replaces_its_first_attempt(spark):
    folder = run_folder(spark, "ingest_test")
    tables = f"{folder}/events", f"{folder}/quarantine"
    for number, rows in enumerate([[event(1), event(2)], [event(2), event(3)], [event(2), event(3)]]):
        events.ingest_batch(spark.createDataFrame(rows, ENGAGEMENT_EVENTS), min(number, 1), *tables)
    assert ids(events.stored_events(spark, tables[0])) == [1, 2, 3]
