"""Visits from events that arrive late, twice and in any order. All events are made up for the tests."""

import datetime as dt
import random
from itertools import groupby

from segmentum.functions.text import norm_event_type
from segmentum.runtime import run_folder
from segmentum.streaming import visits

EVENTS = "event_id long, customer_id long, event_type string, event_ts timestamp_ntz"
GAP = dt.timedelta(minutes=30)
START = dt.datetime(2024, 12, 1, 22)


def made_up_events(seed=3):
    rng, rows = random.Random(seed), []
    for customer in [1, 1, 1, 2, 3, None]:
        at = START
        for _ in range(40):
            at += rng.choice([dt.timedelta(0), GAP, GAP + dt.timedelta(microseconds=1), dt.timedelta(minutes=7, seconds=1),
                              dt.timedelta(hours=9)])
            rows.append((len(rows), customer, rng.choice([*visits.VISIT_EVENTS, "email_open"]), at))
    return rows


def expected(rows):
    counted = sorted((r for r in rows if r[1] is not None and r[2] in visits.VISIT_EVENTS), key=lambda r: (r[1], r[3]))
    found = []
    for customer, events in groupby(counted, key=lambda r: r[1]):
        last = None
        for _, _, kind, at in events:
            if last is None or at - last > GAP:
                found.append([customer, at, at, 0, 0, 0, 0])
            visit, last = found[-1], at
            visit[2] = at
            visit[3] += 1
            for place, name in enumerate(visits.VISIT_COLUMNS.values(), 4):
                visit[place] += kind == name
    return sorted(map(tuple, found))


def merged(spark, batches, folder=None):
    table = visits.VisitTable(spark, folder or run_folder(spark, "visits_test"), buckets=2)
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, EVENTS).withColumn("event_type", norm_event_type("event_type"))
        visits.apply_event_batch(batch, table, f"b{number}", GAP)
    return sorted(map(tuple, table.visits.read().collect()))


def test_late_events_give_the_same_visits_as_one_batch(spark):
    rows = made_up_events()
    shuffled = rows[:]
    random.Random(1).shuffle(shuffled)
    assert merged(spark, [rows]) == expected(rows)
    assert merged(spark, [shuffled[:90], shuffled[90:95], shuffled[95:]]) == expected(rows)


def test_a_batch_that_broke_off_is_finished_once(spark, monkeypatch):
    rows, folder = made_up_events(), run_folder(spark, "visits_test")
    with monkeypatch.context() as broken:
        broken.setattr(visits.BatchLog, "mark_done", lambda *_: None)  # as if the job ended just before
        merged(spark, [rows[:100]], folder)
    assert merged(spark, [rows[:100], rows[100:]], folder) == expected(rows)
    assert merged(spark, [rows[:100], rows[100:]], folder) == expected(rows)


def test_the_clock_change_of_a_session_makes_no_visit(spark):
    rows = [(1, 1, "page_view", dt.datetime(2024, 3, 31, 1, 50)), (2, 1, "page_view", dt.datetime(2024, 3, 31, 3, 10))]
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert len(merged(spark, [rows])) == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
