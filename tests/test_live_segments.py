"""Segments kept current batch by batch equal those of the whole feed. The purchases are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from segmentum.operators import rfm
from segmentum.operators.dedup import latest_deliveries
from segmentum.runtime import run_folder
from segmentum.sources.schemas import PURCHASES
from segmentum.streaming import live_segments
from segmentum.streaming.live_segments import LiveSegments, apply_live_batch


def made_up_purchases(seed=2):
    rng, rows = random.Random(seed), []
    for txn in range(300):
        day = dt.datetime(2024, 1, 1) + dt.timedelta(days=txn)
        rows.append((txn, rng.randint(1, 40), day.date(), Decimal(rng.randint(1, 9000)) / 100, None, None, None, day))
    # The only purchase of buyer 99 turns out to be another buyer's.
    rows.insert(10, (900, 99, dt.date(2024, 1, 5), Decimal(5), None, None, None, dt.datetime(2024, 1, 5)))
    rows.append((900, 1, dt.date(2024, 1, 5), Decimal(4), None, None, None, dt.datetime(2024, 12, 5)))
    return rows


def test_segments_and_moves_follow_the_batches(spark, monkeypatch):
    rows, folder = made_up_purchases(), run_folder(spark, "live_test")
    live, seen = LiveSegments(spark, folder, buckets=2), {}
    for number, part in enumerate((rows[:150], rows[150:])):
        batch = spark.createDataFrame(part, PURCHASES)
        with monkeypatch.context() as broken:
            broken.setattr(live_segments.BatchLog, "mark_done", lambda *_: None)  # as if the job ended just before
            apply_live_batch(batch, live, f"b{number}")
        apply_live_batch(batch, live, f"b{number}")
        apply_live_batch(batch, live, f"b{number}")
        exact = rfm.rfm_segments_qcut(latest_deliveries(spark.createDataFrame(rows[:150 + 900 * number], PURCHASES)))
        columns = live_segments.SEGMENTS.names
        assert sorted(live.segments.read().select(columns).collect()) == sorted(exact.select(columns).collect())
        now = {r.customer_id: r.rfm_segment for r in exact.collect()}
        moves = {r.customer_id: (r.old_segment, r.new_segment) for r in live.moves().where(f"batch = 'b{number}'").collect()}
        assert moves == {c: (seen.get(c), now.get(c)) for c in seen.keys() | now.keys() if seen.get(c) != now.get(c)}
        seen = now
    assert 99 not in seen
