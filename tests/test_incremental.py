"""Batch merges of the purchase feed: boundaries, replays and restarts do not change the result.

All purchase rows here are made up for the tests.
"""

import datetime as dt
import os
import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from segmentum.runtime import checkpoint_root
from segmentum.sources.schemas import PURCHASES
from segmentum.streaming import purchases
from segmentum.streaming.purchases import (PurchaseTables, apply_purchase_batch, daily_revenue,
                                           rfm_state)


def _rows(spark):
    t = dt.datetime
    d = dt.date
    data = [
        # txn 1 is corrected later with a smaller amount and moved to buyer 20
        (1, 10, d(2024, 5, 1), Decimal("100.00"), "Books", "UPI", None, t(2024, 5, 1)),
        (1, 20, d(2024, 5, 2), Decimal("90.00"), " books", "UPI", None, t(2024, 6, 1)),
        # txn 2 is delivered twice (exact replay)
        (2, 10, d(2024, 7, 1), Decimal("50.00"), "Toys", "Card", None, t(2024, 7, 2)),
        (2, 10, d(2024, 7, 1), Decimal("50.00"), "Toys", "Card", None, t(2024, 7, 2)),
        # a refund, a null amount, a null date and a null buyer
        (3, 20, d(2024, 8, 1), Decimal("-5.00"), "Toys", "Cash", None, t(2024, 8, 1)),
        (4, 30, d(2024, 8, 3), None, None, None, None, t(2024, 8, 4)),
        (5, 30, None, Decimal("7.00"), "Toys", "Cash", None, t(2024, 9, 1)),
        (6, None, d(2024, 9, 2), Decimal("8.00"), "Toys", "Cash", None, t(2024, 9, 3)),
    ]
    return spark.createDataFrame(data, PURCHASES)


def _expected(df):
    latest = {}
    for r in df.collect():
        k = (r.loaded_at, r.amount is not None, r.amount or 0)
        if r.txn_id not in latest or k > latest[r.txn_id][0]:
            latest[r.txn_id] = (k, r)
    state = {}
    for _, r in latest.values():
        if r.customer_id is None:
            continue
        s = state.setdefault(r.customer_id, [None, 0, None])
        if r.txn_date and (s[0] is None or r.txn_date > s[0]):
            s[0] = r.txn_date
        s[1] += 1
        if r.amount is not None:
            s[2] = (s[2] or 0) + r.amount
    return {k: tuple(v) for k, v in state.items()}


def _state(tables):
    return {r.customer_id: (r.last_purchase, r.frequency, r.monetary)
            for r in rfm_state(tables).collect()}


def _folder(spark):
    return os.path.join(checkpoint_root(spark), "tests", uuid.uuid4().hex)


def _cut(df, bounds):
    edges = [dt.datetime(2000, 1, 1)] + bounds + [dt.datetime(2100, 1, 1)]
    return [df.where((F.col("loaded_at") >= a) & (F.col("loaded_at") < b))
            for a, b in zip(edges, edges[1:])]


def test_any_batch_boundaries_give_the_same_state(spark):
    df = _rows(spark)
    want = _expected(df)
    assert want[20] == (dt.date(2024, 8, 1), 2, Decimal("85.00"))
    for bounds in ([], [dt.datetime(2024, 5, 15)], [dt.datetime(2024, 5, 15), dt.datetime(2024, 8, 2)]):
        tables = PurchaseTables(spark, _folder(spark), buckets=4)
        for i, batch in enumerate(_cut(df, bounds)):
            apply_purchase_batch(batch, tables, i)
        assert _state(tables) == want


def test_replayed_and_reordered_batches_change_nothing(spark):
    df = _rows(spark)
    tables = PurchaseTables(spark, _folder(spark), buckets=4)
    later, earlier = _cut(df, [dt.datetime(2024, 5, 15)])[::-1]
    apply_purchase_batch(later, tables, "a")
    apply_purchase_batch(earlier, tables, "b")
    apply_purchase_batch(earlier, tables, "b")      # same batch id: skipped
    apply_purchase_batch(df, tables, "c")           # everything again under a new id
    assert _state(tables) == _expected(df)
    revenue = {(r.txn_date, r.category): (r.purchases, r.revenue)
               for r in daily_revenue(tables).collect()}
    assert revenue[(dt.date(2024, 5, 2), "books")] == (1, Decimal("90.00"))
    assert revenue[(dt.date(2024, 8, 3), None)] == (1, None)
    assert (dt.date(2024, 5, 1), "books") not in revenue


def test_restart_after_a_partial_batch(spark):
    df = _rows(spark)
    folder = _folder(spark)
    tables = PurchaseTables(spark, folder, buckets=4)
    first, second = _cut(df, [dt.datetime(2024, 6, 15)])
    apply_purchase_batch(first, tables, 1)
    # a run that stopped after staging and rewriting purchases, before the rest
    staged = tables.log.stage(2, "changes", lambda: purchases._changes(second, tables))
    tables.purchases.replace(staged.select("txn_id"), staged.select(*PURCHASES.fieldNames()))
    restarted = PurchaseTables(spark, folder, buckets=4)
    apply_purchase_batch(second, restarted, 2)
    assert _state(restarted) == _expected(df)
