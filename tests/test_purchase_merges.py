"""Merges of purchase deliveries. All purchases are made up for the tests."""

import datetime as dt
import itertools
import os
from decimal import Decimal

from segmentum.operators.dedup import comes_first, latest_deliveries
from segmentum.runtime import run_folder
from segmentum.sources.schemas import PURCHASES
from segmentum.streaming.purchases import PurchaseTables, apply_purchase_batch


def made_up_delivery(txn, amount, day, customer=1, category=None):
    return txn, customer, None, None if amount is None else Decimal(amount), category, None, None, dt.datetime(2024, 1, day)


def test_plain_merges_keep_the_latest_delivery_without_staging(spark):
    folder = run_folder(spark, "merge_test")
    tables = PurchaseTables(spark, folder, ids_per_bucket=10)
    rows = [made_up_delivery(n, n, 2) for n in range(0, 40, 3)]
    later = [made_up_delivery(3, None, 3), made_up_delivery(6, 1, 1), made_up_delivery(9, 99, 2), made_up_delivery(-5, 1, 1)]
    for number, batch in enumerate((rows, later, rows)):
        apply_purchase_batch(spark.createDataFrame(batch, PURCHASES), tables, number, rfm=False, revenue=False)
    found = {r.txn_id: r.amount for r in tables.purchases.read().collect()}
    assert found == {n: n for n in range(0, 40, 3)} | {3: None, 9: 99, -5: 1}
    assert tables.purchases.read().count() == len(found)
    assert not os.path.exists(f"{folder}/_log/stage".removeprefix("file:"))


def test_pairs_of_deliveries_are_ordered_as_the_latest_one_is_picked(spark):
    kinds = list(itertools.product((None, 1, 2), (1, 2), (None, 1, 2), (None, "Books", "Toys")))
    pairs = list(itertools.combinations(range(len(kinds)), 2))
    both = [[made_up_delivery(n, *kinds[pair[side]]) for n, pair in enumerate(pairs)] for side in (0, 1)]
    a, b = (spark.createDataFrame(rows, PURCHASES) for rows in both)
    picked = {r.txn_id: tuple(r) for r in latest_deliveries(a.union(b)).collect()}
    first = a.join(b, a.txn_id == b.txn_id).select(a.txn_id, comes_first(lambda c: a[c], lambda c: b[c]).alias("first"))
    assert {r.txn_id: both[0 if r["first"] else 1][r.txn_id] for r in first.collect()} == picked


def test_deliveries_are_sorted_once(spark):
    latest = latest_deliveries(spark.createDataFrame([made_up_delivery(1, 5, 1)], PURCHASES))
    assert latest._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
