"""Subtotals of the dashboard cube and the size of its tasks. The purchases are made up for the test."""

import datetime as dt
from decimal import Decimal
from itertools import product

from segmentum.operators import facts
from segmentum.plans import tables


def test_buyers_count_once_at_every_level(spark):
    jan, feb = dt.date(2024, 1, 9), dt.date(2024, 2, 9)
    sold = [(1, jan, "Toys", 5), (1, jan, "toys ", None), (1, feb, "Toys", 1), (1, feb, "Books", 2), (2, jan, "Books", 3),
            (2, None, None, None), (3, feb, None, None), (3, feb, "Toys", 4), (3, None, "Toys", 6), (None, jan, "Toys", 9)]
    latest = spark.createDataFrame([(c, d, k, a if a is None else Decimal(a)) for c, d, k, a in sold],
                                   "customer_id long, txn_date date, category string, amount decimal(10,2)")
    segments = spark.createDataFrame([(1, "Loyal"), (2, "Lost"), (3, "Loyal")], "customer_id long, rfm_segment string")
    customers = spark.createDataFrame([(1, "App"), (2, " app")], "customer_id long, channel string")
    cube = facts.dashboard_cube(facts.buyer_totals(latest), segments, customers)
    expected = {}
    for (c, d, k, a), out in product(sold, product([0, 1], repeat=4)):
        if c is not None:
            values = (d and d.replace(day=1), "Lost" if c == 2 else "Loyal", None if c == 3 else "app", k and k.strip().lower())
            key = (int("".join(map(str, out)), 2), *[None if o else v for o, v in zip(out, values)])
            expected.setdefault(key, []).append((c, a))
    assert {tuple(r)[:5]: tuple(r)[5:] for r in cube.collect()} == {
        key: (len(rows), len({c for c, _ in rows}), sum(a for _, a in rows if a is not None)
              if any(a is not None for _, a in rows) else None) for key, rows in expected.items()}
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Expand") == 1 and "Aggregate" in plan[plan.index("Expand"):plan.index("Join")]


def test_larger_purchases_are_dealt_over_more_partitions(spark, monkeypatch):
    name = "spark.sql.shuffle.partitions"
    before, seen = spark.conf.get(name), []
    monkeypatch.setattr(tables, "stored_bytes", lambda *_: 1 << 30)
    monkeypatch.setattr(tables.jobs, "latest_purchases", lambda *_: seen.append(int(spark.conf.get(name))) or 1 / 0)
    for job in (tables.dashboard_cube, tables.purchase_facts):
        try:
            job(spark, "unread")
        except ZeroDivisionError:
            pass
    assert seen == [128, 128] and spark.conf.get(name) == before
