"""Totals behind the monthly segments. The purchases are made up for the test."""

import datetime as dt
from decimal import Decimal

from segmentum.operators import rfm


def test_totals_are_repeated_for_later_months_after_the_last_shuffle(spark, monkeypatch):
    day = dt.date
    bought = [(1, day(2024, 1, 5), Decimal(10)), (1, day(2024, 3, 9), None), (2, day(2024, 2, 1), None)]
    latest = spark.createDataFrame(bought, "customer_id long, txn_date date, amount decimal(10,2)")
    monkeypatch.setattr(rfm, "score_qcut", lambda state, group: state)
    state = rfm.monthly_snapshots(latest, [day(2024, month, 1) for month in (2, 3, 4)])
    plan = state._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate") < plan.index("Exchange")
    found = {(r.customer_id, r.as_of.month): (r.last_purchase, r.frequency, r.monetary) for r in state.collect()}
    assert found == {(1, 2): (day(2024, 1, 5), 1, 10), (1, 3): (day(2024, 1, 5), 1, 10), (1, 4): (day(2024, 3, 9), 2, 10),
                     (2, 3): (day(2024, 2, 1), 1, None), (2, 4): (day(2024, 2, 1), 1, None)}
