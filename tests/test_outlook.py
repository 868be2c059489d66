import datetime as dt
import decimal
import os
import random

import pytest
from pyspark.sql import functions as F

from segmentum.operators import outlook
from segmentum.plans import campaigns, jobs

CUT = dt.date(2024, 10, 3)
PURCHASES = "txn_id long, customer_id long, txn_date date, amount decimal(10,2)"


def made_up_purchases(buyers=1500, seed=5):
    """Buyers with a rhythm of their own, half of whom stop at some day."""
    rng, rows = random.Random(seed), []
    for buyer in range(buyers):
        gap, day = rng.uniform(3, 60), dt.date(2023, 6, 1) + dt.timedelta(rng.randrange(200))
        end = dt.date(2025, 1, 1) if rng.random() < 0.5 else dt.date(2023, 9, 1) + dt.timedelta(rng.randrange(480))
        price = rng.uniform(5, 200)
        while day < end:
            rows.append((len(rows), buyer, day, round(rng.uniform(0.5, 1.5) * price, 2)))
            day += dt.timedelta(1 + int(rng.expovariate(1 / gap)))
    return rows


@pytest.fixture(scope="module")
def latest(spark):
    rows = [(t, c, d, money(a)) for t, c, d, a in made_up_purchases()]
    return spark.createDataFrame(rows, PURCHASES).checkpoint()


def money(value):
    return decimal.Decimal(f"{value:.2f}")


def chance_above(scores, outcome):
    """The chance that a random true case has a higher score than a random false one, ties counting half."""
    order, rank, at = sorted(zip(scores, outcome)), 0.0, 0
    while at < len(order):
        end = at
        while end < len(order) and order[end][0] == order[at][0]:
            end += 1
        rank += sum(y for _, y in order[at:end]) * (at + end + 1) / 2
        at = end
    true = sum(outcome)
    return (rank - true * (true + 1) / 2) / (true * (len(outcome) - true))


def test_churn_probabilities_rank_and_fit_the_outcome(latest):
    habits = outlook.buyer_histories(outlook.daily_purchases(latest), CUT, 90).select("customer_id", "recency")
    rows = outlook.churn_scores(latest, CUT).join(habits, "customer_id").collect()
    churned = [r.churned for r in rows]
    share = sum(churned) / len(churned)
    assert len(rows) > 1000 and 0.1 < share < 0.9
    ranked = chance_above([r.churn_probability for r in rows], churned)
    assert ranked >= chance_above([r.recency for r in rows], churned) - 0.02
    error = sum((r.churn_probability - r.churned) ** 2 for r in rows) / len(rows)
    assert error <= 0.8 * share * (1 - share)


def test_expected_spend_beats_past_spend_carried_forward(latest):
    start = CUT - dt.timedelta(90)
    before = (latest.where((F.col("txn_date") >= F.lit(start)) & (F.col("txn_date") < F.lit(CUT)))
              .groupBy("customer_id").agg(F.sum("amount").cast("double").alias("carried")))
    rows = outlook.future_value_scores(latest, CUT).join(before, "customer_id", "left").fillna(0.0).collect()
    actual = [float(r.actual_spend) for r in rows]

    def off(values):
        return sum(abs(a - b) for a, b in zip(values, actual))

    expected = [r.expected_spend for r in rows]
    assert off(expected) < off([r.carried for r in rows])
    assert 0.7 < sum(expected) / sum(actual) < 1.3


@pytest.mark.parametrize("job, score", [(outlook.churn_scores, "churn_probability"),
                                        (outlook.future_value_scores, "expected_spend")])
def test_later_purchases_never_change_a_score(latest, job, score):
    changed = latest.where((F.col("txn_date") < F.lit(CUT)) | (F.col("txn_id") % 3 == 0))
    before, after = ({r.customer_id: r[score] for r in job(rows, CUT).collect()} for rows in (latest, changed))
    assert before.keys() == after.keys()
    assert all(abs(before[c] - after[c]) <= 0.011 * (score == "expected_spend") + 2e-6 for c in before)


def test_outcomes_cover_the_days_from_the_cut_on(spark):
    days = [(1, CUT - dt.timedelta(1)), (1, CUT), (2, CUT - dt.timedelta(5)), (2, CUT + dt.timedelta(89)),
            (3, CUT - dt.timedelta(400)), (3, CUT + dt.timedelta(90)), (4, CUT), (None, CUT), (5, None)]
    rows = [(i, buyer, day, money(10)) for i, (buyer, day) in enumerate(days)]
    frame = spark.createDataFrame(rows, PURCHASES)
    assert {r.customer_id: r.churned for r in outlook.churn_scores(frame, CUT).collect()} == {
        1: False, 2: False, 3: True}
    assert {r.customer_id: r.actual_spend for r in outlook.future_value_scores(frame, CUT).collect()} == {
        1: 10, 2: 10, 3: 0}


def test_no_purchases(spark):
    empty = spark.createDataFrame([], PURCHASES)
    assert outlook.churn_scores(empty).count() == outlook.future_value_scores(empty).count() == 0


def test_saved_model_ignores_later_purchases_and_is_not_refitted(spark, data_dir, tmp_path, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    campaigns.save_cluster_model(spark, root, f"{tmp_path}/all")
    latest = jobs.latest_purchases(spark, root).where("txn_date < '2024-07-01' or txn_id % 2 = 0").checkpoint()
    monkeypatch.setattr(jobs, "latest_purchases", lambda *_: latest)
    campaigns.save_cluster_model(spark, root, f"{tmp_path}/fewer")
    one, other = (sorted(spark.read.parquet(f"{tmp_path}/{name}").collect()) for name in ("all", "fewer"))
    for a, b in zip(one, other, strict=True):
        assert a.feature == b.feature and a.centers == pytest.approx(b.centers)
        assert (a["mean"], a.deviation) == pytest.approx((b["mean"], b.deviation))
    assert campaigns.assign_saved_clusters(spark, root, f"{tmp_path}/all").count() > 0
