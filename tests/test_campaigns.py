import datetime as dt
import decimal

import pytest

from segmentum.operators import campaigns

PURCHASES = "customer_id long, txn_date date, amount decimal(10,2), category string"
EVENTS = "event_id long, customer_id long, event_type string, event_ts timestamp_ntz"
AS_OF = dt.date(2025, 1, 1)


def purchases(spark, *rows):
    return spark.createDataFrame([(c, d and dt.date.fromisoformat(d), decimal.Decimal(a), cat) for c, d, a, cat in rows],
                                 PURCHASES)


def events(spark, *rows):
    return spark.createDataFrame([(i, c, t, dt.datetime.fromisoformat(at)) for i, c, t, at in rows], EVENTS)


@pytest.fixture(params=["UTC", "Pacific/Kiritimati"])
def session(spark, request):
    """A session in UTC, and one fourteen hours ahead."""
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_carts_without_a_later_purchase(session):
    seen = events(session, (1, 1, "cart_abandon", "2024-12-25 00:00:00"), (1, 1, "cart_abandon", "2024-12-25 00:00:00"),
                  (2, 1, " Cart-Abandon", "2024-12-31 23:59:59"), (3, 2, "cart_abandon", "2024-12-24 23:59:59"),
                  (4, 3, "cart_abandon", "2024-12-28 20:00:00"), (5, 4, "cart_abandon", "2024-12-28 20:00:00"),
                  (6, 5, "cart_abandon", "2024-12-28 20:00:00"), (7, None, "cart_abandon", "2024-12-28 20:00:00"),
                  (8, 6, "page_view", "2024-12-28 20:00:00"), (9, 7, "cart_abandon", "2025-01-01 00:00:00"))
    bought = purchases(session, (1, "2024-12-30", 5, "a"), (3, "2024-12-28", -1, "a"), (4, "2024-12-27", 5, "a"),
                       (4, None, 5, "a"), (4, "2025-01-01", 5, "a"))
    found = {r.customer_id: (str(r.last_abandon), r.abandons, r.rfm_segment is None)
             for r in campaigns.cart_recovery_targets(seen, bought, AS_OF).collect()}
    assert found == {1: ("2024-12-31 23:59:59", 2, False), 4: ("2024-12-28 20:00:00", 1, False),
                     5: ("2024-12-28 20:00:00", 1, True)}


def test_funnel_steps_follow_each_other(session):
    steps = {1: ["session_start 09:00", "page_view 09:00", "wishlist_add 10:00"],
             2: ["page_view 08:00", "session_start 09:00", "wishlist_add 10:00"],
             3: ["session_start 09:00", "wishlist_add 09:30", "page_view 10:00"],
             4: ["page_view 08:00"]}
    seen = events(session, *((i, buyer, *step.split()[:1], f"2024-12-10 {step.split()[1]}:00")
                             for i, (buyer, step) in enumerate((b, s) for b, many in steps.items() for s in many)))
    bought = purchases(session, (1, "2024-12-10", 5, "a"), (1, "2024-12-09", 5, "a"), (2, "2024-12-20", 5, "a"))
    known = session.createDataFrame([(1, " App "), (2, "app"), (4, "web")], "customer_id long, channel string")
    found = {(r.channel, r.step): (r.customers, r.pct)
             for r in campaigns.purchase_funnel(seen, bought, known, AS_OF).collect()}
    assert found == {("app", 1): (2, 100), ("app", 2): (1, 50), ("app", 3): (1, 50), ("app", 4): (1, 50),
                     (None, 1): (1, 100), (None, 2): (1, 100), (None, 3): (0, 0), (None, 4): (0, 0)}


def test_cohorts_cover_all_revenue(spark):
    bought = purchases(spark, (1, "2024-01-31", 5, "a"), (1, "2024-03-01", -2, "a"), (2, "2024-01-01", 7, "a"),
                       (3, "2023-12-31", 1, "a"), (3, "2024-12-01", 1, "a"), (None, "2024-01-01", 9, "a"), (4, None, 9, "a"))
    found = {(str(r.cohort_month), r.months_since): (r.cohort_size, r.active_buyers, r.retention, r.revenue)
             for r in campaigns.cohort_retention(bought).collect()}
    assert found == {("2024-01-01", 0): (2, 2, 1, 12), ("2024-01-01", 2): (2, 1, 0.5, -2),
                     ("2023-12-01", 0): (1, 1, 1, 1), ("2023-12-01", 12): (1, 1, 1, 1)}


def test_recommendations_name_the_strongest_reason(spark):
    baskets = {1: ["a", "b"], 2: ["A ", "b", "c"], 3: ["a"], 4: ["c", None], 5: ["d"], 6: [None]}
    bought = purchases(spark, *((buyer, "2024-01-01", 1, c) for buyer, many in baskets.items() for c in many + many[:1]))
    found = [tuple(r) for r in campaigns.recommend_categories(bought, 2).collect()]
    assert sorted(found) == [(1, 1, "c", 0.5, "b"), (3, 1, "b", 2 / 3, "a"), (3, 2, "c", 1 / 3, "a"),
                             (4, 1, "a", 0.5, "c"), (4, 2, "b", 0.5, "c")]


def test_no_rows(spark):
    none, known = purchases(spark), spark.createDataFrame([], "customer_id long, channel string")
    assert campaigns.cohort_retention(none).count() == campaigns.recommend_categories(none).count() == 0
    assert campaigns.cart_recovery_targets(events(spark), none).count() == 0
    assert campaigns.purchase_funnel(events(spark), none, known).count() == 0
