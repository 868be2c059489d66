"""Profile change-feed merges (all rows are made up for the tests)."""

import datetime as dt
import os
import uuid

from segmentum.operators import profiles
from segmentum.plans.jobs import merge_profile_feed
from segmentum.sources.schemas import CUSTOMERS, CUSTOMER_UPDATES
from segmentum.runtime import checkpoint_root
from segmentum.streaming.state import KeyedTable


def _data(spark):
    d, t = dt.date, dt.datetime
    customers = spark.createDataFrame([
        (1, 30, "F", "Pune", d(2020, 1, 1), "App"),
        (1, 30, "F", "Pune", d(2020, 1, 1), "App"),      # exact repeat
        (2, 40, "M", "Delhi", d(2021, 1, 1), "Web"),
        (2, None, "M", "Agra", d(2021, 1, 1), "Web"),    # differing row: least wins
        (3, 50, "M", "Goa", d(2022, 1, 1), "Web"),
    ], CUSTOMERS)
    updates = spark.createDataFrame([
        (10, 1, "U", t(2024, 1, 2), 31, "F", "Mumbai", "Web"),
        (11, 1, "U", t(2024, 1, 1), 99, "F", "Old", "Web"),      # older, arrives later
        (12, 3, "D", t(2024, 2, 1), None, None, None, None),
        (13, 3, "U", t(2024, 3, 1), 51, "M", "Goa", "App"),      # back after a delete
        (14, 4, "U", t(2024, 1, 5), 20, "F", "Kochi", None),     # unknown id is inserted
        (15, 2, "D", t(2024, 1, 5), None, None, None, None),
        (16, 2, "U", t(2024, 1, 5), 41, "M", "Delhi", "Web"),    # same instant, larger id wins
        (16, 2, "U", t(2024, 1, 5), 41, "M", "Delhi", "Web"),    # exact repeat
    ], CUSTOMER_UPDATES)
    return customers, updates


EXPECTED = {
    1: (31, "F", "Mumbai", dt.date(2020, 1, 1), "Web"),
    2: (41, "M", "Delhi", dt.date(2021, 1, 1), "Web"),
    3: (51, "M", "Goa", dt.date(2022, 1, 1), "App"),
    4: (20, "F", "Kochi", None, None),
}


def _current(state):
    return {r.customer_id: (r.age, r.gender, r.city, r.signup_date, r.channel)
            for r in profiles.current_profiles(state).collect()}


def test_batch_apply(spark):
    customers, updates = _data(spark)
    state = profiles.apply_changes(profiles.base_profiles(customers), updates)
    assert _current(state) == EXPECTED


def test_merges_in_any_order_and_replays(spark):
    customers, updates = _data(spark)
    path = os.path.join(checkpoint_root(spark), "tests", uuid.uuid4().hex)
    table = KeyedTable(spark, path, profiles.PROFILE_STATE, ["customer_id"], buckets=4)
    base = profiles.base_state(customers)
    table.replace(base.select("customer_id"), base)
    late = updates.where("update_id >= 13")
    early = updates.where("update_id < 13")
    merge_profile_feed(table, late)
    merge_profile_feed(table, early)
    assert _current(table.read()) == EXPECTED
    merge_profile_feed(table, updates)
    assert _current(table.read()) == EXPECTED


def test_history_versions(spark):
    customers, updates = _data(spark)
    rows = {(r.customer_id, r.version): r for r in profiles.profile_history(customers, updates).collect()}
    assert rows[(1, 1)].valid_from is None and rows[(1, 1)].city == "Pune"
    assert rows[(1, 2)].city == "Old" and rows[(1, 3)].city == "Mumbai"
    assert rows[(1, 2)].valid_to == rows[(1, 3)].valid_from
    assert rows[(3, 2)].is_deleted and rows[(3, 2)].city is None
    assert rows[(3, 3)].city == "Goa" and rows[(3, 3)].valid_to is None
    assert rows[(4, 1)].valid_from == dt.datetime(2024, 1, 5) and rows[(4, 1)].signup_date is None
    assert (2, 3) not in rows and rows[(2, 2)].age == 41
