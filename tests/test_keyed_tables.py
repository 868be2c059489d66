"""Keyed tables: merges take effect in one step and touch only their own ranges."""

import os
import uuid

import pytest
from pyspark.sql import types as T

from segmentum.runtime import checkpoint_root
from segmentum.streaming.state import KeyedTable

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])


@pytest.fixture
def table(spark):
    folder = os.path.join(checkpoint_root(spark), "tests", "keyed", uuid.uuid4().hex)
    table = KeyedTable(spark, folder, SCHEMA, ["id"], ids_per_bucket=10)
    put(table, [(1, "a"), (2, "b"), (15, "c"), (None, "d")])
    return table


def put(table, rows, keys=None):
    rows = table.spark.createDataFrame(rows, SCHEMA)
    keys = rows if keys is None else table.spark.createDataFrame([(k,) for k in keys], "id long")
    table.replace(keys.select("id"), rows)


def content(table):
    return sorted(((r.id, r.v) for r in table.read().collect()), key=str)


def test_replace_inserts_updates_and_deletes(table):
    put(table, [(2, "B"), (31, "e")], keys=[2, 15, 31])
    assert content(table) == [(1, "a"), (2, "B"), (31, "e"), (None, "d")]
    put(table, [], keys=[1, 2, 31, None])
    assert content(table) == []
    put(table, [(-5, "f")])
    assert content(table) == [(-5, "f")]


def test_merge_that_stops_before_the_switch_loses_nothing(table, monkeypatch):
    before = content(table)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "_switch", stop)
        with pytest.raises(KeyboardInterrupt):
            put(table, [(2, "B"), (3, "g")])
    assert content(table) == before
    put(table, [(2, "B"), (3, "g")])
    assert content(table) == [(1, "a"), (15, "c"), (2, "B"), (3, "g"), (None, "d")]


def test_recent_batch_leaves_old_ranges_untouched(table):
    before = table._newest_list()[1]
    put(table, [(16, "h")])
    after = table._newest_list()[1]
    assert after[0] == before[0] and after[1] != before[1]


def test_two_merges_at_once_are_refused(table):
    number, folders = table._newest_list()
    with pytest.raises(RuntimeError, match="another job"):
        table._switch(number, folders)


def test_picked_rows_of_new_buckets_are_written_as_they_are(table):
    def pick(rows):
        raise AssertionError("there is nothing to pick from")

    table.merge(table.spark.createDataFrame([(41, "i"), (52, "j")], SCHEMA), pick, picked=True)
    table.merge(table.spark.createDataFrame([(3, "k"), (63, "l")], SCHEMA), lambda rows: rows, picked=True)
    assert content(table) == [(1, "a"), (15, "c"), (2, "b"), (3, "k"), (41, "i"), (52, "j"), (63, "l"), (None, "d")]
