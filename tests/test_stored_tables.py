"""Stored tables: partition replacement, whole-version publication, stream restarts."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from segmentum.plans import tables
from segmentum.runtime import checkpoint_root
from segmentum.sources import snapshots
from segmentum.streaming import jobs as streams


def _folder(spark, name):
    return os.path.join(checkpoint_root(spark), "tests", name, uuid.uuid4().hex)


def test_rerunning_one_date_replaces_only_its_partition(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    path = _folder(spark, "history")
    tables.write_segment_history(spark, root, path)
    before = spark.read.parquet(path)
    counts = {r.as_of: r["count"] for r in before.groupBy("as_of").count().collect()}
    assert len(counts) == 24
    june = sorted(tuple(r) for r in before.where(F.col("as_of") == dt.date(2024, 6, 1))
                  .drop("as_of").collect())
    tables.write_segment_history(spark, root, path, as_of_dates=[dt.date(2024, 6, 1)])
    after = spark.read.parquet(path)
    assert {r.as_of: r["count"] for r in after.groupBy("as_of").count().collect()} == counts
    rerun = sorted(tuple(r) for r in after.where(F.col("as_of") == dt.date(2024, 6, 1))
                   .drop("as_of").collect())
    assert rerun == june


def test_published_versions_replace_the_whole_table(spark, data_dir):
    path = _folder(spark, "published")
    snapshots.publish(spark.range(3).toDF("v"), path)
    snapshots.publish(spark.range(5, 7).toDF("v"), path)
    assert len(snapshots.versions(spark, path)) == 2
    assert sorted(r.v for r in snapshots.read_current(spark, path).collect()) == [5, 6]


def test_streams_resume_from_their_checkpoint(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    folder = _folder(spark, "rfm-stream")
    first = {tuple(r) for r in streams.streaming_rfm_state(spark, root, folder=folder).collect()}
    again = {tuple(r) for r in streams.streaming_rfm_state(spark, root, folder=folder).collect()}
    assert first == again and len(first) > 0
    folder = _folder(spark, "ingest")
    first = streams.engagement_event_ingest(spark, root, folder=folder).count()
    again = streams.engagement_event_ingest(spark, root, folder=folder).count()
    assert first == again > 0


def test_long_running_stream_can_be_started_and_stopped(spark, data_dir):
    from segmentum.streaming.purchases import rfm_state
    root = os.path.join(data_dir, "sf0.001")
    folder = _folder(spark, "running")
    query, state_tables = streams.start_purchase_stream(spark, root, folder, revenue=False,
                                                        interval="2 seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    once = {tuple(r) for r in streams.streaming_rfm_state(spark, root).collect()}
    assert {tuple(r) for r in rfm_state(state_tables).collect()} == once
