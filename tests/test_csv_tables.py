"""Jobs on CSV folders, and tables that lack columns."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from segmentum.plans import jobs
from segmentum.sources.schemas import CUSTOMERS
from segmentum.sources.tables import read_csv_typed, read_table, write_csv

NAMES = ("customers", "purchases", "behavior")


def new_folder():
    return tempfile.mkdtemp(prefix="segmentum-csv-")


def test_csv_and_parquet_give_the_same_report(spark, data_dir):
    root, folder = os.path.join(data_dir, "sf0.001"), new_folder()
    for name in NAMES:
        table = read_table(spark, root, name)
        write_csv(table.select(*reversed(table.columns)), f"{folder}/{name}.csv")
    for name in NAMES:
        written, read = read_table(spark, root, name), read_table(spark, folder, name)
        assert read.schema == written.schema
        assert written.exceptAll(read).isEmpty() and read.exceptAll(written).isEmpty()
    assert sorted(jobs.segment_summary(spark, folder).collect()) == sorted(jobs.segment_summary(spark, root).collect())


def test_text_with_marks_and_line_breaks_stays_whole(spark):
    cities = ["a,b", 'say "x"', "two\nlines", " spaced ", "back\\slash", None, ""]
    rows = [(i, None, None, city, None, None) for i, city in enumerate(cities)]
    path = f"{new_folder()}/customers"
    write_csv(spark.createDataFrame(rows, CUSTOMERS), path)
    back = {r.customer_id: r.city for r in read_csv_typed(spark, path, CUSTOMERS).collect()}
    # An empty field is null, so empty text comes back as null.
    assert back == {i: city or None for i, city in enumerate(cities)}


def test_missing_columns_fail(spark, data_dir):
    root, folder = os.path.join(data_dir, "sf0.001"), new_folder()
    for name in NAMES:
        table = read_table(spark, root, name)
        table.drop("city").write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(ValueError, match="city"):
        jobs.load_retail_tables(spark, folder)
    write_csv(read_table(spark, root, "customers").drop("city"), f"{folder}/other")
    with pytest.raises(ValueError, match="city"):
        read_csv_typed(spark, f"{folder}/other", CUSTOMERS)


def test_loader_stores_kept_and_rejected_rows(spark, data_dir):
    out = f"{new_folder()}/loaded"
    counts = {(r.table_name, r.outcome): r["rows"]
              for r in jobs.load_retail_tables(spark, os.path.join(data_dir, "odd"), out).collect()}
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert rejected.where(F.col("reason").isNull()).isEmpty()
    for name in NAMES:
        assert spark.read.parquet(f"{out}/{name}").count() == counts[name, "kept"]
        assert rejected.where(F.col("table_name") == name).count() == counts[name, "rejected"]


def test_compressed_files_give_the_same_rows(spark, data_dir):
    table, folder = read_table(spark, f"{data_dir}/sf0.001", "customers"), new_folder()
    write_csv(table, f"{folder}/customers.csv", compression="gzip")
    assert {name.rpartition(".")[2] for name in os.listdir(f"{folder}/customers.csv") if name.startswith("part-")} == {"gz"}
    assert sorted(read_table(spark, folder, "customers").collect(), key=str) == sorted(table.collect(), key=str)
