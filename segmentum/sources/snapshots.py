"""Whole-table replacement that readers never see half-written.

Each publication writes a new version folder ``<table>/v=<sequence>``; Spark
marks a folder complete with ``_SUCCESS`` only after every file is committed.
Readers take the highest complete version, so a table switches from one full
version to the next in a single step.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Complete versions of a published table, oldest first."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(name)
    return sorted(out)


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table; returns the version folder."""
    version = f"v={time.time_ns():020d}"
    path = f"{table_dir.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest complete version of a published table."""
    vs = versions(spark, table_dir)
    if not vs:
        raise FileNotFoundError(f"no published version under {table_dir}")
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{vs[-1]}")
