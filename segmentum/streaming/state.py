"""Keyed Parquet tables and batch bookkeeping for incremental jobs.

A :class:`KeyedTable` is divided into buckets by its bucket columns. Replacing a set of
keys writes the buckets those keys fall into anew, beside the old ones, and then one small
file that lists the current folder of every bucket. Readers follow the newest list, so a
merge takes effect in one step: one that breaks off leaves the table as it was. Replaced
folders and old lists stay, as readers may still use them.

A batch is applied in three idempotent steps: (1) stage everything derived from
the state before the batch under ``stage/<id>``, once; (2) replace keys from the
stage; (3) log the batch. A restart replays an unlogged batch from its stage, so
no batch is skipped or applied twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


class KeyedTable:
    """A Parquet table with one row per key, rewritten bucket by bucket. One job writes at a time.

    Rows are spread over ``buckets`` by a hash of ``bucket_by`` (by default the key). With
    ``ids_per_bucket`` a bucket holds a range of the first of these columns instead: for
    numbers that rise with time, a recent batch then leaves older ranges alone.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: list[str],
                 bucket_by: list[str] | None = None, buckets: int = 64,
                 ids_per_bucket: int | None = None):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.key, self.bucket_by, self.buckets = key, bucket_by or key, buckets
        self.ids_per_bucket = ids_per_bucket

    def bucket_of(self, df: DataFrame) -> F.Column:
        if self.ids_per_bucket:
            return F.coalesce(F.floor(df[self.bucket_by[0]] / self.ids_per_bucket), F.lit(0)).cast("int")
        return F.pmod(F.xxhash64(*[df[c] for c in self.bucket_by]), F.lit(self.buckets)).cast("int")

    def _newest_list(self) -> tuple[int, dict[int, str]]:
        """Number and content of the newest list: the folder that holds each bucket."""
        fs, folder = _fs(self.spark, f"{self.path}/lists")
        if not fs.exists(folder):
            return 0, {}
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        newest = max((int(name) for name in names if name.isdigit()), default=0)
        if not newest:
            return 0, {}
        stream = fs.open(_fs(self.spark, f"{self.path}/lists/{newest}")[1])
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return newest, {int(bucket): write for bucket, write in json.loads(text).items()}

    def _switch(self, number: int, folders: dict[int, str]) -> None:
        """Make ``folders`` the current ones, by renaming a finished list into place."""
        fs, draft = _fs(self.spark, f"{self.path}/lists/draft-{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(folders).encode()))
        out.close()
        target = _fs(self.spark, f"{self.path}/lists/{number}")[1]
        if fs.exists(target) or not fs.rename(draft, target):
            raise RuntimeError(f"another job changed {self.path} during this merge")

    def _rows(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            # Spark sees that this is empty and drops the joins with it.
            return self.spark.range(1).where(F.lit(False)).select(
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema])
        paths = [f"{self.path}/data/write={write}/bucket={bucket}" for bucket, write in folders.items()]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """All rows of the table."""
        return self._rows(self._newest_list()[1])

    def _match(self, left: DataFrame, right: DataFrame, cols=None):
        cond = None
        for c in cols or self.key:
            e = left[c].eqNullSafe(right[c])
            cond = e if cond is None else cond & e
        return cond

    def _touched(self, keys: DataFrame) -> set[int]:
        """Buckets the keys fall into; only their numbers reach the driver."""
        return {r[0] for r in keys.select(self.bucket_of(keys)).distinct().collect()}

    def rows_for(self, keys: DataFrame, cols: list[str] | None = None) -> DataFrame:
        """Rows matching ``keys`` on ``cols`` (the key, or columns that include
        the bucket columns); only the buckets the keys fall into are read."""
        cols, folders = cols or self.key, self._newest_list()[1]
        if not folders:
            return self._rows(folders)
        touched = self._touched(keys)
        keys = keys.select(*cols).distinct()
        rows = self._rows({b: write for b, write in folders.items() if b in touched})
        return rows.join(keys, self._match(rows, keys, cols), "left_semi")

    def bucket_rows(self, keys: DataFrame) -> DataFrame:
        """All rows of the buckets the keys fall into; ``keys`` may have the bucket columns only."""
        folders = self._newest_list()[1]
        touched = self._touched(keys) if folders else set()
        return self._rows({b: write for b, write in folders.items() if b in touched})

    def merge(self, rows: DataFrame, pick: Callable[[DataFrame], DataFrame], picked: bool = False) -> None:
        """Insert ``rows`` and keep what ``pick`` leaves of each key, for tables with ``ids_per_bucket``.

        ``pick`` must work key by key. The rows are shuffled once, by ranges of the id, which
        serve both ``pick`` and the buckets. With ``picked``, ``rows`` have one row per key:
        if their buckets are all new, they are written as they are.
        """
        touched = self._touched(rows)
        if not touched:
            return
        number, folders = self._newest_list()
        if picked and not touched & folders.keys():
            self._write(self._typed(rows), touched, number, folders)
            return
        old = self._rows({b: write for b, write in folders.items() if b in touched})
        both = self._typed(rows).unionByName(old).repartitionByRange(self.bucket_by[0])
        self._write(pick(both), touched, number, folders)

    def replace(self, keys: DataFrame, rows: DataFrame, whole: bool = False, gathered: bool = False) -> None:
        """Delete every row whose key is in ``keys`` and insert ``rows`` (keys among ``keys``).

        With ``whole``, ``rows`` are all rows of the buckets that the keys fall into. With
        ``gathered`` too, the rows of a bucket lie together and are not shuffled again.
        """
        touched = self._touched(keys)
        if not touched:
            return
        number, folders = self._newest_list()
        new = self._typed(rows)
        replaced = {b: write for b, write in folders.items() if b in touched}
        if replaced and not whole:
            old, keys = self._rows(replaced), keys.select(*self.key)
            new = new.unionByName(old.join(keys, self._match(old, keys), "left_anti"))
        if not (whole and gathered):
            # Adaptive execution splits large buckets over several tasks and joins small ones.
            new = new.withColumn("bucket", self.bucket_of(new)).hint("rebalance", "bucket")
        self._write(new, touched, number, folders)

    def _typed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema])

    def _write(self, rows: DataFrame, touched: set[int], number: int, folders: dict[int, str]) -> None:
        """Write the touched buckets anew and switch to them."""
        write = uuid.uuid4().hex
        target = f"{self.path}/data/write={write}"
        rows.withColumn("bucket", self.bucket_of(rows)).write.partitionBy("bucket").parquet(target)
        fs, folder = _fs(self.spark, target)
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        written = {int(name.removeprefix("bucket=")): write for name in names if name.startswith("bucket=")}
        self._switch(number + 1, {b: w for b, w in folders.items() if b not in touched} | written)


class BatchLog:
    """Staged inputs and completion markers of the batches applied to a set of tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def done(self, batch_id) -> bool:
        return exists(self.spark, f"{self.path}/done/{batch_id}")

    def mark_done(self, batch_id) -> None:
        touch(self.spark, f"{self.path}/done/{batch_id}")

    def stage(self, batch_id, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The staged frame ``name`` of a batch, built and written once."""
        path = f"{self.path}/stage/{batch_id}/{name}"
        if not exists(self.spark, f"{path}/_SUCCESS"):
            build().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
