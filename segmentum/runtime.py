"""Where jobs keep their state and intermediate tables.

Jobs that write tables or stream state use the shared folder the cluster names
in ``spark.checkpoint.dir``. Each run takes a fresh sub-folder so that runs never
overwrite each other.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Bytes of stored input for each partition of a shuffle: about half a million purchases.
_BYTES_PER_PARTITION = 8 << 20
_MERGED_PARTITION = "16m"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the folder set on the SparkContext).
    Raises when neither is set: a machine-local folder is not safe on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        # The context's folder already ends in a per-application sub-folder.
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/segmentum/{job}/{uuid.uuid4().hex}"


@contextlib.contextmanager
def shuffles_sized_for(spark: SparkSession, input_bytes: int) -> Iterator[None]:
    """Deal the shuffles of what runs within over more partitions, the larger the input is.

    A task then sorts and sums up about as many rows for any size of the tables, instead of
    needing more and more memory. There are never fewer partitions than the session asks for;
    small ones are merged up to ``_MERGED_PARTITION``.
    """
    count, merged = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = {name: spark.conf.get(name) for name in (count, merged)}
    spark.conf.set(count, str(max(int(before[count]), -(-input_bytes // _BYTES_PER_PARTITION))))
    spark.conf.set(merged, _MERGED_PARTITION)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (like ``--py-files``).

    Jobs that run pandas code on executors reference functions of this package.
    Unless ``spark.segmentum.shipPackage`` is ``false`` (the package is
    installed on the executors), a zip of it is written once to the shared
    checkpoint folder and added to the SparkContext.
    """
    import hashlib
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_segmentum_shipped", False):
        return
    if spark.conf.get("spark.segmentum.shipPackage", "true") == "false":
        return
    here = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for base, _, files in sorted(os.walk(here)):
            for f in sorted(files):
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(here)))
    data = buf.getvalue()
    digest = hashlib.sha1(data).hexdigest()[:16]
    target = f"{checkpoint_root(spark)}/segmentum/pyfiles/{digest}/segmentum.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(target)
    sc._segmentum_shipped = True
