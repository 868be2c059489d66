"""Reading corpus tables and storing intermediate ones where every executor reaches them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum.runtime import run_folder

# Words everywhere in this package: runs of anything but these six characters.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

# Rows of keys and small values that every executor can hold beside its work, some 50 MB.
MOST_BROADCAST = 1_000_000


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()``, but in columns: later reads take only
    what they need, and Spark knows the table's size when it plans joins.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(few: DataFrame) -> DataFrame:
    """``few``, a stored table of narrow rows, marked to be sent to all executors if it has MOST_BROADCAST rows or fewer.

    Then a join leaves the long texts on its other side where they are; otherwise both
    sides are shuffled.
    """
    return F.broadcast(few) if few.count() <= MOST_BROADCAST else few
