"""Readers and writers for the retail tables.

A table lives as ``<root>/<name>.parquet`` or, where there is none, as
``<root>/<name>.csv`` with a header (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentum.sources.schemas import SCHEMAS


def table_path(root: str, name: str, kind: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{kind}"


def exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def stored_bytes(spark: SparkSession, root: str, name: str) -> int:
    """Size of a table's files."""
    path = table_path(root, name)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        path if exists(spark, path) else table_path(root, name, "csv"))
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getContentSummary(place).getLength()


def require_columns(found: list[str], schema: T.StructType, path: str) -> None:
    missing = [c for c in schema.names if c not in found]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")


def read_table(spark: SparkSession, root: str, name: str, complete: bool = False) -> DataFrame:
    """Read one retail table from ``root`` with its declared schema.

    With ``complete``, Parquet files that lack a declared column fail; otherwise the
    column is null. CSV files must always have all columns.
    """
    path, csv = table_path(root, name), table_path(root, name, "csv")
    if not exists(spark, path) and exists(spark, csv):
        return read_csv_typed(spark, csv, SCHEMAS[name])
    if complete:
        require_columns(spark.read.parquet(path).columns, SCHEMAS[name], path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a headed CSV into a declared table.

    Columns are found by name, in any order, and further columns are left out. A missing
    column or a value that does not fit its type fails the job. An empty field is null,
    quoted or not. Quoted fields may span lines, so a file is read by one task: deliver
    large tables as many files.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    header = reader.csv(path).columns
    require_columns(header, schema, path)
    in_file_order = T.StructType([schema[c] if c in schema.names else T.StructField(c, T.StringType())
                                  for c in header])
    return (reader.schema(in_file_order)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path).select(*schema.names))


def read_csv_inferred(spark: SparkSession, path: str, date_cols=()) -> DataFrame:
    """Read a headed CSV with inferred types and parse the named date columns."""
    df = spark.read.option("header", True).option("inferSchema", True).csv(path)
    for c in date_cols:
        df = df.withColumn(c, F.to_date(F.col(c)))
    return df


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a result to a new folder, with a header row and no index column.

    ``compression`` may be ``gzip``; readers recognise such files by their names.
    """
    (df.write.option("header", True).option("compression", compression).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))
