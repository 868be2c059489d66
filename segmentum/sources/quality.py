"""Load checks for the raw retail tables: counts, constraint violations,
spelling variants, and a validating loader that writes typed tables and a
quarantine of rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentum.functions.text import norm
from segmentum.operators.dedup import latest_deliveries
from segmentum.sources.schemas import DECLARED_LENGTHS

KEYS = {"customers": "customer_id", "purchases": "txn_id", "behavior": "customer_id"}


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw row count of each table, repeats and nulls included."""
    out = None
    for name, df in tables.items():
        one = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        out = one if out is None else out.unionByName(one)
    return out


def _rows(one_row: DataFrame, table: str, checks: list[tuple[str, str, str]]) -> DataFrame:
    """Turn a one-row aggregate into one (table, rule, column, violations) row per check."""
    return one_row.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                 F.lit(column).alias("column_name"), F.col(field).cast("long").alias("violations"))
        for rule, column, field in checks])).alias("r")).select("r.*")


def check_constraints(customers: DataFrame, purchases: DataFrame,
                      behavior: DataFrame) -> DataFrame:
    """Violations of the declared keys, foreign keys and lengths; the tables are not changed.

    Per table: one scan counts null keys and over-long values; one grouping by
    whole row and then by key counts repeated rows and keys with differing rows;
    the foreign-key check anti-joins one row per referenced id.
    """
    tables = {"customers": customers, "purchases": purchases, "behavior": behavior}
    parts = []
    for name, df in tables.items():
        key = KEYS[name]
        limits = DECLARED_LENGTHS[name]
        plain = df.agg(F.count_if(F.col(key).isNull()).alias("null_key"),
                       *[F.count_if(F.length(c) > n).alias(f"long_{c}") for c, n in limits.items()])
        parts.append(_rows(plain, name, [("null_key", key, "null_key")]
                           + [("too_long", c, f"long_{c}") for c in limits]))
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        per_key = distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("_images"),
                                                 F.sum("_c").alias("_rows"))
        keyed = per_key.agg(
            F.count_if(F.col(key).isNotNull() & (F.col("_images") > 1)).alias("dup"),
            F.coalesce(F.sum(F.col("_rows") - F.col("_images")), F.lit(0)).alias("rep"))
        parts.append(_rows(keyed, name, [("duplicate_key", key, "dup"), ("repeated_row", "*", "rep")]))
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    for name, df in (("purchases", purchases), ("behavior", behavior)):
        # One row per referenced id before the anti-join: a very active account
        # becomes one row instead of a skewed join partition.
        per_id = (df.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                  .agg(F.count(F.lit(1)).alias("_rows")))
        orphans = (per_id.join(ids, "customer_id", "left_anti")
                   .agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("v")))
        parts.append(_rows(orphans, name, [("orphan", "customer_id", "v")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_values(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Spelling variants of the text dimensions, grouped by their normalised value."""
    columns = {"customers": (customers, ["gender", "city", "channel"]),
               "purchases": (purchases, ["category", "payment"])}
    out = None
    for table, (df, cols) in columns.items():
        raw = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in cols
        ])).alias("v")).select("v.column_name", "v.raw")
        spellings = raw.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("rows"))
        g = (spellings.groupBy("column_name", norm("raw").alias("value"))
             .agg(F.count("raw").alias("variants"), F.sum("rows").alias("rows"))
             .select(F.lit(table).alias("table_name"), "column_name", "value", "variants", "rows"))
        out = g if out is None else out.unionByName(g)
    return out


def _too_long(name: str) -> F.Column:
    checks = [F.when(F.length(c) > n, F.lit(f"{c} longer than {n}"))
              for c, n in DECLARED_LENGTHS[name].items()]
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def validate_tables(customers: DataFrame, purchases: DataFrame,
                    behavior: DataFrame) -> dict[str, DataFrame]:
    """Each table with exact repeats removed (purchases: latest delivery per txn_id)
    and a ``reason`` column, null for rows to keep."""
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    out = {}
    for name, df in (("customers", customers), ("behavior", behavior)):
        rows = df.dropDuplicates()
        images = rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_images"))
        rows = rows.join(images, "customer_id", "left")
        reasons = [F.when(F.col("_images") > 1, F.lit("customer_id has differing rows"))]
        if name == "behavior":
            rows = rows.join(ids.withColumn("_known", F.lit(True)), "customer_id", "left")
            reasons.append(F.when(F.col("customer_id").isNotNull() & F.col("_known").isNull(),
                                  F.lit("customer_id not in customers")))
        reasons.append(_too_long(name))
        out[name] = rows.withColumn("reason", F.coalesce(*reasons)).drop("_images", "_known")
    p = latest_deliveries(purchases)
    p = p.join(ids.withColumn("_known", F.lit(True)), "customer_id", "left")
    reason = F.coalesce(
        F.when(F.col("customer_id").isNotNull() & F.col("_known").isNull(),
               F.lit("customer_id not in customers")),
        _too_long("purchases"))
    out["purchases"] = p.withColumn("reason", reason).drop("_known")
    return out


def load_retail_tables(customers: DataFrame, purchases: DataFrame, behavior: DataFrame,
                       out_dir: str) -> DataFrame:
    """Write typed tables of kept rows and one quarantine table; return kept/rejected counts.

    They become new folders in ``out_dir``; the job fails if one exists.

    The counts are read back from the written tables, so they describe what was
    stored.
    """
    spark = customers.sparkSession
    # Each validated table feeds two writes (kept rows, quarantine); materialise
    # it once so the deduplication is not computed twice.
    checked = {name: df.checkpoint()
               for name, df in validate_tables(customers, purchases, behavior).items()}
    for name, df in checked.items():
        df.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{out_dir}/{name}")
    quarantine = None
    for name, df in checked.items():
        q = df.where(F.col("reason").isNotNull()).select(
            F.lit(name).alias("table_name"), "reason",
            F.to_json(F.struct(*[c for c in df.columns if c != "reason"])).alias("row"))
        quarantine = q if quarantine is None else quarantine.unionByName(q)
    quarantine.write.parquet(f"{out_dir}/quarantine")
    counts = None
    for name in checked:
        kept = spark.read.parquet(f"{out_dir}/{name}").agg(
            F.lit(name).alias("table_name"), F.lit("kept").alias("outcome"),
            F.count(F.lit(1)).alias("rows"))
        counts = kept if counts is None else counts.unionByName(kept)
    rejected = (spark.read.parquet(f"{out_dir}/quarantine").groupBy("table_name")
                .agg(F.count(F.lit(1)).alias("rows")))
    names = spark.createDataFrame([(n,) for n in checked], "table_name string")
    rejected = (names.join(rejected, "table_name", "left")
                .select("table_name", F.lit("rejected").alias("outcome"),
                        F.coalesce("rows", F.lit(0)).alias("rows")))
    return counts.unionByName(rejected)
