"""Exact global ranks without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row to one task. Here
the rows of all requested orderings are range-partitioned together on an
all-ascending encoded key (ordering id, null flag, value, key null flag, key),
sorted within partitions and numbered. The numbering is materialised with a
reliable checkpoint so the per-partition counts and the row numbers come from
the same partitioning; a tiny table of partition offsets (one row per partition
and ordering) turns local numbers into global ranks.

Ties are broken by the key, so ranks are a permutation of 1..N and do not
depend on row order or partitioning.

Buckets of many groups need no rank of every row, only the rows at which buckets
begin: :func:`bucket_starts` finds these and moves few other rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentum.runtime import checkpoint_root

# Largest offsets table that is broadcast; it has one row per range partition
# and ordering, so it is bounded by the partition count the job chose.
_BROADCAST_OFFSETS_ROWS = 1_000_000

# Half the width of the stretch searched for a rank, in standard deviations of its place in a sample.
_SPREAD = 5


@dataclass(frozen=True)
class Ordering:
    """Rank by ``value`` ascending (or descending), nulls last, ties by key ascending."""
    name: str
    value: str
    descending: bool = False


def exact_ranks(df: DataFrame, key: str, orderings: list[Ordering],
                num_partitions: int | None = None, group: str | None = None) -> DataFrame:
    """Rank the rows of ``df`` by every ordering.

    Returns one row per key with the key, each ordered value column (original
    type), ``<name>_rank`` (1..N) per ordering and ``n``. Values travel with the
    ranked rows, so ``df`` is computed once. ``df`` must hold one row per
    ``key`` (per ``group`` when given: ranks and ``n`` are then per group, all
    groups in the same pass); a null key is allowed and sorts last.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kflag = F.col(key).isNull().cast("int")
    kid = F.coalesce(F.col(key), F.lit(0)).cast("long")

    # One row per (row, ordering), built with one explode so ``df`` is read once.
    entries = []
    for i, o in enumerate(orderings):
        v = F.col(o.value).cast("decimal(38,2)")
        entries.append(F.struct(
            F.lit(i).alias("o"),
            F.col(o.value).isNull().cast("int").alias("vflag"),
            F.coalesce(-v if o.descending else v, F.lit(0).cast("decimal(38,2)")).alias("v")))
    g = F.col(group) if group else F.lit(0)
    long = df.select(g.alias("g"), kflag.alias("kflag"), kid.alias("kid"),
                     F.explode(F.array(*entries)).alias("e")).select(
        "g", "e.o", "e.vflag", "e.v", "kflag", "kid")

    order = ["g", "o", "vflag", "v", "kflag", "kid"]
    numbered = (long.repartitionByRange(num_partitions, *order)
                .sortWithinPartitions(*order)
                .withColumn("pid", F.spark_partition_id())
                .withColumn("mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))

    counts = numbered.groupBy("pid", "g", "o").agg(F.count(F.lit(1)).alias("cnt"),
                                               F.min("mid").alias("first_mid"))
    before = Window.partitionBy("g", "o").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "pid", "g", "o", "first_mid",
        F.coalesce(F.sum("cnt").over(before), F.lit(0)).alias("before"),
        F.sum("cnt").over(Window.partitionBy("g", "o")).alias("n"))
    if num_partitions * len(orderings) <= _BROADCAST_OFFSETS_ROWS:
        offsets = F.broadcast(offsets)
    ranked = (numbered.join(offsets, ["pid", "g", "o"])
              .select("g", "kflag", "kid", "o", "n", "vflag", "v",
                      (F.col("before") + F.col("mid") - F.col("first_mid") + 1).alias("rank")))
    values = {}
    for i, o in enumerate(orderings):
        values.setdefault(o.value, (i, o.descending))
    wide = ranked.groupBy("g", "kflag", "kid").agg(
        F.max("n").alias("n"),
        *[F.max(F.when(F.col("o") == i, F.col("rank"))).alias(f"{o.name}_rank")
          for i, o in enumerate(orderings)],
        *[F.max(F.when(F.col("o") == i, F.col("v"))).alias(f"_v{i}")
          for i, _ in values.values()],
        *[F.max(F.when(F.col("o") == i, F.col("vflag"))).alias(f"_f{i}")
          for i, _ in values.values()])
    types = dict(df.dtypes)
    out = [F.col("g").alias(group)] if group else []
    out.append(F.when(F.col("kflag") == 0, F.col("kid")).cast(types[key]).alias(key))
    for name, (i, desc) in values.items():
        raw = -F.col(f"_v{i}") if desc else F.col(f"_v{i}")
        out.append(F.when(F.col(f"_f{i}") == 0, raw).cast(types[name]).alias(name))
    out += [f"{o.name}_rank" for o in orderings] + ["n"]
    return wide.select(*out)


def bucket_starts(df: DataFrame, key: str, values: list[str], group: str,
                  ranks: Callable[[int], list[int]]) -> dict[tuple, list[tuple]]:
    """The rows of every group that stand at given ranks, without ranking the other rows.

    ``ranks`` lists the ranks wanted among n rows. Returns (value, key) pairs in their order per
    group and value column; rows are ordered by value (read as decimal(20,2)), then key, neither null.

    A random sample tells between which two rows a rank must lie. Rows before these are only
    counted and rows between them are ranked. Where a rank lies elsewhere after all, the whole
    group is ranked, so the result is exact for any sample. ``df`` is read several times and
    should be stored.
    """
    spark = df.sparkSession
    sizes = {r[0]: r[1] for r in df.groupBy(group).agg(F.count(F.lit(1))).collect()}
    wanted = {(g, o, j): rank for g, n in sizes.items() for o in range(len(values)) for j, rank in enumerate(ranks(n))}
    types = {"g": df.schema[group].dataType, "o": T.IntegerType(), "j": T.IntegerType(), "at": T.LongType(),
             "v": T.DecimalType(20, 2), "k": T.LongType()}
    place = T.StructType([T.StructField(c, types[c]) for c in "vk"])
    types |= {"low": place, "high": place}

    def small(rows: list[tuple], *names: str) -> DataFrame:
        return F.broadcast(spark.createDataFrame(rows, T.StructType([T.StructField(c, types[c]) for c in names])))

    def standing_at(rows: DataFrame, within: list[str], places: list[tuple]) -> list:
        """Rows at the given places, each place given as the values of ``within`` and a number from 1."""
        w = Window.partitionBy(*within).orderBy("place")
        return (rows.withColumn("at", F.row_number().over(w).cast("long"))
                .join(small(places, *within, "at"), [*within, "at"]).collect())

    entries = F.explode(F.array(*[F.struct(F.lit(o).alias("o"), F.struct(
        F.col(c).cast("decimal(20,2)").alias("v"), F.col(key).cast("long").alias("k")).alias("place"))
        for o, c in enumerate(values)]))
    rows = df.select(F.col(group).alias("g"), entries.alias("e")).select("g", "e.o", "e.place")

    # About this many rows of the largest group make sample and searched stretches smallest together.
    most = max(sizes.values(), default=1)
    share = min(1.0, (12 * most) ** (2 / 3) / most)
    around = {}
    for at, rank in wanted.items():
        spread = _SPREAD * math.sqrt(share * rank * (1 - share))
        around[at] = math.floor(share * rank - spread), math.ceil(share * rank + spread) + 1
    sample = df.where(F.rand(7) < share).select(F.col(group).alias("g"), entries.alias("e")).select("g", "e.o", "e.place")
    edges = {(r.g, r.o, r.at): r.place for r in standing_at(
        sample, ["g", "o"], sorted({(g, o, i) for (g, o, _), ends in around.items() for i in ends}))}
    between = {(g, o, j): tuple(edges.get((g, o, i)) for i in ends) for (g, o, j), ends in around.items()}

    found = {}
    while between:
        sides = (rows.join(small([(*at, *ends) for at, ends in between.items()], "g", "o", "j", "low", "high"), ["g", "o"])
                 .withColumn("before", F.coalesce(F.col("place") < F.col("low"), F.lit(False))))
        before = {(r.g, r.o, r.j): r.n for r in sides.where("before").groupBy("g", "o", "j")
                  .agg(F.count(F.lit(1)).alias("n")).collect()}
        inside = sides.where(~F.col("before") & F.coalesce(F.col("place") < F.col("high"), F.lit(True)))
        found |= {(r.g, r.o, r.j): tuple(r.place) for r in standing_at(
            inside.select("g", "o", "j", "place"), ["g", "o", "j"],
            [(*at, wanted[at] - before.get(at, 0)) for at in between])}
        between = {at: (None, None) for at in between if at not in found}
    return {(g, c): [found[g, o, j] for j in range(len(ranks(n)))]
            for g, n in sizes.items() for o, c in enumerate(values)}
