"""Even shards by minimax contiguous partition.

Documents are ordered by a hash of their text. Equal texts are one atomic group,
and the groups fall into 65,536 runs by the hash's first 16 bits, so what reaches
the driver is one total per run at any corpus size. A binary search finds the
smallest capacity at which a greedy pass over the runs needs no more than the
wanted number of shards; the cuts are then made under that capacity, each as near
as possible to an equal share of what is left. A run larger than an equal share
(a text with very many copies) gets a shard of its own first, since no cut can
split it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentum.llm.tables import stored

RUN_BITS = 16
# What a document takes besides its text: the length and offset kept with it.
ROW_BYTES = 8


@dataclass(frozen=True)
class ShardPlan:
    """``alone``: shard by oversized run; ``starts``: first run of every other shard."""

    capacity: int
    alone: dict[int, int]
    starts: list[int]
    rows_before: list[int]

    def shard(self, run: Column) -> Column:
        """The shard of a run."""
        cut = F.size(F.filter(F.lit(self.starts), lambda start: start <= run)) - 1 + len(self.alone)
        for one, shard in self.alone.items():
            cut = F.when(run == one, shard).otherwise(cut)
        return cut.cast("int")


def text_run(text: Column) -> Column:
    """The run of a text: the first bits of its hash."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(text, F.lit(""))), 64 - RUN_BITS).cast("int")


def shards_needed(ends: list[int], start: int, capacity: int) -> int:
    """Shards that a greedy pass fills from item ``start`` on. ``ends``: running totals, 0 first."""
    needed = 0
    while start < len(ends) - 1:
        start = bisect_right(ends, ends[start] + capacity) - 1
        needed += 1
    return needed


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity at which ``shards`` contiguous shards hold all ``sizes``."""
    ends = [0, *accumulate(sizes)]
    low, high = max(sizes, default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if shards_needed(ends, 0, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """First item of every shard, no shard above the smallest capacity."""
    ends = [0, *accumulate(sizes)]
    capacity = smallest_capacity(sizes, shards)
    cuts, start = [], 0
    for left in range(shards, 0, -1):
        cuts.append(start)
        share = ends[start] + (ends[-1] - ends[start]) / left
        full = bisect_right(ends, ends[start] + capacity) - 1
        below = max(start, bisect_right(ends, share) - 1)
        near = [end for end in (below, below + 1) if end <= full
                and shards_needed(ends, end, capacity) < left]
        start = min(near, key=lambda end: abs(ends[end] - share), default=full)
    return cuts


def plan_shards(runs: Iterable[tuple[int, int, int]], shards: int) -> ShardPlan:
    """Divide ``runs`` (run, bytes, rows) into ``shards`` shards."""
    runs = sorted(runs)
    total, left, alone = sum(size for _, size, _ in runs), shards, []
    for run, size, rows in sorted(runs, key=lambda r: -r[1]):
        if left <= 1 or size * left <= total:
            break
        alone.append((run, size, rows))
        total, left = total - size, left - 1
    rest = [r for r in runs if r not in alone]
    sizes = [size for _, size, _ in rest]
    cuts = contiguous_cuts(sizes, left)
    past = 1 << RUN_BITS
    starts = [0] + [rest[cut][0] if cut < len(rest) else past for cut in cuts[1:]]
    rows = [r[2] for r in alone]
    rows += [sum(r[2] for r in rest[a:b]) for a, b in zip(cuts, [*cuts[1:], len(rest)])]
    capacity = max([smallest_capacity(sizes, left), *(r[1] for r in alone)])
    return ShardPlan(capacity, {r[0]: i for i, r in enumerate(alone)}, starts,
                     [0, *accumulate(rows)][:-1])


def document_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def shard_plan(docs: DataFrame, shards: int, text: str = "text") -> ShardPlan:
    """Plan even shards for ``docs``; only one total per run comes to the driver."""
    runs = (docs.select(text_run(F.col(text)).alias("run"), document_size(F.col(text)).alias("size"))
            .groupBy("run").agg(F.sum("size"), F.count(F.lit(1))))
    return plan_shards([tuple(r) for r in runs.collect()], shards)


def write_shards(docs: DataFrame, path: str, shards: int, text: str = "text") -> ShardPlan:
    """Write the documents with all their columns, one folder ``shard=N`` per shard."""
    plan = shard_plan(docs, shards, text)
    (docs.withColumn("shard", plan.shard(text_run(F.col(text))))
     .write.partitionBy("shard").parquet(path))
    return plan


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """The shard and slot of every document.

    Returns ``key``, ``size`` (UTF-8 bytes plus 8), ``text_crc32``, ``shard`` and
    ``slot`` (0, 1, 2, ... within the shard, by text hash and key). A null text
    counts as empty. Repeated rows keep a slot each; an empty table gives no rows.
    Slots come from numbering sorted range partitions, so neither a shard nor a
    group of copies has to fit one task.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    sized = stored(docs.select(F.col(key), document_size(F.col(text)).alias("size"),
                               F.crc32(body).alias("text_crc32"), F.xxhash64(body).alias("hash")),
                   "shard_sizes")
    run = F.shiftrightunsigned("hash", 64 - RUN_BITS).cast("int")
    plan = plan_shards([tuple(r) for r in sized.groupBy(run.alias("run"))
                        .agg(F.sum("size"), F.count(F.lit(1))).collect()], shards)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    numbered = stored(
        sized.withColumn("shard", plan.shard(run))
        .repartitionByRange(parts, "shard", "hash", key)
        .sortWithinPartitions("shard", "hash", key)
        .withColumn("part", F.spark_partition_id()).withColumn("row", row), "shard_rows")
    # One row per range partition: its number is the partition count chosen above.
    counts = {r["part"]: r["count"] for r in numbered.groupBy("part").count().collect()}
    before = [0, *accumulate(counts.get(part, 0) for part in range(parts))]
    slot = (F.get(F.lit(before), F.col("part")) + F.col("row")
            - F.get(F.lit(plan.rows_before), F.col("shard")))
    return numbered.select(key, "size", "text_crc32", "shard", slot.cast("long").alias("slot"))
