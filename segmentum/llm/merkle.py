"""Merkle manifests: one digest for a whole dataset, and a short proof for every row.

Rows are leaves. The leaves of each group form a tree, and the groups' roots form another
on top, whose root stands for the dataset. A row's proof lists the siblings on its way up:
whoever holds a row, its proof and the root can tell whether the row was changed.

Trees are built from blocks of leaves, several levels at a time. Proofs come from pointer
jumping: every node starts with its own sibling; each round joins the nodes with those that
their pointers have reached, appends what these hold, and so doubles the distance.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentum.llm.tables import stored
from segmentum.runtime import ship_package

# Levels that are built in one task, from 2^SPAN nodes.
SPAN = 10

_NODE = pa.schema([("tree", pa.int64()), ("height", pa.int32()), ("level", pa.int32()), ("place", pa.int64()),
                   ("digest", pa.binary()), ("sibling", pa.binary())])


def leaf_digest(*columns: Column | str) -> Column:
    """Hexadecimal SHA-256 of a row: each value as its UTF-8 length, a colon and the value, or - for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's hexadecimal digest leads to with the siblings of ``proof``."""
    def parent(child: Column, step: Column) -> Column:
        sibling = F.coalesce(F.lower(F.hex(step["digest"])), F.lit(""))
        return F.sha2(F.when(step["left"], F.concat(sibling, child)).otherwise(F.concat(child, sibling)), 256)

    return F.aggregate(proof, digest, parent)


def _hashed_levels(base: int) -> Callable[[pa.Table], pa.Table]:
    """Turns a block of nodes of level ``base`` into its nodes up to SPAN levels higher.

    Nodes below the top of the block come with their sibling, the top one with its digest.
    """
    def levels(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        tree, height, first = (block[name][0].as_py() for name in ("tree", "height", "place"))
        digests, level, rows = block["digest"].to_pylist(), base, []
        while level < min(base + SPAN, height):
            pairs = [digests[i:i + 2] for i in range(0, len(digests), 2)]
            siblings = [other for pair in pairs for other in (pair[::-1] if len(pair) == 2 else [None])]
            rows += [(tree, height, level, first + i, None, sibling) for i, sibling in enumerate(siblings)]
            digests = [sha256("".join(d.hex() for d in pair).encode()).digest() for pair in pairs]
            level, first = level + 1, first >> 1
        rows.append((tree, height, level, first, digests[0], None))
        return pa.table([pa.array(column, field.type) for column, field in zip(zip(*rows), _NODE)], schema=_NODE)

    return levels


def _numbered(rows: DataFrame) -> DataFrame:
    """Adds ``tree``, ``height`` and ``place`` to leaves with ``group``, ``order`` and ``digest``.

    A group's leaves are counted in order; ``tree`` grows with the group, null first. Rows
    are numbered within sorted partitions, and a row per partition and group tells where
    its leaves begin.
    """
    order = ["group", "order", "digest"]
    part = F.shiftright("at", 33)
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()), "merkle_leaves")
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    size = F.sum("n").over(group)
    runs = (placed.groupBy("group", part.alias("part")).agg(F.min("at").alias("start"), F.count(F.lit(1)).alias("n"))
            .select(F.col("group").alias("of"), "part", F.min("start").over(group).alias("tree"),
                    (F.col("start") - F.coalesce(before, F.lit(0))).alias("shift"),
                    F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0).alias("height")))
    return (placed.join(runs, (part == F.col("part")) & F.col("group").eqNullSafe(F.col("of")))
            .withColumn("place", F.col("at") - F.col("shift")).drop("at", "shift", "part", "of"))


def _built(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All nodes below the roots (``tree``, ``level``, ``place``, ``sibling``), and the roots (``tree``, ``digest``)."""
    rows, base, made = leaves.select("tree", "height", "place", "digest"), 0, []
    while True:
        level = stored(rows.groupBy("tree", F.shiftright("place", SPAN)).applyInArrow(
            _hashed_levels(base), "tree long, height int, level int, place long, digest binary, sibling binary"),
            "merkle_nodes")
        made.append(level)
        base += SPAN
        rows = level.where("digest is not null and level < height").select("tree", "height", "place", "digest")
        if rows.isEmpty():
            nodes = reduce(DataFrame.union, made)
            return (nodes.where("digest is null").select("tree", "level", "place", "sibling"),
                    nodes.where("level = height").select("tree", "digest"))


def _climbed(nodes: DataFrame) -> DataFrame:
    """``tree``, ``place`` and ``steps``, the siblings up to the root of the tree, of all leaves.

    After each round a node on a level divisible by ``jump`` holds its next ``jump`` siblings;
    nodes on other levels are no longer needed.
    """
    step = F.struct((F.col("place") % 2 == 1).alias("left"), F.col("sibling").alias("digest"))
    nodes = nodes.select("tree", "level", "place", F.array(step).alias("steps"))
    leaves, inner, jump = nodes.where("level = 0"), nodes.where("level > 0"), 1
    while not inner.isEmpty():
        reached = inner.where(F.col("level") % (2 * jump) == jump).withColumnRenamed("steps", "further")

        def doubled(low: DataFrame) -> DataFrame:
            ends = low.withColumn("from", F.struct("level", "place")).withColumn(
                "level", F.col("level") + jump).withColumn("place", F.shiftright("place", jump))
            return (ends.join(reached, ["tree", "level", "place"], "left")
                    .select("tree", "from.*", F.concat("steps", F.coalesce("further", F.array())).alias("steps")))

        leaves = doubled(leaves)
        inner = stored(doubled(inner.where(F.col("level") % (2 * jump) == 0)), "merkle_jumps")
        jump *= 2
    return leaves.select("tree", "place", "steps")


def _proofs(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``row``, ``tree`` and ``steps`` of all leaves, and the trees' roots."""
    leaves = _numbered(rows)
    nodes, roots = _built(leaves)
    proven = leaves.select("row", "tree", "place").join(_climbed(nodes), ["tree", "place"], "left")
    return proven.select("row", "tree", F.coalesce("steps", F.array()).alias("steps")), roots


def with_proofs(leaves: DataFrame, group: str, key: str, digest: str = "leaf") -> DataFrame:
    """Adds ``subroot`` (its group's root), ``root`` and ``proof`` to every row.

    Leaves stand in the order of ``key``, groups in that of their values, null first; equal
    keys are ordered by digest. Two neighbours become the digest of both hexadecimal digests,
    a last one without neighbour that of its own. ``proof`` has an entry per level: whether
    the sibling stands on the left, and its digest, null where there is none. Columns with
    the names of the new ones are replaced.
    """
    ship_package(leaves.sparkSession)
    new = ["subroot", "root", "proof"]
    own = stored(leaves.drop(*new), "merkle_rows")  # sorting reads them twice
    low, subroots = _proofs(own.select(F.struct("*").alias("row"), F.col(group).alias("group"),
                                       F.col(key).alias("order"), F.unhex(digest).alias("digest")))
    high, roots = _proofs(subroots.select(F.struct("tree", "digest").alias("row"), F.lit(0).alias("group"),
                                          F.col("tree").alias("order"), "digest"))
    groups = stored(high.select("row.tree", F.lower(F.hex("row.digest")).alias("subroot"),
                                F.col("steps").alias("above")), "merkle_groups")
    root = roots.first()
    return low.join(groups, "tree").select(
        "row.*", "subroot", F.lit(root.digest.hex() if root else None).cast("string").alias("root"),
        F.concat("steps", "above").alias("proof"))
