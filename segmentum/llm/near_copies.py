"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of word shingles. In each of several independent trees it takes
a path: every step chooses one minwise token of the set, so that similar documents stay
together and others part. A node with few documents is compared exhaustively; larger
nodes branch on. The trees repeat this until the chance to miss a pair is small.

Comparison has two parts. In the nodes, short sketches rule out most pairs and tie the
rest into clusters. Then the texts of each cluster meet in one task, where all
intersections of their full shingle sets are counted exactly. Nodes and clusters too
large for a task are compared block against block, without the pairs already tied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentum.llm.graphs import connected_components
from segmentum.llm.shingles import mixed, shingle_set
from segmentum.llm.tables import sent_if_small, stored
from segmentum.runtime import ship_package

# With similarity s, a pair meets at depth d of one of t trees with probability
# 1 - (1 - s^d)^t: at depth 2 and s = 0.8 that is 0.9999999, at depth 4 0.9998.
TREES, DEPTH = 16, 4
# Documents that are compared exhaustively in one task.
NODE_LIMIT = 500
# So many of the most linked documents of a large group meet all its other documents first.
HUBS = 16
# Shingles that are looked up in each other at once.
MOST_SHINGLES = 1 << 21
# One bit of each of so many minwise tokens is the sketch of a document.
SKETCH_BITS = 256

_SKETCH = "struct<n_shingles: long, set_key: string, sketch: binary, paths: array<array<long>>>"


@lru_cache(maxsize=1)
def _multipliers() -> np.ndarray:
    """An odd number per minwise token; each orders the hashes in its own way."""
    return mixed(np.arange(1, SKETCH_BITS + 1, dtype=np.uint64)) | np.uint64(1)


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """The smallest element of the set under each of SKETCH_BITS orders."""
    lowest = np.full(SKETCH_BITS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 2048):
        part = shingles[None, start:start + 2048] * _multipliers()[:, None]
        np.minimum(lowest, part.min(axis=1), out=lowest)
    return mixed(lowest)


def tree_paths(tokens: np.ndarray) -> np.ndarray:
    """The node of a document on every level of every tree.

    The token that decides a step is chosen by the node itself, so documents in one node
    branch by the same token.
    """
    nodes = mixed(np.arange(TREES, dtype=np.uint64) + np.uint64(1 << 40))
    levels = []
    for _ in range(DEPTH):
        nodes = mixed(nodes ^ tokens[(nodes % np.uint64(SKETCH_BITS)).astype(np.intp)])
        levels.append(nodes)
    return np.stack(levels, axis=1)


def sketch_udf(words: int):
    """A function from texts to the size, identity, sketch and tree paths of their shingle sets."""
    def sketches(texts: pa.Array) -> pa.Array:
        sizes, keys, bits, paths = [], [], [], []
        for text in texts:
            shingles = shingle_set(text.as_py(), words)
            sizes.append(len(shingles))
            if not len(shingles):
                keys.append(None), bits.append(None), paths.append(None)
                continue
            tokens = minwise_tokens(shingles)
            keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).hexdigest())
            bits.append(np.packbits((tokens & np.uint64(1)).astype(bool)).tobytes())
            paths.append(tree_paths(tokens).view(np.int64).tolist())
        columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.string()), pa.array(bits, pa.binary()),
                   pa.array(paths, pa.list_(pa.list_(pa.int64())))]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "set_key", "sketch", "paths"])

    sketches.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(sketches, _SKETCH)


def forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """For a symmetric matrix of links, one pair (member, first member) per further member of each component."""
    pairs, free = [], np.ones(len(linked), bool)
    for first in range(len(linked)):
        if not free[first]:
            continue
        free[first], edge = False, [first]
        while edge:
            new = np.flatnonzero(linked[edge].any(axis=0) & free)
            free[new] = False
            pairs += [(int(member), first) for member in new]
            edge = new.tolist()
    return pairs


def close_sketches(sketches: list[bytes], distance: int) -> np.ndarray:
    """Which sketches differ in at most ``distance`` bits."""
    bits = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
    differ = np.zeros((len(bits), len(bits)), np.uint16)
    for column in bits.T:
        differ += np.bitwise_count(column[:, None] ^ column[None, :])
    return differ <= distance


def similar_texts(texts: list[str], words: int, percent: int) -> np.ndarray:
    """Which texts have 100 * intersection >= percent * union, from their full shingle sets.

    Intersections are the product of the documents' incidence matrix with itself, summed
    over blocks of those shingles that occur in more than one document. Long texts take
    several turns, each with a range of the shingles' hashes.
    """
    sets = [shingle_set(text, words) for text in texts]
    sizes = np.array([len(s) for s in sets])
    turns = 1 + int(sizes.sum()) // MOST_SHINGLES
    borders = [np.searchsorted(s, np.array([turn * 2**64 // turns for turn in range(1, turns)], np.uint64)) for s in sets]
    common = np.zeros((len(sets), len(sets)))
    for parts in zip(*map(np.split, sets, borders)):
        owner = np.repeat(np.arange(len(parts)), [len(part) for part in parts])
        _, column, seen = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        shared = np.cumsum(seen > 1) - 1
        keep = seen[column] > 1
        owner, column = owner[keep], shared[column[keep]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            low, high = np.searchsorted(column, [start, start + 4096])
            block = np.zeros((len(sets), 4096), np.float32)
            block[owner[low:high], column[low:high] - start] = 1
            common += block @ block.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def links_in_groups(rows: DataFrame, value: str, compare: Callable[[list], np.ndarray]) -> DataFrame:
    """Compare the rows of every ``part`` with each other; returns tied keys ``a``, ``b``.

    ``compare`` gets the values of one part, which fit a task, and returns a matrix of links.
    """
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, keys, values = None, [], []

        def finished() -> pa.RecordBatch:
            pairs = forest(compare(values)) if len(keys) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([keys[p[side]] for p in pairs], pa.int64())
                                               for side in (0, 1)], ["a", "b"])

        for batch in batches:
            for at, key, one in zip(*(batch.column(name) for name in ("part", "key", value))):
                if at.as_py() != part:
                    yield finished()
                    part, keys, values = at.as_py(), [], []
                keys.append(key.as_py())
                values.append(one.as_py())
        yield finished()

    return (rows.select("part", "key", value).repartition("part").sortWithinPartitions("part", "key")
            .mapInArrow(links, "a long, b long"))


def links_in_large_groups(groups: DataFrame, values: DataFrame, value: str,
                          compare: Callable[[list], np.ndarray]) -> DataFrame:
    """Like ``links_in_groups``, for parts (``part``, ``key``) that do not fit a task.

    ``values`` has ``key`` and ``value``. Blocks of each part are compared first, then the
    most linked members with all blocks, since copies of one original are often closer to
    it than to each other. What is tied to a part's largest component by then is done; all
    other members are compared with the whole part, one pair of blocks in a task.
    """
    def compared(rows: DataFrame) -> DataFrame:
        few = sent_if_small(stored(rows, "near_copy_meetings"))
        return stored(links_in_groups(values.join(few, "key"), value, compare), "near_copy_links")

    def blocks(size: Column) -> Column:
        return F.ceil(size * 2 / NODE_LIMIT).cast("int")

    spread = F.xxhash64("key", "part")
    sizes = groups.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    dealt = stored(groups.join(sizes, "part")
                   .select("part", "key", F.pmod(spread, blocks(F.col("size"))).cast("int").alias("block")),
                   "near_copy_blocks")
    task = F.xxhash64("part", "block").alias("part")
    links = compared(dealt.select(task, "key"))

    degrees = links.groupBy(F.col("b").alias("key")).agg(F.count(F.lit(1)).alias("degree"))
    rank = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("degree"), "key"))
    hubs = dealt.join(degrees, "key").withColumn("rank", rank).where(F.col("rank") <= HUBS).select("part", "key")
    guests = hubs.join(dealt.select("part", "block").distinct(), "part").select("part", "key", "block")
    links = links.union(compared(dealt.select("part", "key", "block").union(guests).distinct().select(task, "key")))

    tied = connected_components(links)
    homes = stored(dealt.join(tied, F.col("key") == F.col("node"), "left")
                   .select("part", "key", F.coalesce("component", "key").alias("home")), "near_copy_homes")
    counts = homes.groupBy("part", "home").agg(F.count(F.lit(1)).alias("size"))
    mains = (counts.groupBy("part").agg(F.max(F.struct("size", "home")).alias("main"), F.sum("size").alias("all"))
             .where(F.col("all") > F.col("main.size"))
             .select("part", F.col("main.home").alias("main"), blocks(F.col("main.size")).alias("inner"),
                     blocks(F.col("all") - F.col("main.size")).alias("outer")))
    # Blocks of the largest component follow those of the other members and skip each other.
    inside = F.col("home") == F.col("main")
    block = F.when(inside, F.col("outer") + F.pmod(spread, F.col("inner"))).otherwise(F.pmod(spread, F.col("outer")))
    last = F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    pairs = (homes.join(mains, "part").select("part", "key", block.cast("int").alias("block"), last.alias("last"))
             .select("part", "key", "block", F.explode(F.sequence(F.lit(0), "last")).alias("other"))
             .where("block <> other")
             .select(F.xxhash64("part", F.least("block", "other"), F.greatest("block", "other")).alias("part"), "key"))
    return links.union(compared(pairs))


def tree_nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``part``, ``key`` and ``sketch``: for every tree the first node on a document's path with few enough documents.

    Nodes still too large at the last level hold documents that agree on DEPTH minwise
    tokens; they come apart from the others, as ``part`` and ``key``.
    """
    nodes = sets.select("key", "sketch", F.explode("paths").alias("path"))
    found = None
    for level in range(DEPTH):
        nodes = nodes.withColumn("part", F.get("path", F.lit(level)))
        sizes = nodes.groupBy("part").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        nodes = stored(nodes.join(sizes, "part"), "near_copy_nodes")
        small = nodes.where(F.col("size") <= NODE_LIMIT).select("part", "key", "sketch")
        found = small if found is None else found.unionByName(small)
        nodes = nodes.where(F.col("size") > NODE_LIMIT)
        if nodes.isEmpty():
            return found, None
        if level < DEPTH - 1:
            nodes = nodes.drop("part", "size")
    return found, nodes.select("part", "key")


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Shingles are runs of ``words`` words, A-Z taken as a-z; a shorter text is one shingle.
    Returns ``key`` (a whole number), ``n_shingles`` and ``component_id``: the smallest key
    that is reachable over links. A text without words has no shingles and no links.
    """
    ship_package(docs.sparkSession)
    sketch = sketch_udf(words).asNondeterministic()  # else Spark may run it once per field
    own = stored(docs.select(F.col(key).alias("key"), sketch(F.col(text)).alias("s")).select("key", "s.*"),
                 "near_copy_sketches")
    # Documents with equal sets are one from here on, under their smallest key.
    sets = stored(own.where("n_shingles > 0").groupBy("set_key")
                  .agg(F.min(F.struct("key", "sketch", "paths")).alias("first")).select("set_key", "first.*"),
                  "near_copy_sets")
    small, large = tree_nodes(sets)
    # Bits differ with probability (1 - s) / 2; 4.5 standard deviations are added.
    odds = (1 - percent / 100) / 2
    distance = int(SKETCH_BITS * odds + 4.5 * sqrt(SKETCH_BITS * odds * (1 - odds)))

    def close(sketches: list[bytes]) -> np.ndarray:
        return close_sketches(sketches, distance)

    def similar(some: list[str]) -> np.ndarray:
        return similar_texts(some, words, percent)

    links = links_in_groups(small, "sketch", close)
    if large is not None:
        links = links.union(links_in_large_groups(large, sets.select("key", "sketch"), "sketch", close))
    clusters = connected_components(links)
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    clusters = stored(clusters.join(sizes, "component")
                      .select(F.col("component").alias("part"), F.col("node").alias("key"), "size"), "near_copy_clusters")
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    small = sent_if_small(clusters.where(F.col("size") <= NODE_LIMIT))
    links = links_in_groups(texts.join(small, "key"), "text", similar)
    large = clusters.where(F.col("size") > NODE_LIMIT).select("part", "key")
    if not large.isEmpty():
        links = links.union(links_in_large_groups(large, texts, "text", similar))
    found = connected_components(links)
    named = sets.select("set_key", F.col("key").alias("first")).join(found, F.col("first") == F.col("node"), "left")
    named = stored(named.select("set_key", F.coalesce("component", "first").alias("component")), "near_copy_groups")
    return (own.select("key", "n_shingles", "set_key").join(named, "set_key", "left")
            .select(F.col("key").alias(key), "n_shingles", F.coalesce("component", "key").alias("component_id")))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest key."""
    copies = (near_copies(docs, words, percent, key, text).where(F.col("component_id") != F.col(key))
              .select(F.col(key).alias("_copy")))
    return docs.join(copies, F.col(key) == F.col("_copy"), "left_anti")
