"""Mixing sources to target weights by hash thresholds.

Every document has a fixed hash. A source's target is met by taking the whole
source as often as it fits and then the documents whose hash lies below a
threshold. The threshold comes from nested histograms: sizes are summed by source
and hash bucket, the bucket in which the budget runs out is found, and only that
bucket is divided again. No document is sorted or collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentum.llm.tables import WORD, stored

BITS, LEVELS = 12, 3
# No document is taken more often than this.
MAX_COPIES = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hash_point(key: Column) -> Column:
    """A fixed number from 0 to 2^(BITS * LEVELS) - 1 for a document."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit("mix")), 64 - BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """How much to take of each source.

    ``sizes`` has one row per ``source`` with its ``source_size``. Sources in code
    point order (null last) weigh ``weights`` in turn and share the size of all.
    No target exceeds MAX_COPIES times its source; the excess goes to the others by
    weight. With caps c and weights w the shares are min(c, level * w); taken in
    order of c / w, the level is the largest of what is left over by the weights left.
    The windows run over one row per source, not over documents.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = F.col("source_size") * MAX_COPIES
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = Window.partitionBy()
    weight = F.element_at(F.lit(list(weights)), (order % len(weights) + 1).cast("int"))
    level = ((F.sum("source_size").over(everywhere)
              - F.sum("cap").over(filled) + F.col("cap"))
             / (F.sum("weight").over(everywhere) - F.sum("weight").over(filled) + F.col("weight")))
    return (sizes.withColumn("weight", weight).withColumn("cap", cap).withColumn("level", level)
            .select("source", "source_size",
                    F.least(F.col("cap").cast("double"),
                            F.max("level").over(everywhere) * F.col("weight")).alias("target")))


def mixing_plan(sized: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Whole copies and hash threshold per source, from ``source``, ``size`` and ``point``."""
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    copies = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    plan = stored(sources.withColumn("copies", copies)
                  .withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size"))
                  .withColumn("below", F.lit(0).cast("long")), "mix_targets")
    for level in range(1, LEVELS + 1):
        plan = stored(refined(sized, plan, BITS * (LEVELS - level), level == LEVELS), "mix_thresholds")
    return plan


def refined(sized: DataFrame, plan: DataFrame, shift: int, last: bool) -> DataFrame:
    """Divide each source's boundary bucket once more and move its threshold up.

    ``below`` is the threshold so far: smaller points are in the mix, and what the
    budget has left is to be found in the bucket that begins there. On the last level
    the boundary bucket goes in if that comes nearer to the budget.
    """
    width = 1 << (shift + BITS)
    limits = plan.select(F.col("source").alias("of"), "below", "budget")
    inside = (sized.join(limits, F.col("source").eqNullSafe(F.col("of")))
              .where((F.col("point") >= F.col("below"))
                     & (F.col("point") < F.col("below") + width) & (F.col("budget") > 0)))
    buckets = (inside.groupBy("of", F.shiftright("point", shift).alias("bucket"))
               .agg(F.sum("size").alias("size"), F.first("budget").alias("budget")))
    upto = F.sum("size").over(Window.partitionBy("of").orderBy("bucket"))
    fits = F.col("upto") <= F.col("budget")
    if last:
        fits = F.col("upto") - F.col("size") / 2 <= F.col("budget")
    # Buckets that fit lie below the first one that does not; that one is divided next.
    cut = (buckets.withColumn("upto", upto).groupBy("of")
           .agg(F.coalesce(F.sum(F.when(fits, F.col("size"))), F.lit(0)).alias("used"),
                F.min(F.when(~fits, F.col("bucket"))).alias("next"),
                F.max("bucket").alias("top")))
    start = F.coalesce(F.col("next"), F.col("top") + 1) * (1 << shift)
    return (plan.join(cut, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "copies",
                    (F.col("budget") - F.coalesce("used", F.lit(0))).alias("budget"),
                    F.coalesce(start, F.col("below")).alias("below")))


def times_taken(point: Column) -> Column:
    """How often the mix takes a document, on rows joined with their source's plan."""
    return (F.col("copies") + (point < F.col("below")).cast("long")).cast("int")


def mix_sizes(docs: DataFrame, key: str = "doc_id", text: str = "text",
              source: str = "source") -> DataFrame:
    """What the mix takes of every document, in words.

    Returns ``key``, ``size``, ``source_size``, ``target`` (the source's) and ``taken``
    (size times copies). Null texts count 0 words; a null source is a source of its
    own. Equal keys are taken alike. Reruns agree, since only hashes decide.
    """
    sized = stored(docs.select(F.col(key), F.col(source).alias("source"),
                               word_count(F.col(text)).alias("size"),
                               hash_point(F.col(key)).alias("point")), "mix_sizes")
    plan = mixing_plan(sized).withColumnRenamed("source", "of")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select(key, "size", "source_size", "target",
                    (F.col("size") * times_taken(F.col("point"))).alias("taken")))


def mix_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  source: str = "source") -> DataFrame:
    """The mixed corpus: ``docs`` with its own columns, each row as often as the mix takes it."""
    sized = stored(docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                               hash_point(F.col(key)).alias("point")), "mix_sizes")
    plan = mixing_plan(sized).select(F.struct("source", "copies", "below").alias("_mix_plan"))
    below = F.col("_mix_plan.below")
    times = F.col("_mix_plan.copies") + (hash_point(F.col(key)) < below).cast("long")
    return (docs.join(plan, F.col(source).eqNullSafe(F.col("_mix_plan.source")))
            .withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
            .select(*docs.columns))
