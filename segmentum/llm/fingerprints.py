"""Document fingerprints by consistent weighted sampling.

A document is a set of terms, each weighted by how often it occurs. For every
sample a term draws gamma and uniform numbers from its own hash; the term that
comes first under its weight is the sample. Two documents agree on a sample with the
probability of their generalised Jaccard similarity: the sum of the smaller weights
over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES = 32
SPACE = r"[\x20\x09-\x0D]+"
# Thai to Myanmar, Khmer, Chinese and Japanese, which have no spaces between words, and other
# very long runs without one. Such words count by their runs of three characters. Ranges of
# code points are faster to match than names of scripts.
UNSPACED = (r"[\u0E00-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\uFF66-\uFF9D\x{20000}-\x{3FFFF}]"
            r"|[^\x20\x09-\x0D]{64}")
CHARACTER_RUNS = r"(?s)(?=(.{3}|^.{1,2}$))"


def terms(text: Column) -> Column:
    """The words of a text, in scripts without spaces its runs of characters; may have empty strings."""
    words = F.split(text, SPACE)
    parted = F.flatten(F.transform(words, lambda word: F.when(
        word.rlike(UNSPACED), F.regexp_extract_all(word, F.lit(CHARACTER_RUNS), F.lit(1))).otherwise(F.array(word))))
    return F.when(text.rlike(UNSPACED), parted).otherwise(words)


def uniform(bits: Column, shift: int, width: int) -> Column:
    """A number strictly between 0 and 1 from ``width`` bits of a hash."""
    part = F.shiftright(bits, shift).bitwiseAND(F.lit((1 << width) - 1))
    return (part + 0.5) * (1.0 / (1 << width))


def sample_value(term: Column, log_weight: Column, sample: int) -> Column:
    """The logarithm by which a term competes for a sample; the smallest wins.

    The draws are r and c from Gamma(2, 1) and b from (0, 1). The weight counts only
    through the step t = floor(ln w / r + b), so equal draws win in both documents
    unless the weights lie a step apart.
    """
    first, second = F.xxhash64(term, F.lit(2 * sample)), F.xxhash64(term, F.lit(2 * sample + 1))
    r = -F.log(uniform(first, 0, 21) * uniform(first, 21, 21))
    b = uniform(first, 42, 21)
    c = -F.log(uniform(second, 0, 31) * uniform(second, 31, 31))
    return F.log(c) - r * (F.floor(log_weight / r + b) - b + 1)


def fingerprint_rows(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``samples`` (SAMPLES whole numbers) for every text; ``keys`` tell rows apart.

    A null text, or one without a term, has null samples.
    """
    counted = (texts.select(*keys, F.explode_outer(terms(F.col(text))).alias("term"))
               .select(*keys, F.when(F.col("term") != "", F.xxhash64("term")).alias("term"))
               .groupBy(*keys, "term").agg(F.count("term").alias("weight")))
    drawn = counted.select(*keys, F.col("term"), F.log(F.col("weight")).alias("log_weight"))
    samples = [F.min(F.when(F.col("term").isNotNull(), sample_value(F.col("term"), F.col("log_weight"), k)))
               .alias(f"sample{k}") for k in range(SAMPLES)]
    row = F.when(F.col("sample0").isNotNull(), F.array(*[F.hash(f"sample{k}") for k in range(SAMPLES)]))
    return drawn.groupBy(*keys).agg(*samples).select(*keys, row.alias("samples"))


def as_text(samples: Column) -> Column:
    """A fingerprint as 8 hexadecimal digits per sample; empty for a text without terms."""
    digits = F.transform(samples, lambda s: F.lpad(F.lower(F.hex(
        s.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0"))
    return F.coalesce(F.array_join(digits, ""), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """Share of samples that agree: 1 if both texts lack terms, 0 if one does."""
    agree = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / SAMPLES
    return (F.when(a.isNull() & b.isNull(), 1.0)
            .when(a.isNull() | b.isNull(), 0.0).otherwise(agree))


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` of every document; keys must not repeat."""
    return fingerprint_rows(docs, [key], text).select(key, as_text(F.col("samples")).alias("fingerprint"))


def beside_followers(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Deal documents into parts that hold each document's follower by ``key`` too.

    Parts are ranges of the key. The first document of a part is also a guest at the end
    of the part before it, and the very first one at the end of the last part. The driver
    holds one key per part.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(parts)]
    lowest, edges = docs.agg(F.min(key), F.percentile_approx(key, F.lit(shares), 10 * parts)).head()
    starts = sorted({lowest, *(edges or [])} - {None})
    part = F.size(F.filter(F.lit(starts or [0]), lambda start: start <= F.col(key))) - 1
    own = F.struct(part.alias("part"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(part - 1, F.lit(max(1, len(starts)))).alias("part"), F.lit(True).alias("guest"))
    places = F.when(F.col(key).isin(starts), F.array(own, before)).otherwise(F.array(own))
    return (docs.select(F.explode(places).alias("place"), F.col(key).alias("key"),
                        F.coalesce(text, F.lit("")).alias("text"))
            .select("place.*", "key", "text"))


def compare_neighbours(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document and an edited copy, and compare both and the next document.

    The edited copy ends in the beginning of the next document by ``key`` (after the last:
    the first) in place of its own last half. Returns ``key``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``. Null texts count as empty; rows without a key have no next document.
    Rows with equal keys follow each other.
    """
    row = Window.partitionBy("part").orderBy("guest", "key", F.xxhash64("text"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    rows = (beside_followers(docs, key, text)
            .withColumn("row", F.row_number().over(row))
            .withColumn("next", F.coalesce(F.lead("text").over(row), F.lit("")))
            .withColumn("edited", F.concat(F.left("text", F.char_length("text") - half), F.left("next", half))))
    both = F.array(F.struct(F.lit(False).alias("edit"), F.col("text")),
                   F.struct(F.lit(True).alias("edit"), F.col("edited").alias("text")))
    sampled = fingerprint_rows(rows.select("part", "row", F.explode(both).alias("one"))
                               .select("part", "row", "one.*"), ["part", "row", "edit"])
    pairs = sampled.groupBy("part", "row").agg(
        F.max(F.when(~F.col("edit"), F.col("samples"))).alias("own"),
        F.max(F.when(F.col("edit"), F.col("samples"))).alias("changed"))
    following = F.lead("own").over(Window.partitionBy("part").orderBy("row"))
    compared = pairs.select(
        "part", "row", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), following).alias("near_next"))
    facts = rows.where(~F.col("guest")).select(
        "part", "row", F.col("key").alias(key), F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"))
    return facts.join(compared, ["part", "row"]).select(
        key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
