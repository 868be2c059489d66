"""How far the sources of each language differ in their terms.

Every source has a smoothed frequency per term. The divergence of source p from source q is
the sum of (p - q)^2 / q over all terms kept for the language: large where p uses terms often
that q hardly has. Frequencies are whole numbers, parts of SCALE, so that sums are exact.

For each unordered pair of sources a task gets both sorted arrays of term numbers and counts.
The shorter one gallops through the longer one to price the terms that both have; those on
one side only and those on neither have the smoothed frequency of a count of 0. Both
directions come from the same merge.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentum.llm.tables import stored
from segmentum.llm.terms import LETTERS, word_slices
from segmentum.runtime import ship_package

# Frequencies are parts of SCALE, worked out in two steps so that counts up to 10^13 fit 64 bits.
SCALE = 10**9
LESS_DOCUMENTS = 3
# Distinct terms that a task counts before it passes them on.
MOST_TERMS = 1_000_000
# Terms of a language in one array; larger vocabularies are dealt into several by hash.
BLOCK = 1 << 17
# Terms that are looked up together.
STRIDE = 256

_PRICES = "lang string, a string, b string, ab long, ba long, n long"


def frequency(count, total):
    """1 + floor(SCALE * (count + 1) / total), for numbers and arrays."""
    whole, rest = np.divmod((count + 1) * 10**4, total)
    return 1 + whole * 10**5 + rest * 10**5 // total


def _frequency_sql(count: str, total: str) -> str:
    return (f"1 + (({count} + 1) * 10000L div {total}) * 100000L"
            f" + ((({count} + 1) * 10000L % {total}) * 100000L div {total})")


def _divergence(p, q):
    return (p - q) * (p - q) // q


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every term and texts with it, by language and source; an empty term for each of these."""
    words, texts = defaultdict(Counter), defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in words.items():
            names = [b"", *terms]
            columns = [[lang] * len(names), [source] * len(names), names, [0, *terms.values()],
                       [0, *map(texts[lang, source].__getitem__, terms)]]
            types = [pa.string()] * 3 + [pa.int64()] * 2
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)),
                                             ["lang", "source", "term", "n", "texts"])
        words.clear(), texts.clear()

    for batch in batches:
        for lang, source, text in zip(*batch.columns):
            group, seen = (lang.as_py(), source.as_py()), set()
            own = words[group]
            for part in word_slices(text.as_py(), LETTERS):
                own.update(part)
                seen.update(part)
            texts[group].update(seen)
            if sum(map(len, words.values())) > MOST_TERMS:
                yield from counted()
    yield from counted()


def _pack(table: pa.Table) -> pa.Table:
    """One source's terms as a sorted array of numbers and their counts, compressed."""
    table = table.sort_by("id")
    steps = np.diff(table["id"].to_numpy(), prepend=0)
    data = zstandard.compress(np.concatenate([steps, table["n"].to_numpy()]).tobytes())
    return pa.table([table[name][:1] for name in ("lang", "source", "block")] + [pa.array([data])],
                    ["lang", "source", "block", "terms"])


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    steps, counts = np.frombuffer(zstandard.decompress(table["terms"][0].as_py()), np.int64).reshape(2, -1)
    return np.cumsum(steps), counts


def gallop(few: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Where each of the sorted ``few`` belongs in the sorted ``many``.

    Every stride begins where the last one ended and doubles its reach until it is far enough.
    """
    found, low = np.empty(len(few), np.intp), 0
    for at in range(0, len(few), STRIDE):
        part, reach = few[at:at + STRIDE], STRIDE
        while low + reach < len(many) and many[low + reach] < part[-1]:
            reach *= 2
        found[at:at + STRIDE] = low + np.searchsorted(many[low:low + reach + 1], part)
        low = found[at + len(part) - 1]
    return found


def merged_prices(a: tuple, b: tuple, total_a: int, total_b: int) -> tuple[int, int, int]:
    """Divergence of a from b and of b from a over the terms that either has, and their number."""
    (few, few_counts), (many, many_counts) = (a, b) if len(a[0]) <= len(b[0]) else (b, a)
    place = gallop(few, many)
    both = np.zeros(len(few), bool)
    inside = place < len(many)
    both[inside] = many[place[inside]] == few[inside]
    alone = np.ones(len(many), bool)
    alone[place[both]] = False
    none = np.zeros(alone.sum(), np.int64)
    # Terms of the shorter array, with their counts in the longer one, then those of the longer one alone.
    shared = np.zeros(len(few), np.int64)
    shared[both] = many_counts[place[both]]
    left, right = np.concatenate([few_counts, none]), np.concatenate([shared, many_counts[alone]])
    if len(a[0]) > len(b[0]):
        left, right = right, left
    p, q = frequency(left, total_a), frequency(right, total_b)
    return int(_divergence(p, q).sum()), int(_divergence(q, p).sum()), len(p)


def _price(key: tuple, a: pa.Table, b: pa.Table) -> pa.Table:
    """Prices of one pair of sources in one block of terms; both tables name the pair and its totals."""
    pair = (a if len(a) else b).slice(0, 1)
    prices = merged_prices(_unpack(a), _unpack(b), pair["total_a"][0].as_py(), pair["total_b"][0].as_py())
    return pa.table([*(pair[name] for name in ("lang", "a", "b")), *([price] for price in prices)],
                    ["lang", "a", "b", "ab", "ba", "n"])


def _kept_terms(docs: DataFrame, lang: str, source: str, text: str) -> DataFrame:
    """Counts ``n`` of the terms of each language and source, with the language's count and a number per term."""
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
              for c, n in ((lang, "lang"), (source, "source"), (text, "text"))]
    term = Window.partitionBy("lang", "term")
    counts = docs.select(*filled).mapInArrow(_count, "lang string, source string, term string, n long, texts long")
    return stored(counts.repartition("lang", "term").groupBy("lang", "source", "term")
                  .agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
                  .withColumn("at", F.monotonically_increasing_id())
                  .select("lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"),
                          F.sum("texts").over(term).alias("texts"), "at", F.min("at").over(term).alias("id"))
                  .where((F.col("texts") >= LESS_DOCUMENTS) | (F.col("term") == "")), "source_terms")


def source_divergence(docs: DataFrame, top: int = 200, lang: str = "lang", source: str = "source",
                      text: str = "text") -> DataFrame:
    """Divergence of every source from each other one of its language, and the terms that set it apart.

    Terms are runs of letters, A-Z taken as a-z; a language keeps those in at least
    LESS_DOCUMENTS of its texts. Null languages, sources and texts count as empty ones.
    Rows of ``part`` ``pair`` have another source as ``item`` and the divergence from it as
    ``value``, 0 where the language keeps no term. Rows of ``part`` ``term`` have a term that
    the source uses more often than its language, and that term's share of the divergence
    from the language; only the first ``top``. ``rank`` counts from 1 in each part, by value,
    then by item. A source without texts with terms takes part like any other.
    """
    ship_package(docs.sparkSession)
    kept = _kept_terms(docs, lang, source, text)
    terms = kept.where("term <> ''")
    vocabulary = terms.where("at = id").groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("lang_n").alias("lang_n"))
    sources = stored(kept.groupBy("lang", "source").agg(F.sum("n").alias("n")).join(vocabulary, "lang", "left")
                     .selectExpr("lang", "source", "coalesce(v, 0) v", "n + coalesce(v, 0) total", "lang_n + v lang_total"),
                     "source_totals")

    priced = (terms.join(sources, ["lang", "source"])
              .selectExpr("lang", "source", "term item", f"{_frequency_sql('n', 'total')} p",
                          f"{_frequency_sql('lang_n', 'lang_total')} q")
              .where("p > q").selectExpr("lang", "source", "'term' part", "item", "(p - q) * (p - q) div q value"))

    blocks = 1 + (sources.agg(F.max("v")).first()[0] or 0) // BLOCK
    packed = stored(terms.select("lang", "source", "id", "n", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
                    .groupBy("lang", "source", "block")
                    .applyInArrow(_pack, "lang string, source string, block long, terms binary"), "source_arrays")
    pairs = stored(sources.selectExpr("lang", "source a", "total total_a", "v")
                   .join(sources.selectExpr("lang", "source b", "total total_b"), "lang").where("a < b"), "source_pairs")

    def side(name: str):
        columns = ["lang", "a", "b", "block", "total_a", "total_b", "terms"]
        return (packed.withColumnRenamed("source", name).join(pairs, ["lang", name]).select(columns)
                .toDF(*columns)  # columns of its own, since the other side reads the same tables
                .groupBy("lang", "a", "b", "block"))

    found = (side("a").cogroup(side("b")).applyInArrow(_price, _PRICES)
             .groupBy("lang", "a", "b").agg(*(F.sum(c).alias(c) for c in ("ab", "ba", "n"))))
    absent = [_frequency_sql("0L", f"greatest({total}, 1L)") for total in ("total_a", "total_b")]
    whole = (pairs.join(found, ["lang", "a", "b"], "left")
             .selectExpr("lang", "a", "b", "coalesce(ab, 0) ab", "coalesce(ba, 0) ba", "v - coalesce(n, 0) rest",
                         f"{absent[0]} p", f"{absent[1]} q")
             .select("lang", F.explode(F.expr(
                 "array(struct(a source, b item, ab + rest * ((p - q) * (p - q) div q) value),"
                 " struct(b source, a item, ba + rest * ((p - q) * (p - q) div p) value))")).alias("one"))
             .selectExpr("lang", "one.source", "'pair' part", "one.item", "one.value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (whole.withColumn("rank", rank)
            .unionByName(priced.withColumn("rank", rank).where(F.col("rank") <= top)))
