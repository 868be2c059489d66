"""URL filters: fixed rules, and path templates judged by their labelled purity.

The templates of a host form a tree over path segments. Segments with a digit are
variable and become one wildcard; so do branches whose labels do not differ significantly
from those of their siblings. Branches without labels never join labelled ones; where no
sibling has a label, nothing tells them apart and all become one.
A template is rejected when nearly all labelled pages under it are bad; the share
is smoothed, so templates with few labels or none are let through.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentum.llm.tables import stored

# Words that pages of gambling, pornography and spam can hardly avoid.
SUSPECT_WORDS = ("adult", "bet", "bets", "casino", "escort", "jackpot", "poker", "porn", "sex", "slots", "spam", "viagra",
                 "xxx")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Levels of the tree. The last one holds all that remains of a path.
DEPTH = 4
# A branch joins its siblings from this many labels on, if the shares of bad pages
# differ by less than this many standard errors.
LEAST_LABELS, STANDARD_ERRORS = 5, 2.0
# Smoothing: so many pages of even odds are added; reject from this share of bad pages on.
PRIOR_PAGES, REJECT_SHARE = 2.0, 0.9


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and path prefix, like ``example.com/en/``) that fits, else null.

    A rule's host also stands for all subdomains.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain))
                           & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def suspect_content(html: Column, words: tuple[str, ...] = SUSPECT_WORDS) -> Column:
    """Whether a page has one of ``words`` as a whole word, in any case; null for a page without content."""
    return html.rlike(rf"(?i)(?<![A-Za-z])({'|'.join(words)})(?![A-Za-z])")


def rejected_templates(pages: DataFrame) -> DataFrame:
    """Add ``template`` and ``rejected`` to rows with ``host``, ``path`` and ``bad`` (null: no label)."""
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    rows = pages.withColumn("template", F.lit(""))
    labels = [F.count("bad").alias("labels"), F.sum(F.col("bad").cast("long")).alias("bad_pages")]
    for level in range(DEPTH):
        segment = F.get(segments, F.lit(level))
        if level == DEPTH - 1:
            rest = F.slice(segments, level + 1, F.greatest(F.size(segments) - level, F.lit(0)))
            segment = F.when(F.size(segments) > level, F.array_join(rest, "/"))
        rows = rows.withColumn("segment", F.when(segment.rlike("[0-9]"), "*").otherwise(segment))
        branches = rows.groupBy("host", "template", "segment").agg(*labels)
        branches = branches.select("host", "template", "segment", "labels",
                                   F.coalesce("bad_pages", F.lit(0)).alias("bad_pages"))
        joints = branches.groupBy("host", "template").agg(
            F.count("segment").alias("width"), F.sum("labels").alias("all_labels"),
            F.sum("bad_pages").alias("all_bad"))
        named = (branches.join(joints, ["host", "template"])
                 .select("host", "template", "segment", wildcard().alias("wildcard")))
        # Segments of one joint are many, so only the exceptions from "stays" travel on.
        variable = (named.where("wildcard is not null")
                    .select(F.col("host").alias("h"), F.col("template").alias("t"),
                            F.col("segment").alias("s"), "wildcard"))
        step = F.when(F.col("segment").isNull(), "").otherwise(
            F.concat(F.lit("/"), F.coalesce("wildcard", "segment")))
        rows = (rows.join(variable, (F.col("host") == F.col("h")) & (F.col("template") == F.col("t"))
                          & (F.col("segment") == F.col("s")), "left")
                .withColumn("template", F.concat("template", step))
                .drop("segment", "h", "t", "s", "wildcard"))
        rows = stored(rows, "url_templates")
    share = ((F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)) + PRIOR_PAGES / 2)
             / (F.count("bad") + PRIOR_PAGES))
    rejects = (rows.groupBy("host", "template").agg(share.alias("share"))
               .where(F.col("share") >= REJECT_SHARE)
               .select(F.col("host").alias("h"), F.col("template").alias("t")))
    return (rows.join(rejects, (F.col("host") == F.col("h")) & (F.col("template") == F.col("t")), "left")
            .withColumn("rejected", F.col("h").isNotNull()).drop("h", "t"))


def wildcard() -> Column:
    """The wildcard that a branch becomes part of; null if it keeps its name.

    Segments with a digit have one of their own, ``#``, where siblings have labels that
    do not speak for them.
    """
    rest, rest_bad = F.col("all_labels") - F.col("labels"), F.col("all_bad") - F.col("bad_pages")
    pooled = F.col("all_bad") / F.col("all_labels")
    error = F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / F.col("labels") + F.lit(1.0) / rest))
    differs = F.abs(F.col("bad_pages") / F.col("labels") - rest_bad / rest) > STANDARD_ERRORS * error
    alike = F.when((F.col("labels") >= LEAST_LABELS) & (rest >= LEAST_LABELS), ~differs)
    alike = ((F.col("width") > 1) & (F.col("all_labels") == 0)) | F.coalesce(alike, F.lit(False))
    return F.when(F.col("segment").isNotNull() & alike, "*").when(
        (F.col("segment") == "*") & (rest > 0), "#")


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id",
               url: str = "url", bad: Column | None = None) -> DataFrame:
    """Allow or block every page by its URL.

    ``rules`` maps rules to ``allow`` or ``block``; the longest that fits decides. Other
    pages are judged by their host's path templates. ``bad`` labels pages (true, false
    or null); without it the pages that rules decide are the labels.
    Returns ``key``, ``host``, ``path``, ``rule`` (or null), ``verdict`` and ``template``.
    A null url, or one without ``://``, has an empty host and path and is allowed.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    parts = pages.select(F.col(key), host.alias("host"), path.alias("path"),
                         (F.lit(None).cast("boolean") if bad is None else bad).alias("bad"))
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = reduce(lambda other, rule: F.when(F.col("rule") == rule, rules[rule]).otherwise(other),
                   rules, F.lit(None).cast("string"))
    parts = parts.withColumn("ruled", ruled)
    if bad is None:
        parts = parts.withColumn("bad", F.col("ruled") == "block")
    judged = rejected_templates(stored(parts, "url_parts"))  # labels may come from long texts
    own = F.when(F.col("rejected") & (F.col("host") != ""), "block").otherwise("allow")
    return judged.select(key, "host", "path", "rule",
                         F.coalesce("ruled", own).alias("verdict"), "template")
