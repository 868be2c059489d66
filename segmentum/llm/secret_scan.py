"""Secret scans with an incremental ledger of text versions.

Every version of a text is a blob, addressed by its SHA-256. The ledger records which
rule versions have scanned which blobs and what they found. A run scans only pairs
that the ledger lacks and joins the findings back to every path that holds the text,
so copies, renames and unchanged texts cost no second scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentum.llm.tables import sent_if_small, stored


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` are secrets if their ``group`` has ``least`` characters or more.

    Raise ``version`` with every change; the ledger then scans all texts again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# A private key from its first line to its last. Where the last line is missing, the key
# ends with its lines of base64, of which only the final one may be short.
RULES = (*BASE_RULES, Rule(
    "pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
           r"(?:(?:[^-]|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
           r"|(?:(?:[\x20\x09-\x0D]|\\[nr])++(?:(?:Proc-Type|DEK-Info):[^\n\\]*+|[A-Za-z0-9+/=]{24,}+))++"
           r"(?:(?:\r?\n|\\n)[A-Za-z0-9+/=]{1,23}+(?![^\r\n\\]))?)?", version=2))

SCANNED = "blob string, rules array<string>"
FINDINGS = "blob string, rule string, spans array<struct<start: int, end: int>>"


def blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def rule_pieces(rule: Rule) -> Column:
    """Lengths of every match of a rule in ``text`` and of the text before it; null without a match."""
    parts = F.arrays_zip(F.split("text", rule.pattern),
                         F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)),
                         F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)))
    pieces = F.transform(parts, lambda x: F.struct(
        F.length(x["0"]).alias("gap"), F.length(x["1"]).alias("size"),
        (F.length(x["2"]) >= rule.least).alias("secret")))
    return F.when(F.array_contains("todo", rule.name) & F.col("text").rlike(rule.pattern),
                  F.struct(F.lit(rule.name).alias("rule"), pieces.alias("pieces")))


def scan_texts(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Run the rules named in ``todo`` over ``text``; returns rows like FINDINGS.

    Matches are leftmost and do not overlap. Spans count code points, the end excluded:
    running sums over a text's matches and the pieces between them.
    """
    upto = Window.partitionBy("blob", "rule").orderBy("at")
    span = F.struct((F.col("end") - F.col("size")).alias("start"), F.col("end"))
    return (texts.select("blob", F.explode(F.array_compact(F.array(*map(rule_pieces, rules)))).alias("found"))
            .select("blob", "found.rule", F.posexplode("found.pieces").alias("at", "piece"))
            .select("blob", "rule", "at", "piece.*").where(F.col("size").isNotNull())
            .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(upto).cast("int"))
            .where("secret")
            .groupBy("blob", "rule").agg(F.array_sort(F.collect_list(span)).alias("spans")))


def update_ledger(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES,
                  text: str = "text") -> None:
    """Scan what the ledger lacks for the texts of ``docs``.

    Findings are written before the note that they are complete: a run that breaks off
    scans the same texts again, and readers drop the repeated findings.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], SCANNED).write.mode("append").parquet(f"{ledger}/scanned")
    seen = (spark.read.schema(SCANNED).parquet(f"{ledger}/scanned")
            .groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("done")))
    versions = docs.select(blob_id(F.col(text)).alias("blob"), F.col(text).alias("text"))
    # Copies meet in their own partition first, so a text with many copies is sent few times.
    unseen = versions.groupBy("blob").agg(F.any_value("text").alias("text"))
    names = F.lit([rule.name for rule in rules])
    todo = F.when(F.col("done").isNull(), names).otherwise(F.array_except(names, "done"))
    new = unseen.join(seen, "blob", "left").withColumn("todo", todo).where(F.size("todo") > 0)
    scan_texts(new, rules).write.mode("append").parquet(f"{ledger}/findings")
    (versions.select("blob").distinct().join(seen, "blob", "left")
     .select("blob", todo.alias("rules")).where(F.size("rules") > 0)
     .write.mode("append").parquet(f"{ledger}/scanned"))


def ledger_findings(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob`` and ``secrets`` (kind, start and end, by start and then in the rules' order) of every text with secrets."""
    kinds = F.lit([rule.kind for rule in rules])
    found = (docs.sparkSession.read.schema(FINDINGS).parquet(f"{ledger}/findings")
             .where(F.col("rule").isin([rule.name for rule in rules])).dropDuplicates(["blob", "rule"]))
    order = F.array_position(kinds, F.split("rule", ":")[0]).cast("int")
    spans = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), order.alias("order"),
                                                    s["end"].alias("end")))
    merged = F.array_sort(F.flatten(F.collect_list(spans)))
    return (found.groupBy("blob").agg(merged.alias("spans"))
            .select("blob", F.transform("spans", lambda s: F.struct(
                F.element_at(kinds, s["order"]).alias("kind"), s["start"].alias("start"),
                s["end"].alias("end"))).alias("secrets")))


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``blob`` and ``secrets`` (an array, empty without findings) of every row.

    A null text counts as empty. Repeated rows and copies get the same findings.
    """
    update_ledger(docs, ledger, rules, text)
    paths = stored(docs.select(key, blob_id(F.col(text)).alias("blob")), "secret_paths")
    found = stored(ledger_findings(docs, ledger, rules), "secret_findings")
    none = F.array().cast("array<struct<kind: string, start: int, end: int>>")
    return paths.join(found, "blob", "left").select(
        key, "blob", F.coalesce("secrets", none).alias("secrets"))


def redact_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES,
                   text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; other columns and rows stay."""
    update_ledger(docs, ledger, rules, text)
    found = stored(ledger_findings(docs, ledger, rules)
                   .select(F.struct("blob", "secrets").alias("_found")), "secret_findings")

    def joined(done: Column, span: Column) -> Column:
        """Merge a span into the one before it if they overlap."""
        last = F.element_at(done, -1)
        grown = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when(F.size(done) == 0, F.array(span))
                .when(span["start"] < F.get(done, F.size(done) - 1)["end"],
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(grown)))
                .otherwise(F.concat(done, F.array(span))))

    spans = F.transform("_found.secrets", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    regions = F.aggregate(spans, F.array().cast("array<struct<start: int, end: int>>"), joined)
    # From the last region to the first, so that earlier positions stay valid.
    clean = F.aggregate(F.reverse(regions), F.col(text), lambda body, s: F.overlay(
        body, F.lit(mark), s["start"] + 1, s["end"] - s["start"]))
    redacted = F.when(F.col("_found").isNull(), F.col(text)).otherwise(clean)
    return (docs.join(sent_if_small(found), blob_id(F.col(text)) == F.col("_found.blob"), "left")
            .select(*[redacted.alias(c) if c == text else F.col(c) for c in docs.columns]))
