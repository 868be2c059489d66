"""From raw documents to training tokens, stage by stage.

Every stage takes what the one before it kept: texts that fail the quality rules go, one
document of each group of near copies stays, secrets are blacked out, sources are mixed
to their weights, and what remains is encoded. ``run`` applies all stages to the
documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum.llm import bpe, mixing, near_copies, quality_rules, secret_scan
from segmentum.llm.words import tokenizer_definition
from segmentum.llm.tables import read_corpus, stored
from segmentum.runtime import run_folder


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or do not compress like prose."""
    return docs.where(quality_rules.quality_udf(spark)("text")["kept"])


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return near_copies.drop_near_copies(docs, words=5, percent=80)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows."""
    clean = secret_scan.redact_secrets(docs, run_folder(spark, "secret_ledger"))
    return clean.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source by its weight; documents of scarce sources repeat."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit numbers."""
    ids = bpe.encode_udf(spark, tokenizer_definition())
    return (docs.select("doc_id", "source", ids("text").alias("ids"))
            .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long")))


STAGES = [
    ("quality rules", keep_quality),
    ("near copies", drop_copies),
    ("secrets", redact),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage's result is written and read again."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
