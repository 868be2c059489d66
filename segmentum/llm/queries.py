"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

They return digests (counts, checksums, positions) beside the documents' ids, so that
two runs, or two ways to compute the same, can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentum.llm import (bpe, decontamination, divergence, fingerprints, language_id, merkle, mixing, near_copies,
                           quality_rules, secret_scan, shards, token_files, url_filters)
from segmentum.llm.words import tokenizer_definition
from segmentum.llm.tables import read_corpus
from segmentum.runtime import run_folder

SHARDS = 24
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited copy and the next document."""
    return fingerprints.compare_neighbours(read_corpus(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents: counts by kind and their positions."""
    found = secret_scan.find_secrets(read_corpus(spark, root, "documents"), run_folder(spark, "secret_ledger"))
    base = [rule.kind for rule in secret_scan.BASE_RULES]

    def written(secrets):
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(of, base),
                        F.sha2(written(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources by weights 1, 2, 3 takes of every document."""
    return mixing.mix_sizes(read_corpus(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by URL rules and its host's path templates, labelled by the pages' words."""
    return url_filters.judge_urls(read_corpus(spark, root, "pages"), URL_RULES,
                                  bad=url_filters.suspect_content(F.col("html")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in 24 shards of nearly equal bytes."""
    placed = shards.assign_shards(read_corpus(spark, root, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    found = near_copies.near_copies(read_corpus(spark, root, "documents"), words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    verdict = quality_rules.quality_udf(spark)
    return (read_corpus(spark, root, "documents").select("doc_id", verdict("text").alias("verdict"))
            .select("doc_id", "verdict.*"))


def document_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents and decode them again; returns checksums of ids and texts."""
    coded = bpe.round_trip(read_corpus(spark, root, "documents"), tokenizer_definition())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read them back; returns positions and checksums."""
    files = token_files.write_token_files(read_corpus(spark, root, "documents"), run_folder(spark, "tokens"),
                                          tokenizer_definition(), end_id=1)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the texts that are not held out."""
    docs = read_corpus(spark, root, "documents")
    network = language_id.train_network(language_id.training_sample(docs.where(~language_id.held_out(F.col("doc_id")))))
    label = language_id.language_udf(docs, network)
    return (docs.select("doc_id", language_id.held_out(F.col("doc_id")).alias("held_out"), label("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How far each source of a language differs from the others, and by which terms."""
    return divergence.source_divergence(read_corpus(spark, root, "documents"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which."""
    found = decontamination.find_leaks(read_corpus(spark, root, "documents").select("doc_id", "text"),
                                       read_corpus(spark, root, "benchmark"))
    return found.select("doc_id", "leaks.n_words", "leaks.n_hit", F.size("leaks.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
                        (F.col("leaks.n_hit") > 0).alias("contaminated"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle proof for every document, tried on a seventh of them with a changed length."""
    def leaf(n_chars):
        return merkle.leaf_digest("doc_id", "source", "lang", n_chars, "text")

    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, leaf(F.col("n_chars") + 1))
    leaves = read_corpus(spark, root, "documents").select(
        "doc_id", "lang", leaf("n_chars").alias("leaf"), changed.alias("changed"))
    proven = merkle.with_proofs(leaves, "lang", "doc_id").withColumn(
        "folded_root", merkle.fold(F.coalesce("changed", "leaf"), F.col("proof")))
    siblings = F.array_join(F.transform("proof", lambda step: F.lower(F.hex(step["digest"]))), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
