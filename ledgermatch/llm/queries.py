"""Ready-made runs of the text operators over the tables in a folder.

Each takes the session and a folder that holds ``documents`` and, where needed,
``labels``, ``benchmark`` and ``embeddings``, and returns a small report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.context_tree import score_documents
from ledgermatch.llm.decontaminate import find_passages
from ledgermatch.llm.filter_audit import audit_filters
from ledgermatch.llm.license_scan import N_NAMES, NOTICES, scan_licenses
from ledgermatch.llm.line_dedup import drop_shared_lines
from ledgermatch.llm.mixing import mix_sources
from ledgermatch.llm.nearest import search
from ledgermatch.llm.ngram_join import similar_documents
from ledgermatch.llm.quality_classifier import score_quality
from ledgermatch.llm.quality_rules import COUNTS, apply_quality_rules
from ledgermatch.llm.text import bucket_of
from ledgermatch.llm.token_store import write_tokens
from ledgermatch.llm.toxicity import score_toxicity
from ledgermatch.sources.tables import read_table, table_glob

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def rate_by_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the base rules and the cutoffs learned for their language."""
    rated = apply_quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    rules = F.col("quality_rules")
    return rated.select(
        "doc_id", *(rules[c].alias(c) for c in (*COUNTS, "base_failed", "kept", "level", "rejected_at"))
    )


def store_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes all documents, then reads every one back through the index."""
    return token_report(read_table(spark, data_dir, "documents"))


def token_report(documents: DataFrame) -> DataFrame:
    store = write_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID)
    return store.read(store.keys()).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "copy")


def draw_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn for a mixture in which small sources repeat up to twice."""
    return mix_sources(read_table(spark, data_dir, "documents")).select("doc_id", "source", "epoch", "block_order")


def score_by_context_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents; a tenth is held out from training."""
    held_out = bucket_of("doc_id", 10) == 0
    scored = score_documents(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses, and a hash of what is left."""
    kept = drop_shared_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in each document."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    matches = F.col("licenses.matches")
    labels = F.array(*(F.lit(label) for label, _, _ in NOTICES))
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: F.get(labels, x["notice"])))), ",")
    names = F.filter(matches, lambda x: x["notice"] < N_NAMES)
    starts = F.transform(F.col("names"), lambda x: x["start"])
    return scanned.select("doc_id", "licenses.n_words", matches.alias("matches"), names.alias("names")).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        joined(F.col("names")).alias("base_labels"),
        joined(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda x: x["score"])), F.lit(0.0)).alias("score"),
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and where."""
    return find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar texts that each document belongs to."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a fifth of the labels is held out from training."""
    held_out = bucket_of("doc_id", 5) == 0
    scored = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return _predicted(scored.select("doc_id", held_out.alias("held_out"), "score"))


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents; a third of the labels is held out from training."""
    held_out = bucket_of("doc_id", 3) == 1
    scored = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return _predicted(scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score")))


def search_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows closest to every fiftieth row of ``embeddings``."""
    return search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def audit_document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order."""
    return audit_filters(spark, table_glob(data_dir, "documents"), read_table(spark, data_dir, "labels"))


def _predicted(scored: DataFrame) -> DataFrame:
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
