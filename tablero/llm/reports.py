"""Ready-made jobs over a folder of corpus tables; each takes ``(spark, folder)``."""

from __future__ import annotations

import json
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm import benchmark_leaks as leaks
from tablero.llm import (
    centroid_clusters,
    filter_audit,
    language_id,
    near_vectors,
    packing,
    quality_rules,
    repeated_lines,
    repeated_passages,
    secret_scan,
    simhash_groups,
    text_likelihood,
)
from tablero.sources.tables import read_table

#: Documents scored below this are of poor quality.
GOOD_QUALITY = 0.3


def _held_out(doc_id: str, parts: int, part: int):
    """Whether a document belongs to the part that models never learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % parts == part


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality by rules learnt from the labelled four fifths."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~_held_out("doc_id", 5, 0))
    model = quality_rules.quality_model(docs, labels)
    scored = docs.select("doc_id", quality_rules.text_statistics(docs["text"]).alias("statistics")).select(
        "doc_id", F.coalesce(_held_out("doc_id", 5, 0), F.lit(False)).alias("held_out"), model.score(F.col("statistics")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item or a close variant of one."""
    return leaks.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    return packing.packed_pieces(read_table(spark, folder, "documents"), **default_vocabulary(), with_ids=False)


def default_vocabulary() -> dict[str, object]:
    """The rank file and special tokens of the byte-level BPE tokeniser in the folder that ``TOKENIZER_DIR`` names."""
    path = Path(os.environ["TOKENIZER_DIR"])
    added = json.loads((path / "byte_bpe_50k.json").read_text())["added_tokens"]
    return {"ranks_file": str(path / "byte_bpe_50k.tiktoken"), "special_tokens": {t["content"]: t["id"] for t in added}}


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of lines, of dropped lines, and a digest of the kept text."""
    kept = repeated_lines.without_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the least doc_id of its near-duplicate group."""
    groups = simhash_groups.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.95."""
    return near_vectors.near_vectors(read_table(spark, folder, "embeddings"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, known forms counted and digested apart."""
    found = secret_scan.document_secrets(read_table(spark, folder, "documents"))
    # The test takes one parameter only: Spark would pass a span's place in the array as a second.
    counts = [F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{name}")
              for k, name in enumerate(secret_scan.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(secret_scan.spans_text(F.col("base")), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("spans")).alias("spans"), "n_live")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, those removed as repeats of earlier passages, and a digest."""
    kept = repeated_passages.without_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a word model learnt from six sevenths of the corpus."""
    held_out = _held_out("doc_id", 7, 2)
    scores = text_likelihood.text_likelihood(read_table(spark, folder, "documents"), F.coalesce(~held_out, F.lit(True)))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def filter_order_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove per language, at every step of each of their orders."""
    return filter_audit.filter_interactions(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster among eight, and how tight the clusters are."""
    return centroid_clusters.centroid_clusters(read_table(spark, folder, "embeddings"))


def detected_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from its text, learnt from two thirds of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_held_out("doc_id", 3, 1), F.lit(False))
    model = language_id.language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), model.language(docs["text"]).alias("found")).select("doc_id", "held_out", "found.*")
