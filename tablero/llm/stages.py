"""The steps of the corpus pipeline: each takes ``(spark, docs, folder)`` and returns documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.llm import benchmark_leaks, packing, quality_rules, repeated_lines, reports, simhash_groups
from tablero.llm.staging import staged
from tablero.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject; learns from ``labels``."""
    model = quality_rules.quality_model(docs, read_table(spark, folder, "labels"))
    score = model.score(quality_rules.text_statistics(docs["text"]))
    return docs.where(score >= reports.GOOD_QUALITY)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that three or more documents share from all but one of them."""
    kept = repeated_lines.without_repeated_lines(docs).drop("n_lines", "n_dropped")
    if "n_chars" not in docs.columns:
        return kept
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, written once so that it stays the same."""
    return staged(docs.withColumn("__row", F.monotonically_increasing_id()))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the least doc_id, or the first of these.

    Rows are told apart even if they repeat a doc_id or have none.
    """
    rows = _numbered(docs)
    groups = simhash_groups.near_duplicate_groups(rows.select(F.col("__row").alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"]
    kept = groups.select(F.col("doc_id").alias("__row"), "component_id").join(rows.select("__row", "doc_id"), "__row").groupBy(
        "component_id").agg(first.alias("__row")).select("__row")
    return rows.join(kept, "__row", "left_semi").drop("__row")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the rows that hold an item of the ``benchmark`` table or a close variant."""
    rows = _numbered(docs)
    leaks = benchmark_leaks.benchmark_leaks(rows.select(F.col("__row").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return rows.join(leaks.select(F.col("doc_id").alias("__row")).distinct(), "__row", "left_anti").drop("__row")


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024."""
    return packing.packed_pieces(docs, **reports.default_vocabulary())
