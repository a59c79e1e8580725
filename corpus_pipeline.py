"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, folder)`` and works on all documents that the one before it
kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablero.llm import stages
from tablero.llm.staging import staged
from tablero.sources.tables import read_table

STAGES = [
    ("quality classifier", stages.good_quality),
    ("line dedup", stages.unrepeated_lines),
    ("near-duplicate removal", stages.one_of_each_group),
    ("benchmark decontamination", stages.without_benchmark_items),
    ("packing", stages.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``, writing each one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
