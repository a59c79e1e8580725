"""The corpus pipeline and its stages, with repeated and missing doc_ids."""

import os
import random

import pytest

import corpus_pipeline
from tablero.llm import stages
from tablero.llm.staging import staged
from tablero.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(9)
    item = " ".join(f"q{i}" for i in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    text = lambda: " ".join(rng.choices([f"w{i}" for i in range(400)], k=120))
    copied = text()
    rows = [(1, copied), (1, copied), (None, copied), (2, text()), (2, text()), (None, text()), (None, text() + " " + item), (3, text()), (3, text() + " " + item)]
    spark.createDataFrame([(*r, "en", "s", 1) for r in rows], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{path}/documents.parquet")
    return path


def test_one_row_of_each_group_stays(spark, folder):
    docs = read_table(spark, folder, "documents")
    out = stages.one_of_each_group(spark, docs, folder)
    assert out.columns == docs.columns
    assert sorted((r.doc_id or 0 for r in out.collect())) == [0, 0, 1, 2, 2, 3, 3]


def test_only_rows_with_benchmark_items_go(spark, folder):
    docs = read_table(spark, folder, "documents")
    out = stages.without_benchmark_items(spark, docs, folder)
    assert out.columns == docs.columns
    assert sorted((r.doc_id or 0 for r in out.collect())) == [0, 0, 1, 1, 2, 2, 3]


def test_pipeline_packs_what_its_stages_keep(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = staged(stage(spark, docs, folder))
        assert kept.columns == docs.columns, name
        assert 0 < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in docs.collect()}
    assert all(len(r.ids) == r.length <= 1024 for r in packed)
