"""Tasks whose size doesn't follow the size of the files they read."""

import datetime as dt
from tablero.operators.versions import current_versions
from tablero.plans import jobs
from tablero.session import new_run_dir
from tablero.sources.storage import TableStore


def plan(df):
    return df._jdf.queryExecution().toString()


def csv_files(spark, n):
    """Small CSV files, made up for the test."""
    rows = [(i, "d", f"f{i}.csv", "csv", bytearray(f"a,b\n{i},x\n".encode())) for i in range(n)]
    return spark.createDataFrame(rows, "file_id long, dataset string, file_name string, formato string, contenido binary")


def test_versions_are_not_sorted_before_they_are_spread(spark, tmp_dir):
    spark.range(9).selectExpr("id % 3 AS k", "id AS at", "cast(id AS string) AS name").write.parquet(f"{tmp_dir}/t")
    current = current_versions(spark.read.parquet(f"{tmp_dir}/t"), "k", "at")
    assert sorted(map(tuple, current.collect())) == [(0, 6, "6"), (1, 7, "7"), (2, 8, "8")]
    physical = plan(spark.read.parquet(f"{tmp_dir}/t").transform(current_versions, "k", "at")).split("== Physical Plan ==")[1]
    assert "Sort" not in physical.rsplit("Exchange", 1)[1]


def test_ingest_reports_from_stored_results(spark):
    found = jobs.ingest_uploads(csv_files(spark, 3), TableStore(spark, new_run_dir(spark, "ingest-test")))
    assert found.summary.count() == 3 and all("/upload_summary/" in f for f in found.summary.inputFiles())
