"""Appends, uploads as tables, dumps with odd names and charts that fail while running."""

from __future__ import annotations

import pytest

from tablero.operators import profile
from tablero.operators.sql import dataset_sql
from tablero.plans import dashboard, jobs
from tablero.queries import dashboard_reports
from tablero.session import new_run_dir
from tablero.sources.storage import TableStore


def test_append_writes_only_the_new_rows(spark):
    store = TableStore(spark, new_run_dir(spark, "append"))
    store.replace(spark.range(100).selectExpr("id", "'a' AS name"), "t")
    added = store.append(spark.range(100, 103).selectExpr("cast(id AS int) AS id", "1.5 AS extra"), "t")
    assert spark.read.parquet(added).count() == 3
    rows = {r["id"]: r for r in store.read("t").collect()}
    assert sorted(rows) == list(range(103)) and rows[101]["name"] is None and rows[5]["extra"] is None
    store.append_new(spark.range(95, 105).selectExpr("id"), "t", ["id"])
    assert store.read("t").count() == 105
    store.replace(store.read("t").where("id < 10"), "t")
    assert store.read("t").count() == 10


def test_an_upload_can_be_queried_and_profiled_by_name(spark):
    files = spark.createDataFrame(
        [(1, "tienda", "ventas.csv", "csv", bytearray(b"mes,total neto\nene,3\nfeb,4\nfeb,\n")),
         (2, "tienda", "rota.sql", "sql", bytearray(b"CREATE TABLE t (a TEXT); INSERT INTO t VALUES ('x);")),
         (3, "otra", "nota.sql", "sql", bytearray(b"hola, esto no es una copia"))],
        "file_id long, dataset string, file_name string, formato string, contenido binary")
    store = TableStore(spark, new_run_dir(spark, "uploads"))
    jobs.ingest_uploads(files, store)
    tables = jobs.uploaded_tables(store, "tienda")
    assert list(tables) == ["ventas"] and dict(tables["ventas"].dtypes)["total neto"] == "bigint"
    got = dataset_sql(spark, tables, "SELECT mes, sum(`total neto`) AS s FROM ventas GROUP BY mes ORDER BY mes")
    assert [tuple(r) for r in got.collect()] == [("ene", 3), ("feb", 4)]
    assert profile.column_profile(tables["ventas"]).count() == 3
    assert {r["file_id"] for r in store.read("upload_quarantine").collect()} == {2, 3}


def test_a_chart_that_fails_while_running_stops_no_other_and_is_not_saved(spark):
    tables = {"v": spark.createDataFrame([("a", "1"), ("b", "x")], "k string, n string")}
    failing = "SELECT k, CAST(n AS INT) FROM v"
    saved = spark.createDataFrame([(1, failing, True), (2, "SELECT k, 2 FROM v ORDER BY k", True)],
                                  "chart_id long, consulta_sql string, activo boolean")
    fresh = dashboard.refresh_charts(spark, saved, tables)
    assert sorted((r["chart_id"], r["status"]) for r in fresh.collect()) == [(1, "failed"), (2, "ok"), (2, "ok")]
    before = spark.createDataFrame([(1, "ok", 1, "a", 7.0)], dashboard.REFRESH_SCHEMA)
    assert dashboard.series_to_store(fresh, before).where("chart_id = 1").first()["value"] == 7.0
    store = TableStore(spark, new_run_dir(spark, "chart"))
    assert dashboard_reports.save_sql_chart(spark, tables, failing, "t", "bar", store).count() == 0
    assert store.names() == []
