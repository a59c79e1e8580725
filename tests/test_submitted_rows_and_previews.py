"""Submitted inserts and updates, previews of KPI columns, storage figures and approximate profiles."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import duck_rows
from tablero.operators.profile import column_profile
from tablero.queries import edit_reports, profile_reports

SALES_DDL = "venta_id long, fecha date, producto string, vendedor string, cantidad int, precio_unitario decimal(10,2), canal string"
CHANGES_DDL = "change_id long, venta_id long, operacion string, cambios map<string,string>, usuario string, enviado_en timestamp_ntz"


@pytest.fixture
def submit(spark, tmp_dir):
    """Writes made-up sales and the given changes, and returns their folder."""

    def write(changes):
        sales = [(i, None, f"p{i}", "ana", i, Decimal("1.00"), "web") for i in (1, 1, 2, 3)]
        folder = f"{tmp_dir}/{len(os.listdir(tmp_dir))}"
        spark.createDataFrame(sales, SALES_DDL).write.parquet(f"{folder}/ventas_diarias.parquet")
        spark.createDataFrame([(*c, "eva", dt.datetime(2024, 1, 1, 0, i)) for i, c in enumerate(changes)], CHANGES_DDL).write.parquet(
            f"{folder}/change_sets.parquet")
        return folder

    return write


def test_inserts_are_appended_all_or_nothing(spark, submit):
    changes = [(1, None, " INSERT", {"producto": "té", "cantidad": " 3 ", "fecha": "2024-02-03", "precio_unitario": "2.50", "color": "x"}),
               (2, None, "insert", {"color": "x"}), (3, None, "insert", {"vendedor": None}), (4, 1, "update", {"cantidad": "x"})]
    rows = edit_reports.appended_sales(spark, submit(changes)).collect()
    assert sorted(tuple(r) for r in rows) == [(1, dt.date(2024, 2, 3), "té", None, 3, Decimal("2.50"), None), (3, *[None] * 6)]
    assert edit_reports.appended_sales(spark, submit(changes + [(5, None, "insert", {"cantidad": "abc"})])).count() == 0


def test_updates_are_counted(spark, submit):
    changes = [(1, 1, "update", {"cantidad": "5"}), (2, 99, "UPDATE ", {"cantidad": "5"}), (3, 2, "update", {"cantidad": "abc"}),
               (4, 3, "update", {"color": "x"}), (5, 1, "update", {"canal": None}), (6, 2, "delete", {})]
    assert [tuple(r) for r in edit_reports.update_counts(spark, submit(changes)).collect()] == [(3, 2, 2)]


def test_storage_figures(spark, sf001):
    tables = profile_reports.CATALOG_TABLES
    n_rows = duck_rows(sf001, "SELECT " + " + ".join(f"(SELECT COUNT(*) FROM {t})" for t in tables))[0][0]
    n_bytes = sum(os.path.getsize(f"{sf001}/{t}.parquet") for t in tables)
    assert [tuple(r) for r in profile_reports.catalog_storage_stats(spark, sf001).collect()] == [("catalog", len(tables), n_rows, n_bytes)]


def test_approximate_profile_is_close(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/ventas_diarias.parquet")
    close, exact = ({r.column_name: r for r in column_profile(sales, approx=a).collect()} for a in (True, False))
    for name, r in exact.items():
        assert (close[name].n_rows, close[name].non_null) == (r.n_rows, r.non_null)
        assert abs(close[name].distinct_count - r.distinct_count) <= 0.1 * r.distinct_count
