"""Row edits and the alert lifecycle on small hand-made tables."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tablero.operators import edits
from tablero.plans.row_edits import apply_change_set

SALES_DDL = "venta_id bigint, cantidad int, canal string, total decimal(12,2)"
CHANGES_DDL = ("change_id bigint, venta_id bigint, operacion string, cambios map<string,string>, "
               "usuario string, enviado_en timestamp_ntz")


def _ts(h):
    return dt.datetime(2024, 1, 1, h)


def test_change_set(spark):
    sales = spark.createDataFrame([(1, 2, "web", Decimal("10.00")), (1, 2, "web", Decimal("10.00")),
                                   (2, 5, "tienda", Decimal("3.50")), (3, 1, None, None)], SALES_DDL)
    changes = spark.createDataFrame([
        (10, 1, "update", {"cantidad": "7"}, "u", _ts(1)),
        (11, 1, " UPDATE", {"cantidad": "9", "canal": None}, "u", _ts(2)),
        (12, 2, "update", {"color": "rojo"}, "u", _ts(3)),
        (13, 2, "update", {"cantidad": "abc"}, "u", _ts(4)),
        (14, 3, "Delete ", {}, "u", _ts(5)),
        (15, 99, "update", {"canal": "web"}, "u", _ts(6)),
        (16, None, "insert", {"cantidad": "4", "canal": "app"}, "u", _ts(7)),
        (17, None, "insert", {"cantidad": "1"}, "u", _ts(8)),
    ], CHANGES_DDL)
    res = apply_change_set(sales, changes, "venta_id")
    rows = sorted((r["venta_id"], r["cantidad"], r["canal"]) for r in res.table.collect())
    assert rows == [(1, 9, None), (1, 9, None), (2, 5, "tienda"), (4, 4, "app"), (5, 1, None)]
    q = {r["change_id"]: r["reason"] for r in res.quarantine.collect()}
    assert set(q) == {12, 13}
    report = {r["op"]: (r["n_changes"], r["n_rejected"], r["n_rows_matched"])
              for r in res.report.collect()}
    assert report["update"] == (3, 2, 2)
    assert report["delete"] == (1, 0, 1)


def test_last_change_per_cell_wins(spark):
    sales = spark.createDataFrame([(1, 2, "web", Decimal("1.00"))], SALES_DDL)
    ups = spark.createDataFrame([(2, 1, "update", {"canal": "b"}, "u", _ts(2)),
                                 (1, 1, "update", {"canal": "a", "cantidad": "3"}, "u", _ts(1))],
                                CHANGES_DDL)
    out = edits.apply_updates(sales, ups, "venta_id").first()
    assert (out["canal"], out["cantidad"]) == ("b", 3)


def test_row_ids_continue_from_maximum(spark):
    df = spark.createDataFrame([(5, "a"), (None, "b"), (None, "c"), (0, "d")], "row_id bigint, v string")
    out = sorted((r["v"], r["row_id"]) for r in edits.assign_row_ids(df, [F.col("v")]).collect())
    assert out == [("a", 5), ("b", 6), ("c", 7), ("d", 0)]


KPI_DDL = ("kpi_id bigint, nombre string, owner string, table_name string, column_name string, "
           "metric_type string, filter_conditions map<string,string>, is_active boolean")
RULE_DDL = ("rule_id bigint, kpi_id bigint, nombre string, comparison_operator string, "
            "threshold_value decimal(15,2), severity string, is_active boolean, send_email boolean, "
            "email_recipients array<string>, send_in_app boolean")
ALERT_DDL = ("alert_id string, rule_id bigint, triggered_at timestamp_ntz, status string, "
             "current_value decimal(15,2), threshold_value decimal(15,2), message string, "
             "context_data map<string,string>, acknowledged_by string, acknowledged_at timestamp_ntz, "
             "resolved_by string, resolved_at timestamp_ntz")


def _monitor(spark):
    data = spark.createDataFrame([(1, 2, "web", Decimal("10.00")), (2, 3, "web", Decimal("5.01")),
                                  (3, None, "tienda", Decimal("2.00")), (4, 1, None, None)], SALES_DDL)
    kpis = spark.createDataFrame([
        (1, "k1", "ana", "v", "total", "sum", {}, True),
        (2, "k2", "ana", "v", "total", "avg", {"canal": "web"}, False),
        (3, "k3", "bo", "v", "cantidad", "count", {"canal": None}, True),
        (4, "k4", "bo", "v", "canal", "count", {}, True),
        (5, "k5", "bo", "v", "total", "SUM", {}, True),
        (6, "k6", "bo", "nope", "total", "sum", {}, True),
        (7, "k7", "bo", "v", "cantidad", "max", {"canal": "x"}, True),
    ], KPI_DDL)
    rules = spark.createDataFrame([
        (10, 1, "r", "gte", Decimal("17.01"), "critical", True, True, None, True),
        (11, 2, "r", "gt", Decimal("7.50"), "low", True, True, ["a@x", "a@x", "b@x"], False),
        (12, 3, "r", "lt", Decimal("0.00"), "high", True, False, [], True),
        (13, 7, "r", "eq", Decimal("0.00"), "low", True, False, None, False),
        (14, 1, "r", "GT", Decimal("0.00"), "low", True, True, None, True),
        (15, 1, "r", "gt", Decimal("0.00"), "low", False, True, None, True),
    ], RULE_DDL)
    history = spark.createDataFrame([
        ("old-1", 10, _ts(1), "acknowledged", Decimal("1.00"), Decimal("17.01"), "m", {}, "bo",
         _ts(2), None, None),
        ("old-2", 11, _ts(1), "resolved", Decimal("1.00"), Decimal("7.50"), "m", {}, None, None,
         "bo", _ts(3)),
    ], ALERT_DDL)
    return data, kpis, rules, history
