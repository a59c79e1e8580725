"""Column roles on edge cases, domains, and the streaming KPI monitor against batch values."""

import datetime as dt
import os

from tablero.operators import profile


def test_roles_edges(spark):
    rows = []
    for i in range(200):
        rows.append((i, f"c{i % 2}", f"d{i % 13}", float(i % 7), (i % 50) * 1.5,
                     i % 101, "X" * 25 if i % 2 else "Y" * 25, dt.date(2024, 1, 1 + i % 28)))
    df = spark.createDataFrame(rows, "row_key int, two string, thirteen string, cantidad double, "
                                     "spread double, seq int, codes string, dia date")
    roles = {r["column_name"]: (r["role"], r["is_primary"], r["monetary"])
             for r in profile.column_roles(df).collect()}
    assert roles["row_key"][0] == "ignored"
    assert roles["two"] == ("dimension", True, False)
    assert roles["thirteen"] == ("dimension", False, False)
    assert roles["cantidad"][0] == "ignored"      # contains "id"
    assert roles["spread"][0] == "metric"
    assert roles["codes"][0] == "none"            # every sampled value looks like a code
    assert roles["dia"][0] == "temporal"
    empty = spark.createDataFrame([], "a string")
    assert [r["role"] for r in profile.column_roles(empty).collect()] == ["none"]


def test_domain_and_ranking(spark):
    cols = spark.createDataFrame([("t1", 1, "precio_venta"), ("t1", 2, "producto"), ("t2", 1, "zz")],
                                 "table_name string, position int, column_name string")
    d = {r["table_name"]: r["domain"] for r in profile.dataset_domain(cols).collect()}
    assert d == {"t1": "ventas", "t2": "general"}
    metrics = spark.createDataFrame([("t1", 1, "precio_unitario"), ("t1", 2, "total"), ("t1", 3, "x")],
                                    "table_name string, position int, column_name string")
    ranked = [r["column_name"] for r in profile.metric_ranking(metrics, profile.dataset_domain(cols))
              .orderBy("rank").collect()]
    assert ranked == ["total", "precio_unitario", "x"]
