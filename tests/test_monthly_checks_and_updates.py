"""Monthly rule checks, tables updated by key and pages of stored tables, against brute force."""

import datetime as dt
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablero.operators import paging
from tablero.sources import storage
from tablero.sources.storage import TableStore

KPI_DDL = "kpi_id long, owner string, table_name string, column_name string, metric_type string, filter_conditions map<string,string>"
RULE_DDL = ("rule_id long, kpi_id long, comparison_operator string, threshold_value decimal(15,2), severity string, is_active boolean, "
            "send_email boolean, email_recipients array<string>, send_in_app boolean")


@pytest.fixture
def monitored(spark):
    """Made-up sales and stock rows of five months; the fourth has none."""
    rng = random.Random(8)
    months = [1, 2, 3, 5]
    sales = [(rng.choice(["web", "shop", None]), rng.choice([None, Decimal(rng.randint(-500, 900)) / 100]), rng.choice([None, rng.random()]),
              dt.datetime(2024, rng.choice(months), rng.randint(1, 28), 23, 59)) for _ in range(300)]
    stock = [(rng.randint(-5, 50), dt.datetime(2024, rng.choice(months[1:]), 1)) for _ in range(80)]
    tables = {"sales": spark.createDataFrame(sales + sales[:9], "canal string, total decimal(12,2), share double, loaded timestamp_ntz"),
              "stock": spark.createDataFrame(stock, "units int, seen timestamp_ntz")}
    made = [("sales", "total", m, {}) for m in ("sum", "avg", "count", "min", "max")] + [
        ("sales", "total", "avg", {"canal": "web"}), ("sales", "total", "sum", {"canal": None}), ("sales", "share", "avg", {}),
        ("stock", "units", "avg", {}), ("stock", "units", "sum", {}), ("stock", "units", "min", {}), ("stock", "nothing", "sum", {})]
    kpis = spark.createDataFrame([(i, "ana", *k) for i, k in enumerate(made)], KPI_DDL)
    rules = spark.createDataFrame([
        (100 * i + j, i, op, Decimal(at), "low", j != 3, True, None, True)
        for i in range(len(made)) for j, (op, at) in enumerate([("gte", "0"), ("gt", "2.05"), ("lt", "60"), ("gte", "0"), ("GT", "0"), ("eq", "0")])], RULE_DDL)
    return tables, kpis, rules


LOADED = {"sales": "loaded", "stock": "seen"}


def test_updates_by_key_equal_a_dictionary(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(storage, "UPDATES_KEPT", 4)
    rng = random.Random(1)
    ddl = "a int, b string, note map<string,string>, n long"
    store = TableStore(spark, tmp_dir)
    rows = {(i % 7, "x" if i % 2 else None): ({"k": "v"}, i) for i in range(14)}
    frame = lambda held: spark.createDataFrame([(*k, *v) for k, v in held.items()], ddl).coalesce(1)
    store.replace(frame(rows), "t")
    for step in range(6):
        changed = {(rng.randint(0, 9), rng.choice(["x", None, "y"])): (None, 100 * step + j) for j in range(step)}
        rows |= changed
        store.update(frame(changed), "t", ["a", "b"])
        assert {(r.a, r.b): (r.note, r.n) for r in store.read("t").collect()} == rows
        assert store.read("t").count() == len(rows)
    assert len(store._complete("t", "v-")) == 2
    with pytest.raises(ValueError):
        store.update(frame(rows), "t", ["a"])
    store.replace(frame({(1, "z"): (None, 1)}), "t")
    assert store.read("t").count() == 1


def test_a_sweep_writes_only_changed_alerts(spark, monitored, tmp_dir):
    from tablero.plans import jobs
    tables, kpis, rules = monitored
    store, now = TableStore(spark, tmp_dir), dt.datetime(2024, 6, 1)
    ddl = ("alert_id string, rule_id long, triggered_at timestamp_ntz, status string, current_value decimal(15,2), threshold_value decimal(15,2), "
           "message string, context_data map<string,string>, acknowledged_by string, acknowledged_at timestamp_ntz, resolved_by string, resolved_at timestamp_ntz")
    old = [(f"a{i}", 1_000_000, now, "resolved", None, None, None, None, None, None, None, None) for i in range(50)]
    store.replace(spark.createDataFrame(old + [("b", 0, now, "new", Decimal(1), Decimal(0), *[None] * 6)], ddl), "alert_history")
    for _ in range(2):
        swept = jobs.alert_sweep(spark, kpis, rules, store.read("alert_history"), tables, now, store)
        written = spark.read.parquet(store._complete("alert_history", "u-")[-1]).count()
        assert written < 50
    assert written == 0
    assert sorted(map(str, swept.alerts.collect())) == sorted(map(str, store.read("alert_history").collect()))


@pytest.mark.parametrize("page,size", [(1, 7), (13, 9), (2, 500), (-1, 50), (40, 50), (-2, 33)])
def test_pages_of_a_stored_table(spark, tmp_dir, page, size):
    rng = random.Random(2)
    rows = [(rng.choice([None, 1, 2, 3]), i) for i in range(1003)]
    order = [F.col("level").desc_nulls_last(), F.col("id")]
    store = TableStore(spark, tmp_dir)
    paging.store_in_order(spark.createDataFrame(rows, "level int, id int"), order, store, "t", rows_per_range=100)
    found = paging.stored_page(store, "t", order, page, size)
    in_order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    start = (page - 1 if page > 0 else -(-len(rows) // size) + page) * size
    expected = [(level, i, start + n + 1, len(rows)) for n, (level, i) in enumerate(in_order[start:start + size])]
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[2]) == expected
    assert re.search(r"PartitionFilters: \[[^\]]*page_range", found._jdf.queryExecution().executedPlan().toString()) or not expected


def test_pages_of_an_empty_table(spark, tmp_dir):
    store = TableStore(spark, tmp_dir)
    paging.store_in_order(spark.createDataFrame([], "id int"), [F.col("id")], store, "t")
    assert paging.stored_page(store, "t", [F.col("id")]).count() == 0 and paging.stored_page(store, "t", [F.col("id")], -1).count() == 0
