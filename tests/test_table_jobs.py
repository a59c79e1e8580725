"""Jobs over whole tables: edits by several columns, current versions, the streamed summary, shifts and wide profiles."""

import datetime as dt
import os
import random
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from helpers import duck_rows, rows_of, same
from pyspark.sql import functions as F

from tablero.operators.edits import merged_rows
from tablero.operators.profile import column_profile
from tablero.operators.versions import current_versions
from tablero.queries import table_jobs
from tablero.sources.storage import TableStore
from tablero.sources.tables import read_table
from tablero.streaming import sales_summary

SALE = "venta_id long, registrado_en timestamp_ntz, sucursal string, fecha date, total decimal(12,2)"


@pytest.mark.parametrize("job,sql", [(table_jobs.current_sales, table_jobs.CURRENT_SALES_SQL),
                                     (table_jobs.streamed_sales_summary, table_jobs.STREAMED_SALES_SUMMARY_SQL),
                                     (table_jobs.stock_with_new_minimums, table_jobs.STOCK_WITH_NEW_MINIMUMS_SQL)])
def test_jobs_match_sql(spark, sf001, job, sql):
    assert same(rows_of(job(spark, sf001)), duck_rows(sf001, sql))


def test_edits_by_two_columns(spark):
    table = spark.createDataFrame([("a", "x", 1, 10), ("a", "x", 5, 11), ("a", "y", 2, 12), ("b", "x", 3, 13), (None, "x", 4, 14)], "s string, p string, least int, id long")
    edits = spark.createDataFrame([("a", "x", 5), ("b", "x", 3), ("c", "z", 7), (None, "x", 8)], "s string, p string, least long")
    out = merged_rows(table, edits, ["s", "p"], delete_others=True)
    assert sorted(map(tuple, out.collect()), key=str) == sorted([
        ("a", "x", 5, 10, "updated"), ("a", "x", 5, 11, "kept"), ("a", "y", 2, 12, "deleted"), ("b", "x", 3, 13, "kept"),
        (None, "x", 4, 14, "deleted"), ("c", "z", 7, None, "inserted")], key=str)
    again = merged_rows(out.where("change <> 'deleted'").drop("change"), edits, ["s", "p"], delete_others=True)
    assert {r.change for r in again.collect()} == {"kept"}
    assert merged_rows(table, edits, ["s", "p"]).where("change = 'deleted'").count() == 0


def _sales(rng, n):
    """Made-up sales with repeats, corrections, late rows and gaps."""
    rows = []
    for _ in range(n):
        at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(6))
        rows.append((rng.randrange(40), at, rng.choice(["A", "B", None]), rng.choice([dt.date(2024, 1, 9), dt.date(2024, 2, 1), None]),
                     rng.choice([Decimal("1.10"), Decimal("-2.00"), None])))
    return rows + rows[:20]


def test_streamed_summary_in_any_order_and_after_a_restart(spark, tmp_dir):
    rows = _sales(random.Random(3), 200)
    table = spark.createDataFrame(rows, SALE)
    expected = defaultdict(lambda: [0, 0, 0])
    for r in current_versions(table, "venta_id", "registrado_en").collect():
        group = expected[r.sucursal, r.fecha and r.fecha.replace(day=1)]
        group[0] += 1
        group[1] += r.total is not None
        group[2] += int((r.total or 0) * 100)
    for layout in range(2):
        random.Random(layout).shuffle(rows)
        files, run = f"{tmp_dir}/files-{layout}", f"{tmp_dir}/run-{layout}"
        store = TableStore(spark, f"{run}/tables")
        for part in (rows[:30], rows[30:35], rows[35:]):
            spark.createDataFrame(part, SALE).repartition(2).write.mode("append").parquet(files)
            stream = spark.readStream.schema(SALE).option("maxFilesPerTrigger", 1 + layout).parquet(files)
            sales_summary.run_summary(stream, store, f"{run}/checkpoint")
        assert {(r.branch, r.month): [r.n_sales, r.n_totals, r.cents] for r in sales_summary.latest_summary(store).collect()} == expected


def test_shift_hours(spark, sf001):
    def clock(text):
        found = re.fullmatch(r"(\d{1,2})(?::(\d{1,2})(?::(\d{1,2}))?)?", (text or "").strip())
        h, m, s = (int(x or 0) for x in found.groups()) if found else (99, 0, 0)
        return (h % 24) * 3600 + m * 60 + s if (h < 24 and m < 60 and s < 60) or (h, m, s) == (24, 0, 0) else None

    expected = defaultdict(lambda: [0, 0])
    for r in read_table(spark, sf001, "turnos").collect():
        start, end = clock(r.hora_inicio), clock(r.hora_fin)
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", r.fecha or "") and start is not None and end is not None:
            group = expected[r.departamento.strip(" ").lower(), dt.date.fromisoformat(r.fecha).replace(day=1)]
            group[0] += 1
            group[1] += (end - start) % 86400
    found = {(r.departamento, r.month): (r.n_shifts, round(r.hours * 3600)) for r in table_jobs.shift_hours(spark, sf001).collect()}
    assert found == {k: tuple(v) for k, v in expected.items()}


def test_profile_in_batches_of_columns(spark, data_root):
    df = read_table(spark, os.path.join(data_root, "sf0.001"), "indicadores_diarios").select(
        "registro_id", F.col("caja_tasa").alias("a"), F.col("caja_importe").alias("b"), "caja_nota", "caja_cierre", "reserva_unidades", F.lit(-0.0).alias("zero"))
    df = df.union(df.limit(3).withColumn("zero", F.lit(0.0)))
    rows = [r.asDict() for r in df.collect()]
    found = {r.column_name: r for r in column_profile(df, batch=2).collect()}
    assert list(found) == df.columns
    for name, r in found.items():
        values = [row[name] for row in rows if row[name] is not None]
        assert (r.n_rows, r.non_null, r.distinct_count) == (len(rows), len(values), len(set(values)))
        if name in ("a", "b"):
            assert (r.min_value, r.max_value) == (float(min(values)), float(max(values)))
    assert column_profile(df.limit(0), batch=3).where("n_rows = 0 and distinct_count = 0 and distinct_ratio is null").count() == 7
