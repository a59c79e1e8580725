"""End-to-end jobs over the business tables, writing to the session's workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.plans import jobs
from tablero.plans import upload_dashboards as upload_dashboards_plan
from tablero.queries.monitor_reports import KPI_TABLES, SWEEP_TIME
from tablero.session import new_run_dir
from tablero.sources.staging import written_once
from tablero.sources.storage import TableStore
from tablero.sources.tables import read_table, read_tables, table_path

# Cleaning plan for the uploaded shift table: tidy names and departments,
# keep only numeric salary text and add the salary as a number.
SHIFT_CLEANING_PLAN = {
    "intent": "tidy employee names and departments; salary as a number",
    "operations": [
        {"op": "rename", "mapping": {"nombre_empleado": "empleado"}},
        {"op": "trim", "cols": ["empleado", "departamento"]},
        {"op": "lower", "cols": ["departamento"]},
        {"op": "regex_replace", "col": "salario", "pattern": "[^0-9.]", "repl": ""},
        {"op": "drop_nulls", "cols": ["hora_inicio"]},
        {"op": "add_calculated", "new_col": "salario_num", "expr": "CAST(NULLIF(salario, '') AS DECIMAL(10,2))",
         "type": "numeric(10,2)"},
    ],
}


def cleaned_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the shift cleaning plan and replace the stored shift table with the result."""
    store = TableStore(spark, new_run_dir(spark, "cleaning_plan"))
    store.register("turnos", table_path(folder, "turnos"))
    return jobs.clean_stored_table(store, "turnos", SHIFT_CLEANING_PLAN)


CLEANED_SHIFTS_SQL = """
SELECT turno_id, trim(nombre_empleado, ' ') AS empleado, lower(trim(departamento, ' ')) AS departamento,
       fecha, hora_inicio, hora_fin, regexp_replace(salario, '[^0-9.]', '', 'g') AS salario, activo,
       bono_pct, CAST(NULLIF(regexp_replace(salario, '[^0-9.]', '', 'g'), '') AS DECIMAL(10,2)) AS salario_num
FROM turnos WHERE hora_inicio IS NOT NULL
"""


def ingested_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every uploaded file; one row per (file, table) it yielded."""
    store = TableStore(spark, new_run_dir(spark, "upload_ingest"))
    res = jobs.ingest_uploads(read_table(spark, folder, "upload_files"), store)
    return res.summary


def swept_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alert table after one sweep at the standard time, new alerts included."""
    m = read_tables(spark, folder, ["kpi_defs", "alert_rules", "alert_history"])
    store = TableStore(spark, new_run_dir(spark, "alert_sweep"))
    store.register("alert_history", table_path(folder, "alert_history"))
    res = jobs.alert_sweep(spark, m["kpi_defs"], m["alert_rules"], m["alert_history"],
                           read_tables(spark, folder, KPI_TABLES), SWEEP_TIME, store)
    return store.read("alert_history").select("alert_id", "rule_id", "status", "triggered_at",
                                              "current_value", "threshold_value")


def upload_dashboards(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every upload, profile each file's main table and store its automatic dashboard.

    One row per chart point of every file: ``file_id, position, chart_type,
    title, point, label, value, headline``; the same rows are written to the
    workspace as the ``dashboards`` table.
    """
    store = TableStore(spark, new_run_dir(spark, "upload_dashboards"))
    res = jobs.ingest_uploads(read_table(spark, folder, "upload_files"), store)
    mains = written_once(upload_dashboards_plan.main_tables(res.summary))
    # Cells are stored in small files per dataset; the steps below read them many times.
    cells = written_once(store.read("upload_cells").join(mains, ["file_id", "table_name"], "left_semi"))
    specs = upload_dashboards_plan.plan_all(spark, cells, mains)
    points = upload_dashboards_plan.chart_points(cells, mains, specs)
    heads = upload_dashboards_plan.chart_headlines(points, specs)
    out = points.join(heads, ["file_id", "position"], "left")
    store.replace(out, "dashboards")
    return store.read("dashboards")
