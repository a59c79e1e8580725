"""End-to-end jobs: upload ingestion, cleaning a stored table, alert sweeps.

Each job reads its inputs, does its work as DataFrame plans and writes its
outputs through a ``TableStore``, where a table only changes when a new
version is complete.
"""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.operators import alerts
from tablero.plans import cleaning
from tablero.sources import uploads
from tablero.sources.storage import TableStore

log = logging.getLogger(__name__)


def clean_stored_table(store: TableStore, name: str, plan: str | dict[str, Any]) -> DataFrame:
    """Validate ``plan``, apply it to table ``name`` and replace the table with the result.

    An unknown operation rejects the plan before anything runs. The result is
    written as a new version; if any step fails while writing, no version is
    published and the table stays as it was.
    """
    cleaning.parse_plan(plan)
    cleaned = cleaning.apply_plan(store.read(name), plan)
    store.replace(cleaned, name)
    return store.read(name)


@dataclass
class IngestResult:
    summary: DataFrame      # file_id, table_name, n_rows, n_columns, status
    cells: DataFrame        # typed cells of every table
    rejected: DataFrame     # file_id, status, error


def ingest_uploads(files: DataFrame, store: TableStore | None = None) -> IngestResult:
    """Turn every uploaded file into named tables and report what each file yielded.

    Tables are kept in one long cell table (``dataset, file_id, table_name,
    row_no, column_name, value, column_type``), written partitioned by
    dataset, so any number of uploads lands in a single write;
    ``uploaded_tables`` gives them back as typed tables. Rejected files go to
    a quarantine table with their reason.
    """
    parsed = uploads.parse_uploads(files)
    if store is not None:
        # Parse every file once: cells, summary and quarantine all read the written result.
        store.replace(parsed, "upload_parsed")
        parsed = store.read("upload_parsed")
    cells = uploads.typed_cells(parsed, with_dates=True)
    # Only workbook cells carry kinds, so only workbook columns can be typed as dates.
    datasets = files.select("file_id", "dataset")
    cells = cells.join(datasets, "file_id")
    summary = uploads.table_summary(parsed)
    rejected = uploads.rejected_files(parsed)
    if store is not None:
        store.replace(cells.hint("rebalance", F.col("dataset")), "upload_cells", partition_by=["dataset"])
        store.replace(uploads.table_columns(parsed, cells).join(datasets, "file_id"), "upload_columns")
        store.replace(rejected, "upload_quarantine")
        store.replace(summary, "upload_summary")
        summary, rejected = store.read("upload_summary"), store.read("upload_quarantine")
    return IngestResult(summary, cells, rejected)


def uploaded_tables(store: TableStore, dataset: str) -> dict[str, DataFrame]:
    """The tables that uploads gave a dataset, by name, with typed columns and ``row_no``.

    Of several files that hold a table of one name, the one with the largest file_id counts.
    Use the result with ``dataset_sql``, profiles and charts.
    """
    cells = store.read("upload_cells").where(F.col("dataset") == dataset)
    columns = store.read("upload_columns").where(F.col("dataset") == dataset).select("table_name", "file_id", "column_pos", "column_name", "column_type")
    found: dict[str, dict[int, list[tuple[str, str]]]] = {}
    for r in columns.orderBy("column_pos").collect():
        found.setdefault(r["table_name"], {}).setdefault(r["file_id"], []).append((r["column_name"], r["column_type"]))
    return {name: uploads.typed_table(cells.where((F.col("table_name") == name) & (F.col("file_id") == max(files))),
                                      files[max(files)])
            for name, files in found.items()}


@dataclass
class SweepResult:
    alerts: DataFrame       # the alert table after the sweep
    changes: DataFrame      # refreshed and opened alerts
    outbox: DataFrame       # notifications queued for the opened alerts
    failures: DataFrame     # KPIs that could not be computed, with the reason


def alert_sweep(spark: SparkSession, kpis: DataFrame, rules: DataFrame, history: DataFrame,
                tables: dict[str, DataFrame], now: _dt.datetime,
                store: TableStore | None = None) -> SweepResult:
    """One sweep at time ``now``: evaluate active rules, refresh or open alerts, queue notices.

    New alert ids derive from the rule and ``now``, so replaying the sweep
    writes the same rows; a second sweep over its own output opens nothing.
    Where ``store`` has an ``alert_history`` table, that is ``history``, and only
    the alerts that change are written to it.
    """
    values = alerts.kpi_values(spark, kpis, tables)
    fired = alerts.alert_rule_eval(rules, values)
    changes = alerts.alert_upsert(fired, history, now)
    state = alerts.apply_upsert(history, changes)
    opened = changes.where(F.col("action") == "opened").select("alert_id", "rule_id", "status")
    outbox = alerts.notification_outbox(opened, rules, kpis, queued_at=now)
    failures = values.where(~F.col("ok")).select("kpi_id", "error",
                                                 F.lit(now).cast("timestamp_ntz").alias("swept_at"))
    if store is not None:
        # Notices first: if the job stops before the alerts are saved, a replay opens the same
        # alerts again and finds their notices queued.
        store.append_new(outbox, "outbox", ["alert_id", "notification_type", "recipient"])
        if store.exists("alert_history"):
            store.update(alerts.apply_upsert(history, changes, changed_only=True), "alert_history", ["alert_id"])
        else:
            store.replace(state, "alert_history")
        store.replace(failures, "kpi_failures")
        for row in failures.collect():
            log.warning("KPI %s failed: %s", row["kpi_id"], row["error"])
    return SweepResult(state, changes, outbox, failures)
