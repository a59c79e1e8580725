"""Row-edit reports: change sets applied to the sales table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.operators import edits
from tablero.plans.row_edits import apply_change_set
from tablero.session import new_run_dir
from tablero.sources.storage import TableStore
from tablero.sources.tables import read_table

log = logging.getLogger(__name__)

SALES = "ventas_diarias"
KEY = "venta_id"


def _sales_and_changes(spark: SparkSession, folder: str):
    sales = read_table(spark, folder, SALES)
    changes = edits.normalized_changes(read_table(spark, folder, "change_sets"))
    return sales, changes


def appended_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Rows submitted as inserts, coerced to the sales columns, appended all or nothing.

    Unknown keys are ignored and a change with no known key adds no row. If
    any value fails to convert, nothing is appended and no rows come back.
    """
    sales, changes = _sales_and_changes(spark, folder)
    inserts = changes.where(F.col("op") == "insert").where(edits.has_known_key(sales.schema))
    checked = edits.validate_changes(inserts, sales.schema, ignore_unknown=True)
    n_bad = checked.where(F.col("reason").isNotNull()).count()
    rows = edits.rows_from_changes(inserts, sales.schema)
    if n_bad:
        log.warning("%d inserts do not convert; nothing appended", n_bad)
        rows = rows.limit(0)
    store = TableStore(spark, new_run_dir(spark, "insert_rows"))
    store.register(SALES, read_table_path(folder))
    store.append(rows.drop("change_id", "enviado_en"), SALES)
    return rows.select("change_id", "fecha", "producto", "vendedor", "cantidad",
                       "precio_unitario", "canal")


def read_table_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/{SALES}.parquet"


def update_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the submitted cell updates; count applied, rejected and matched rows.

    The updated table is written as a new version, and rejected updates go
    to a quarantine table with their reason.
    """
    sales, changes = _sales_and_changes(spark, folder)
    updates = changes.where(F.col("op") == "update")
    checked = edits.validate_changes(updates, sales.schema)
    good = checked.where(F.col("reason").isNull()).drop("reason")
    updated = edits.apply_updates(sales, good, KEY)
    store = TableStore(spark, new_run_dir(spark, "upsert_rows"))
    store.replace(updated, SALES)
    store.replace(checked.where(F.col("reason").isNotNull()), "rejected_updates")
    keys = good.select(KEY).distinct()
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    tagged = checked.select(F.col("reason").isNull().cast("long").alias("u"),
                            F.col("reason").isNotNull().cast("long").alias("r"),
                            zero.alias("m")).unionByName(
        sales.join(keys, KEY, "left_semi").select(zero.alias("u"), zero.alias("r"), one.alias("m")))
    return tagged.agg(*[F.coalesce(F.sum(x), zero).alias(n) for x, n in
                        [("u", "n_updates"), ("r", "n_rejected"), ("m", "n_rows_matched")]])


def remaining_after_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rows left after the requested deletes.

    The number of rows deleted (repeats and corrections included) is logged
    and written as a one-row report table in the workspace.
    """
    sales, changes = _sales_and_changes(spark, folder)
    deletes = changes.where(F.col("op") == "delete")
    kept = edits.delete_keys(sales, deletes, KEY)
    keys = deletes.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    report = sales.join(keys, KEY, "left_semi").agg(F.count(F.lit(1)).alias("n_deleted"))
    store = TableStore(spark, new_run_dir(spark, "delete_rows"))
    store.replace(report, "delete_report")
    log.info("deleted %d sales rows", store.read("delete_report").first()["n_deleted"])
    return kept.select(KEY, "registrado_en", "total")


REMAINING_AFTER_DELETES_SQL = """
SELECT venta_id, registrado_en, total FROM ventas_diarias
WHERE venta_id NOT IN (SELECT venta_id FROM change_sets
                       WHERE lower(trim(operacion)) = 'delete' AND venta_id IS NOT NULL)
"""


def numbered_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with a persisted 0-based row id, in key, load-time and content order."""
    sales = read_table(spark, folder, SALES)
    order = [F.col(KEY), F.col("registrado_en")] + [
        F.col(n) for n in sales.columns if n not in (KEY, "registrado_en")]
    numbered = edits.assign_row_ids(sales, order, "row_id")
    store = TableStore(spark, new_run_dir(spark, "row_ids"))
    store.replace(numbered, SALES)
    return store.read(SALES).select("row_id", KEY, "registrado_en", "total")


NUMBERED_SALES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY venta_id NULLS FIRST, registrado_en NULLS FIRST,
       fecha NULLS FIRST, vendedor NULLS FIRST, producto NULLS FIRST, categoria NULLS FIRST,
       sucursal NULLS FIRST, canal NULLS FIRST, cantidad NULLS FIRST, precio_unitario NULLS FIRST,
       descuento NULLS FIRST, total NULLS FIRST, pagado NULLS FIRST, devuelto NULLS FIRST,
       nota NULLS FIRST) - 1 AS BIGINT) AS row_id, venta_id, registrado_en, total
FROM ventas_diarias
"""


def edited_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table after the whole change set, written as a new version.

    Rejected changes go to a quarantine table and matched-row counts per
    operation to a report table beside it.
    """
    sales, changes = _sales_and_changes(spark, folder)
    result = apply_change_set(sales, read_table(spark, folder, "change_sets"), KEY,
                              stamp_column="registrado_en")
    store = TableStore(spark, new_run_dir(spark, "row_edits"))
    store.register(SALES, read_table_path(folder))
    store.replace(result.table, SALES)
    store.replace(result.quarantine, "change_quarantine")
    store.replace(result.report, "change_report")
    return store.read(SALES)
