"""Jobs that clean, correct and summarise whole business tables."""

from __future__ import annotations

import json
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.functions import coerce
from tablero.operators.asof import with_last_before
from tablero.operators.edits import merged_rows
from tablero.operators.profile import column_profile
from tablero.operators.versions import current_versions
from tablero.plans.cleaning import apply_plan
from tablero.plans.suggestions import column_findings, draft_plan, needed_operations
from tablero.plans.upload_tables import load_tables
from tablero.plans.uploaded_sales import sales_lines
from tablero.session import new_run_dir
from tablero.sources.staging import written_once
from tablero.sources.storage import TableStore
from tablero.sources.tables import read_table, table_path
from tablero.sources.uploads import parse_uploads
from tablero.streaming import sales_summary
from tablero.streaming.kpi_monitor import table_source

log = logging.getLogger(__name__)

SALES, STOCK = "ventas_diarias", "inventario"

SHIFT_PLAN = {"operations": [
    {"op": "trim", "cols": ["departamento"]},
    {"op": "lower", "cols": ["departamento"]},
    {"op": "add_calculated", "new_col": "duracion", "start": "hora_inicio", "end": "hora_fin", "unit": "interval"},
]}


def indicator_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile all columns of the wide sheet of daily indicators."""
    return column_profile(read_table(spark, folder, "indicadores_diarios"))


def current_sales(spark: SparkSession, folder: str) -> DataFrame:
    """One clean row per sale, its latest version, saved as table ``ventas_actuales``."""
    sales = current_versions(read_table(spark, folder, SALES), "venta_id", "registrado_en")
    store = TableStore(spark, new_run_dir(spark, "current-sales"))
    store.replace(sales.withColumns({"vendedor": F.lower(F.btrim("vendedor")), "pagado": coerce.parse_bool(F.col("pagado"))}), "ventas_actuales")
    return store.read("ventas_actuales")


CURRENT_SALES_SQL = """
WITH latest AS (SELECT venta_id, max(registrado_en) AS registrado_en FROM ventas_diarias GROUP BY venta_id)
SELECT v.venta_id, max(fecha) AS fecha, v.registrado_en, lower(trim(max(vendedor), ' ')) AS vendedor, max(producto) AS producto,
       max(categoria) AS categoria, max(sucursal) AS sucursal, max(canal) AS canal, max(cantidad) AS cantidad,
       max(precio_unitario) AS precio_unitario, max(descuento) AS descuento, max(total) AS total,
       CASE WHEN lower(trim(max(pagado), ' ')) IN ('true', 't', '1', 'yes', 'y', 'si', 'sí') THEN true
            WHEN lower(trim(max(pagado), ' ')) IN ('false', 'f', '0', 'no', 'n') THEN false END AS pagado,
       max(devuelto) AS devuelto, max(nota) AS nota
FROM ventas_diarias v JOIN latest l ON v.venta_id = l.venta_id AND v.registrado_en = l.registrado_en
GROUP BY v.venta_id, v.registrado_en
"""


def streamed_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Current sales and their total per branch and month, after streaming the whole sales table."""
    run = new_run_dir(spark, "sales-summary")
    path, pattern = table_source(spark, folder, SALES)
    reader = spark.readStream.schema(read_table(spark, folder, SALES).schema).option("maxFilesPerTrigger", 64)
    store = TableStore(spark, f"{run}/tables")
    sales_summary.run_summary(reader.option("pathGlobFilter", pattern).parquet(folder) if pattern else reader.parquet(path), store, f"{run}/checkpoint")
    return sales_summary.latest_summary(store).select(
        F.col("branch").alias("sucursal"), "month", "n_sales",
        F.when(F.col("n_totals") > 0, (F.col("cents").cast("decimal(24,0)") / 100)).cast("decimal(22,2)").alias("total"))


STREAMED_SALES_SUMMARY_SQL = f"""
WITH current_sales AS ({CURRENT_SALES_SQL})
SELECT sucursal, CAST(date_trunc('month', fecha) AS DATE) AS month, count(*) AS n_sales, sum(total) AS total FROM current_sales GROUP BY 1, 2
"""


def stock_with_new_minimums(spark: SparkSession, folder: str) -> DataFrame:
    """Set the minimum stock of each branch and product to its largest single sale.

    Pairs without a sale are deleted and pairs without stock are inserted. The edited table
    replaces the stored one once it is written.
    """
    sold = read_table(spark, folder, SALES).where("sucursal is not null and producto is not null and cantidad > 0")
    minimums = sold.groupBy("sucursal", "producto").agg(F.max("cantidad").alias("stock_minimo"))
    edited = written_once(merged_rows(read_table(spark, folder, STOCK), minimums, ["sucursal", "producto"], delete_others=True))
    for row in edited.groupBy("change").count().collect():
        log.info("stock rows %s: %d", row["change"], row["count"])
    store = TableStore(spark, new_run_dir(spark, "stock-minimums"))
    store.register(STOCK, table_path(folder, STOCK))
    store.replace(edited.where("change <> 'deleted'").drop("change"), STOCK)
    return store.read(STOCK)


STOCK_WITH_NEW_MINIMUMS_SQL = """
WITH sold AS (SELECT sucursal, producto, max(cantidad) AS minimo FROM ventas_diarias
              WHERE sucursal IS NOT NULL AND producto IS NOT NULL AND cantidad > 0 GROUP BY sucursal, producto)
SELECT i.inventario_id, i.fecha, s.sucursal, s.producto, i.stock_actual, s.minimo AS stock_minimo, i.estado, i.actualizado_en
FROM sold s LEFT JOIN inventario i ON i.sucursal = s.sucursal AND i.producto = s.producto
"""


def shift_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours worked per department and month.

    The cleaned shifts are saved with their ``duracion`` as an interval. Shifts without a valid
    date or clock time go to the table ``turnos_rechazados`` with the reason and aren't counted.
    """
    store = TableStore(spark, new_run_dir(spark, "shift-hours"))
    store.register("turnos", table_path(folder, "turnos"))
    shifts = apply_plan(store.read("turnos"), SHIFT_PLAN)
    reason = F.when(coerce.parse_date(F.col("fecha")).isNull(), "fecha")
    for column in ("hora_inicio", "hora_fin"):
        reason = reason.when(coerce.clock_seconds(F.col(column)).isNull(), column)
    checked = written_once(shifts.withColumn("motivo", reason))
    store.replace(checked.where("motivo is not null"), "turnos_rechazados")
    store.replace(checked.where("motivo is null").drop("motivo").withColumn("fecha", coerce.parse_date(F.col("fecha"))), "turnos")
    return store.read("turnos").groupBy("departamento", F.trunc("fecha", "month").alias("month")).agg(
        F.count("*").alias("n_shifts"), (F.sum("duracion").cast("decimal(24,6)").cast("double") / 3600).alias("hours"))


def oversold_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Per branch and product: how often, and by how much, a sale exceeded the stock recorded before its day.

    Sales are current ones with a quantity. Those without an earlier stock record, or with an
    unknown stock in it, don't count; a negative stock counts as none.
    """
    sales = current_sales(spark, folder).where("cantidad > 0").select("sucursal", "producto", "fecha", "cantidad")
    stock = read_table(spark, folder, STOCK).select("sucursal", "producto", "fecha", "actualizado_en", "inventario_id", "stock_actual")
    met = with_last_before(sales, stock, ["sucursal", "producto"], "fecha", newest=["actualizado_en", "inventario_id"]).where("state.stock_actual is not null")
    missing = F.greatest(F.col("cantidad").cast("long") - F.greatest(F.col("state.stock_actual"), F.lit(0)), F.lit(0))
    return met.groupBy("sucursal", "producto").agg(F.count("*").alias("n_sales"), F.count_if(missing > 0).alias("n_short"), F.sum(missing).alias("missing_units"))


OVERSOLD_STOCK_SQL = f"""
WITH current_sales AS ({CURRENT_SALES_SQL}),
stock AS (SELECT * FROM inventario QUALIFY row_number() OVER (PARTITION BY sucursal, producto, fecha ORDER BY actualizado_en DESC, inventario_id DESC) = 1),
met AS (SELECT s.sucursal, s.producto, greatest(s.cantidad - greatest(i.stock_actual, 0), 0) AS missing
        FROM current_sales s ASOF JOIN stock i ON s.sucursal = i.sucursal AND s.producto = i.producto AND s.fecha > i.fecha
        WHERE s.cantidad > 0 AND i.stock_actual IS NOT NULL)
SELECT sucursal, producto, count(*) AS n_sales, count(*) FILTER (missing > 0) AS n_short, sum(missing)::BIGINT AS missing_units FROM met GROUP BY ALL
"""


def suggested_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaning operations that the business tables need, and how many rows each concerns.

    A plan per table is drafted from them and saved in the table ``planes_sugeridos``.
    """
    needed, plans = [], []
    for name in ("turnos", STOCK, SALES, "indicadores_diarios"):
        table = read_table(spark, folder, name)
        findings = written_once(column_findings(table))
        needed.append(needed_operations(findings).select(F.lit(name).alias("table_name"), "*"))
        plans.append((name, json.dumps(draft_plan(findings.collect(), table.schema), ensure_ascii=False)))
    TableStore(spark, new_run_dir(spark, "suggested-cleaning")).save_new(spark.createDataFrame(plans, "table_name string, plan string"), "planes_sugeridos")
    return reduce(DataFrame.unionAll, needed)


def uploaded_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, units and revenue per product and month over all uploaded files, whatever their format.

    The combined sales are saved as table ``ventas_subidas``, each with the file it came from.
    """
    store = TableStore(spark, new_run_dir(spark, "uploaded-sales"))
    store.save_new(sales_lines(parse_uploads(read_table(spark, folder, "upload_files"))), "ventas_subidas")
    return store.read("ventas_subidas").groupBy("producto", F.trunc("fecha", "month").alias("month")).agg(
        F.count("*").alias("n_sales"), F.sum("cantidad").alias("units"),
        F.sum((F.col("cantidad").cast("decimal(10,0)") * F.col("precio")).cast("decimal(28,10)")).cast("decimal(22,2)").alias("revenue"))


def loaded_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Load every received file as typed tables, and report what each stored column holds."""
    return load_tables(read_table(spark, folder, "upload_inbox"), TableStore(spark, new_run_dir(spark, "upload-tables")))
