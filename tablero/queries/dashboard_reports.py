"""Dashboards, saved charts and ad-hoc SQL over the sales dataset."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tablero.operators import charts
from tablero.operators.sql import QUERY_FAILURES, dataset_sql
from tablero.plans import dashboard
from tablero.session import dataset_dir, new_run_dir
from tablero.sources.storage import TableStore
from tablero.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

SALES = "ventas_diarias"

OUT_OF_STOCK_BRANCHES = (
    "SELECT v.sucursal, SUM(v.total) AS ventas, RANK() OVER (ORDER BY SUM(v.total) DESC) AS puesto "
    "FROM ventas_diarias v WHERE v.producto IN (SELECT producto FROM inventario "
    "WHERE estado = 'AGOTADO') GROUP BY v.sucursal")


def branch_sales_of_out_of_stock_products(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per branch of products currently out of stock, ranked by total."""
    tables = read_tables(spark, folder, ["ventas_diarias", "inventario"])
    return dataset_sql(spark, tables, OUT_OF_STOCK_BRANCHES)


BRANCH_SALES_OF_OUT_OF_STOCK_PRODUCTS_SQL = """
SELECT v.sucursal, CAST(SUM(v.total) AS DECIMAL(22,2)) AS ventas,
       CAST(RANK() OVER (ORDER BY SUM(v.total) DESC) AS INTEGER) AS puesto
FROM ventas_diarias v WHERE v.producto IN (SELECT producto FROM inventario WHERE estado = 'AGOTADO')
GROUP BY v.sucursal
"""

CATEGORY_TOTALS = ("SELECT categoria, SUM(total) FROM ventas_diarias GROUP BY categoria "
                   "ORDER BY 2 DESC, 1")


def save_sql_chart(spark: SparkSession, tables: dict[str, DataFrame], sql: str, title: str,
                   chart_type: str, store: TableStore) -> DataFrame:
    """Run a chart's SQL, turn the result into a series and save chart and series.

    A refused or failing statement saves nothing and gives no rows.
    """
    empty = spark.createDataFrame([], "point int, label string, value double")
    try:
        series = charts.chart_series(dataset_sql(spark, tables, sql), ordered=True)
    except QUERY_FAILURES as exc:
        log.warning("chart %r is not saved: %s", title, exc)
        return empty
    spec = spark.createDataFrame([(title, chart_type, sql)],
                                 "titulo string, tipo string, consulta_sql string")
    store.replace(series, "chart_series")
    store.replace(spec, "chart")
    return store.read("chart_series")


def category_totals_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Chart of summed sales per category from its SQL, saved with its series."""
    tables = read_tables(spark, folder, [SALES])
    store = TableStore(spark, new_run_dir(spark, "sql_chart"))
    return save_sql_chart(spark, tables, CATEGORY_TOTALS, "Ventas por categoría", "bar", store)


CATEGORY_TOTALS_CHART_SQL = """
SELECT CAST(row_number() OVER (ORDER BY s DESC NULLS LAST, categoria ASC NULLS FIRST) AS INTEGER) AS point,
       CAST(categoria AS VARCHAR) AS label, COALESCE(CAST(s AS DOUBLE), 0.0) AS value
FROM (SELECT categoria, SUM(total) AS s FROM ventas_diarias GROUP BY categoria)
"""


def sales_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The automatic dashboard of the sales table: up to three charts of points."""
    sales = read_table(spark, folder, SALES)
    _, points = dashboard.auto_dashboard(sales)
    return points.select("position", "chart_type", "point", "label", "value")


SALES_DASHBOARD_SQL = """
SELECT 1 AS position, 'pie' AS chart_type,
       CAST(row_number() OVER (ORDER BY COUNT(*) DESC, CAST(devuelto AS VARCHAR)) AS INTEGER) AS point,
       CAST(devuelto AS VARCHAR) AS label, CAST(COUNT(*) AS DOUBLE) AS value
FROM ventas_diarias WHERE devuelto IS NOT NULL GROUP BY devuelto
UNION ALL
SELECT 2, 'line', CAST(row_number() OVER (ORDER BY m) AS INTEGER), strftime(m, '%Y-%m'), v FROM (
  SELECT date_trunc('month', fecha) AS m, CAST(SUM(total) AS DOUBLE) AS v FROM ventas_diarias
  WHERE fecha IS NOT NULL GROUP BY 1 ORDER BY 1 LIMIT 15)
UNION ALL
SELECT 3, 'bar', CAST(row_number() OVER (ORDER BY v DESC, canal) AS INTEGER), canal, v FROM (
  SELECT canal, CAST(AVG(total) AS DOUBLE) AS v FROM ventas_diarias
  WHERE canal IS NOT NULL AND total IS NOT NULL GROUP BY canal ORDER BY v DESC, canal LIMIT 10)
"""


def refreshed_saved_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Every active saved chart re-run on current data; the series are stored in one write.

    The stored series last between runs, so that a failing chart keeps its previous one.
    """
    saved = read_table(spark, folder, "saved_charts")
    tables = read_tables(spark, folder, ["ventas_diarias", "inventario", "turnos"])
    out = dashboard.refresh_charts(spark, saved, tables)
    store = TableStore(spark, dataset_dir(spark, folder, "charts"))
    previous = store.read("chart_series") if store.exists("chart_series") else None
    store.replace(dashboard.series_to_store(out, previous), "chart_series")
    return out
