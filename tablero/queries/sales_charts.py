"""Chart reports over the sales table ``ventas_diarias``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.operators import charts
from tablero.sources.tables import read_table

SALES = "ventas_diarias"


def top_sellers_by_total(spark: SparkSession, folder: str) -> DataFrame:
    """The ten sellers with the largest summed sale total."""
    sales = read_table(spark, folder, SALES)
    return charts.top_n(sales, "vendedor", "total", "sum", 10)


TOP_SELLERS_BY_TOTAL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY value DESC, label) AS INTEGER) AS rank, label, value
FROM (SELECT vendedor AS label, CAST(SUM(total) AS DECIMAL(22,2)) AS value
      FROM ventas_diarias WHERE vendedor IS NOT NULL AND total IS NOT NULL GROUP BY vendedor)
ORDER BY value DESC, label LIMIT 10
"""


def avg_total_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Scatter of the mean sale total per quantity, the ten smallest quantities."""
    sales = read_table(spark, folder, SALES)
    return charts.scatter(sales, "cantidad", "total", "avg", 10)


AVG_TOTAL_BY_QUANTITY_SQL = """
SELECT CAST(cantidad AS DOUBLE) AS x, CAST(AVG(total) AS DOUBLE) AS value
FROM ventas_diarias WHERE cantidad IS NOT NULL AND total IS NOT NULL
GROUP BY cantidad ORDER BY x LIMIT 10
"""


def sales_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """How many sales come through each channel."""
    return charts.distribution(read_table(spark, folder, SALES), "canal")


SALES_BY_CHANNEL_SQL = """
SELECT canal AS label, COUNT(*) AS value FROM ventas_diarias
WHERE canal IS NOT NULL GROUP BY canal ORDER BY value DESC, label
"""


def monthly_sales_total(spark: SparkSession, folder: str) -> DataFrame:
    """Summed sale total per calendar month of the sale date."""
    return charts.monthly_trend(read_table(spark, folder, SALES), "fecha", "total")


MONTHLY_SALES_TOTAL_SQL = """
SELECT CAST(date_trunc('month', fecha) AS DATE) AS month, CAST(SUM(total) AS DECIMAL(22,2)) AS value
FROM ventas_diarias WHERE fecha IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def top_branches_by_avg_total(spark: SparkSession, folder: str) -> DataFrame:
    """The ten branches with the highest mean sale total."""
    return charts.avg_by_dimension(read_table(spark, folder, SALES), "sucursal", "total", 10)


TOP_BRANCHES_BY_AVG_TOTAL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY value DESC, label) AS INTEGER) AS rank, label, value
FROM (SELECT sucursal AS label, CAST(AVG(total) AS DOUBLE) AS value FROM ventas_diarias
      WHERE sucursal IS NOT NULL AND total IS NOT NULL GROUP BY sucursal)
ORDER BY value DESC, label LIMIT 10
"""


def top_products_by_count(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequently sold products."""
    return charts.top_values(read_table(spark, folder, SALES), "producto", 10)


TOP_PRODUCTS_BY_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY value DESC, label) AS INTEGER) AS rank, label, value
FROM (SELECT producto AS label, COUNT(*) AS value FROM ventas_diarias
      WHERE producto IS NOT NULL GROUP BY producto)
ORDER BY value DESC, label LIMIT 10
"""


def unit_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, mean and maximum unit price."""
    return charts.min_avg_max(read_table(spark, folder, SALES), "precio_unitario")


UNIT_PRICE_RANGE_SQL = """
SELECT 'min' AS label, CAST(MIN(precio_unitario) AS DOUBLE) AS value FROM ventas_diarias
UNION ALL SELECT 'avg', CAST(AVG(precio_unitario) AS DOUBLE) FROM ventas_diarias
UNION ALL SELECT 'max', CAST(MAX(precio_unitario) AS DOUBLE) FROM ventas_diarias
"""


def monthly_trend_insight(spark: SparkSession, folder: str) -> DataFrame:
    """Change of the monthly sales total from the first to the last month."""
    series = monthly_sales_total(spark, folder)
    ins = charts.trend_insight(series, "month", "value")
    return ins.select(F.col("first_x").alias("first_month"), F.col("last_x").alias("last_month"),
                      "first_value", "last_value", "pct_change", "direction", "n_points")


MONTHLY_TREND_INSIGHT_SQL = """
WITH s AS (SELECT CAST(date_trunc('month', fecha) AS DATE) AS month, CAST(SUM(total) AS DOUBLE) AS value
           FROM ventas_diarias WHERE fecha IS NOT NULL GROUP BY 1),
a AS (SELECT MIN(month) AS first_month, MAX(month) AS last_month,
             arg_min(value, month) AS first_value, arg_max(value, month) AS last_value,
             CAST(COUNT(*) AS INTEGER) AS n_points FROM s)
SELECT first_month, last_month, first_value, last_value,
       CASE WHEN n_points <= 1 THEN NULL WHEN first_value = 0 THEN 0.0
            ELSE (last_value - first_value) / first_value * 100 END AS pct_change,
       CASE WHEN n_points <= 1 THEN 'unchanged' WHEN last_value > first_value THEN 'up'
            WHEN last_value < first_value THEN 'down' ELSE 'unchanged' END AS direction,
       n_points
FROM a
"""


def sales_grouped_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Sales total, mean quantity and sale count per channel and category."""
    sales = read_table(spark, folder, SALES)
    return charts.group_aggregate(sales, ["canal", "categoria"],
                                  [("sum", "total"), ("avg", "cantidad"), ("count", "venta_id")])


SALES_GROUPED_PREVIEW_SQL = """
SELECT canal, categoria, CAST(SUM(total) AS DECIMAL(22,2)) AS sum_total,
       CAST(AVG(cantidad) AS DOUBLE) AS avg_cantidad, COUNT(venta_id) AS count_venta_id
FROM ventas_diarias GROUP BY canal, categoria
ORDER BY canal NULLS FIRST, categoria NULLS FIRST LIMIT 200
"""


def department_salary_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart series of the shift table's department and salary text."""
    shifts = read_table(spark, folder, "turnos").select("departamento", "salario")
    return charts.chart_series(shifts)


def sales_date_and_price(spark: SparkSession, folder: str) -> DataFrame:
    """Full scan of the sales table projecting the basic chart's fields."""
    sales = read_table(spark, folder, SALES)
    return sales.select("venta_id", F.date_format("fecha", "yyyy-MM-dd").alias("fecha_texto"),
                        "precio_unitario")


SALES_DATE_AND_PRICE_SQL = """
SELECT venta_id, strftime(fecha, '%Y-%m-%d') AS fecha_texto, precio_unitario FROM ventas_diarias
"""

WHOLE_SALES_SQL = "SELECT * FROM ventas_diarias"
