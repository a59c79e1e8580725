"""Summary tables a BI user keeps beside the raw sales and stock tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablero.operators import paging
from tablero.session import new_run_dir
from tablero.sources.storage import TableStore
from tablero.sources.tables import read_table


def seller_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller and calendar month of the sale date: summed total and number of sales.

    Sellers are taken as written (case and spaces count); rows without a
    seller or a date are left out; the sum skips NULL totals.
    """
    sales = read_table(spark, folder, "ventas_diarias").where(
        F.col("vendedor").isNotNull() & F.col("fecha").isNotNull())
    return (sales.groupBy("vendedor", F.date_format("fecha", "yyyy-MM").alias("mes"))
            .agg(F.sum("total").alias("total_ventas"), F.count(F.lit(1)).alias("num_ventas")))


SELLER_MONTHLY_SALES_SQL = """
SELECT vendedor, strftime(fecha, '%Y-%m') AS mes, CAST(SUM(total) AS DECIMAL(22,2)) AS total_ventas,
       COUNT(*) AS num_ventas
FROM ventas_diarias WHERE vendedor IS NOT NULL AND fecha IS NOT NULL GROUP BY 1, 2
"""


def stock_below_minimum(spark: SparkSession, folder: str) -> DataFrame:
    """Branch and product pairs whose latest stock snapshot is below its minimum.

    The latest snapshot of a pair is the one updated last (ties: the larger
    snapshot id); ``faltante`` is how many units are missing.
    """
    stock = read_table(spark, folder, "inventario")
    order = F.struct(F.col("actualizado_en"), F.col("inventario_id"))
    latest = stock.groupBy("sucursal", "producto").agg(
        F.max_by(F.struct("inventario_id", "fecha", "stock_actual", "stock_minimo"), order)
        .alias("s"))
    flat = latest.select("sucursal", "producto", "s.*")
    return (flat.where(F.col("stock_actual") < F.col("stock_minimo"))
            .withColumn("faltante", F.col("stock_minimo") - F.col("stock_actual")))


STOCK_BELOW_MINIMUM_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY sucursal, producto
                                        ORDER BY actualizado_en DESC, inventario_id DESC) AS rn
           FROM inventario)
SELECT sucursal, producto, inventario_id, fecha, stock_actual, stock_minimo,
       stock_minimo - stock_actual AS faltante
FROM r WHERE rn = 1 AND stock_actual < stock_minimo
"""


def oldest_sales_page(spark: SparkSession, folder: str) -> DataFrame:
    """The last page of 50 of the sales listed from the newest to the oldest, as users browse them.

    The listing is stored in its order first, so any page of it reads one or two parts.
    """
    columns = ["registrado_en", "venta_id", "producto", "cantidad", "total"]
    newest_first = [F.col("registrado_en").desc(), *[F.col(n).asc_nulls_last() for n in columns[1:]]]
    store = TableStore(spark, new_run_dir(spark, "sales_listing"))
    paging.store_in_order(read_table(spark, folder, "ventas_diarias").select(*columns), newest_first, store, "sales_listing")
    return paging.stored_page(store, "sales_listing", newest_first, page=-1).select("position", *columns, "total_count")


OLDEST_SALES_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY registrado_en DESC, venta_id, producto NULLS LAST, cantidad NULLS LAST, total NULLS LAST) AS position,
         registrado_en, venta_id, producto, cantidad, total, COUNT(*) OVER () AS total_count FROM ventas_diarias)
WHERE position > (total_count - 1) // 50 * 50
"""
