"""Profiling reports: column statistics, roles, domains and dataset summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.operators import profile
from tablero.sources.tables import read_table, read_tables

SALES = "ventas_diarias"

# The business tables of the catalog.
CATALOG_TABLES = ["ventas_diarias", "inventario", "turnos", "upload_files", "change_sets",
                  "kpi_defs", "alert_rules", "alert_history", "alert_actions", "saved_charts"]


def sales_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Exact statistics of every column of the sales table."""
    return profile.column_profile(read_table(spark, folder, SALES))


# Columns of the sales table with their Spark type names, in table order.
SALES_COLUMNS = [
    ("venta_id", "bigint"), ("fecha", "date"), ("registrado_en", "timestamp_ntz"),
    ("vendedor", "string"), ("producto", "string"), ("categoria", "string"),
    ("sucursal", "string"), ("canal", "string"), ("cantidad", "int"),
    ("precio_unitario", "decimal(10,2)"), ("descuento", "double"), ("total", "decimal(12,2)"),
    ("pagado", "string"), ("devuelto", "boolean"), ("nota", "string"),
]
_NUMERIC = {"bigint", "int", "double", "decimal(10,2)", "decimal(12,2)"}


def _profile_sql(columns) -> str:
    parts = []
    for i, (name, dtype) in enumerate(columns):
        if dtype in _NUMERIC:
            x = f"CAST({name} AS DOUBLE)"
            stats = f"MIN({x}), MAX({x}), AVG({x}), STDDEV_SAMP({x})"
        else:
            stats = "CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)"
        parts.append(
            f"SELECT '{name}', CAST({i + 1} AS INTEGER), '{dtype}', COUNT(*), COUNT({name}), "
            f"COUNT(DISTINCT {name}), CASE WHEN COUNT(*) > 0 THEN COUNT(DISTINCT {name}) / COUNT(*) END, "
            f"{stats} FROM ventas_diarias")
    body = "\nUNION ALL ".join(parts)
    return ("SELECT * FROM (" + body + ") AS p(column_name, position, data_type, n_rows, non_null, "
            "distinct_count, distinct_ratio, min_value, max_value, mean, stddev)")


SALES_COLUMN_PROFILE_SQL = _profile_sql(SALES_COLUMNS)


def sales_column_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Column statistics of the sales table with estimated distinct counts."""
    prof = profile.column_profile(read_table(spark, folder, SALES), approx=True)
    return prof.select("column_name", "n_rows", "non_null",
                       F.col("distinct_count").alias("approx_distinct"),
                       F.col("distinct_ratio").alias("approx_ratio"))


def sales_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Role of every column of the sales table."""
    roles = profile.column_roles(read_table(spark, folder, SALES))
    return roles.select("column_name", "role", "is_primary", "monetary")


def catalog_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Best business domain of the sales, stock, shift and alert tables."""
    tables = read_tables(spark, folder, ["ventas_diarias", "inventario", "turnos",
                                         "alert_history"])
    return profile.dataset_domain(profile.catalog_columns(spark, tables))


def catalog_metric_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Top three metric columns of the sales and stock tables by domain priority."""
    tables = read_tables(spark, folder, ["ventas_diarias", "inventario"])
    domains = profile.dataset_domain(profile.catalog_columns(spark, tables))
    metric_frames = []
    for name, df in tables.items():
        roles = profile.column_roles(df).where(F.col("role") == "metric")
        metric_frames.append(roles.select(F.lit(name).alias("table_name"), "position",
                                          "column_name"))
    metrics = metric_frames[0]
    for m in metric_frames[1:]:
        metrics = metrics.unionByName(m)
    return profile.metric_ranking(metrics, domains)


def catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the ten business tables, and which one is the main table."""
    tables = read_tables(spark, folder, CATALOG_TABLES)
    return dataset_summary(tables)


def dataset_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, n_rows, n_columns, is_main`` for the tables of one dataset.

    The main table is the first non-empty one by name in binary order, or
    the first by name if all are empty.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns")) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.orderBy((F.col("n_rows") == 0).asc(), F.col("table_name").asc())
    return out.withColumn("is_main", F.row_number().over(w) == 1)


CATALOG_SUMMARY_SQL = ("WITH t AS (" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS n_rows, CAST((SELECT COUNT(*) FROM "
    f"information_schema.columns WHERE table_name = '{t}') AS INTEGER) AS n_columns FROM {t}"
    for t in CATALOG_TABLES) + ") SELECT *, row_number() OVER (ORDER BY n_rows = 0, table_name) = 1"
    " AS is_main FROM t")


def catalog_storage_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Tables, rows and stored bytes of the catalog dataset."""
    tables = read_tables(spark, folder, CATALOG_TABLES)
    return storage_stats({"catalog": tables})


def storage_stats(datasets: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Per dataset: ``n_tables``, exact ``n_rows`` and ``n_bytes`` of the files read.

    File sizes come from each scan's ``_metadata`` column, grouped by file,
    so the count is distributed and no file listing passes through the driver.
    """
    parts = []
    for ds, tables in datasets.items():
        for name, df in tables.items():
            files = (df.select(F.col("_metadata.file_path").alias("p"),
                               F.col("_metadata.file_size").alias("s"))
                     .groupBy("p").agg(F.max("s").alias("s"), F.count(F.lit(1)).alias("n")))
            parts.append(files.agg(F.sum("n").alias("n_rows"), F.sum("s").alias("n_bytes"))
                         .select(F.lit(ds).alias("dataset"), F.lit(name).alias("table_name"),
                                 F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                                 F.coalesce("n_bytes", F.lit(0)).alias("n_bytes")))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy("dataset").agg(
        F.count(F.lit(1)).cast("int").alias("n_tables"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_bytes").cast("long").alias("n_bytes"))
