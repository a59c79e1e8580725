"""Loading received files as typed tables, or refusing them whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablero.functions import coerce
from tablero.functions.types import is_integral
from tablero.sources import uploads
from tablero.sources.storage import TableStore

_TABLE = ["file_id", "table_name"]


def _typed_text(value: Column, name: str) -> Column:
    """``value`` as a column of type ``name`` holds it, written as text; NULL if the type refuses it."""
    kind = T.DataType.fromDDL(name)
    if isinstance(kind, T.StringType):
        return value
    if is_integral(kind):
        typed = F.round(coerce.parse_decimal(value, T.DecimalType(38, 10)), 0).try_cast(kind)
    elif isinstance(kind, (T.DoubleType, T.FloatType)):
        typed = coerce.strip_ws(value).try_cast("double") + F.lit(0.0)  # turns -0.0 into 0.0
    else:
        typed = coerce.parse_as(value, kind)
    return typed.cast("string")


def load_tables(files: DataFrame, store: TableStore) -> DataFrame:
    """Store the tables of all ``files`` and return one row per file, table and column.

    A file is refused whole if it is empty or damaged, if a quote never closes, if a row has too
    many values, or if a column's declared type refuses a value. Refused files go to the table
    ``upload_quarantine`` with the reason, and none of their tables is kept. The others can be
    read by name through ``plans.jobs.uploaded_tables``, tables without rows included.

    Returns ``file_id, status, table_name, column_name, data_type, n_rows, non_null,
    distinct_count, total``, computed from what was stored. A refused file gives one row.
    """
    datasets = files.select("file_id", "dataset")
    store.replace(uploads.parse_uploads(files, strict=True), "upload_parsed")
    parsed = store.read("upload_parsed")
    cells = uploads.typed_cells(parsed, with_dates=True)
    # One branch per type that occurs; there are few, whatever the number of files.
    known = [r[0] for r in cells.select("column_type").distinct().collect()]
    text = F.lit(None).cast("string")
    for name in known:
        text = F.when(F.col("column_type") == name, _typed_text(F.col("value"), name)).otherwise(text)
    store.replace(cells.withColumn("typed", text), "upload_typed")
    typed = store.read("upload_typed")
    refused = typed.where("value is not null and typed is null").groupBy("file_id").agg(
        F.min(F.format_string("table %s: column %s of type %s refuses %s", "table_name", "column_name", "column_type", "value")).alias("error"))
    store.replace(uploads.rejected_files(parsed).unionByName(refused.withColumn("status", F.lit("rejected"))), "upload_quarantine")
    rejected = store.read("upload_quarantine")
    kept = typed.withColumn("value", F.col("typed")).drop("typed").join(rejected, "file_id", "left_anti").join(datasets, "file_id")
    store.replace(kept.hint("rebalance", F.col("dataset")), "upload_cells", partition_by=["dataset"])
    columns = uploads.table_columns(parsed, typed).join(rejected, "file_id", "left_anti").join(datasets, "file_id")
    store.replace(columns, "upload_columns")

    number = F.col("column_type").rlike("int|double|decimal")
    found = store.read("upload_cells").groupBy(*_TABLE, "column_name").agg(
        F.count("value").alias("non_null"), F.count_distinct("value").alias("distinct_count"), F.sum(F.when(number, F.col("value")).try_cast("double")).alias("total"))
    profile = store.read("upload_columns").join(found, [*_TABLE, "column_name"], "left").select(
        "file_id", F.lit("ok").alias("status"), "table_name", "column_name", F.col("column_type").alias("data_type"), "n_rows",
        F.coalesce("non_null", F.lit(0)).alias("non_null"), F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"), "total")
    return profile.unionByName(rejected.select("file_id", "status"), allowMissingColumns=True)
