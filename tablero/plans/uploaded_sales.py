"""One sales history out of uploaded files of any format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablero.functions import coerce
from tablero.sources import uploads

#: Columns that make an uploaded table a sales table, besides one of the price columns.
NEEDED = ("fecha", "producto", "cantidad")
PRICES = ("precio_unitario", "precio")


def sales_lines(parsed: DataFrame) -> DataFrame:
    """The rows of all sales tables among parsed uploads: ``file_id, fecha, producto, cantidad, precio``.

    A sales table has the columns ``NEEDED`` and one of ``PRICES`` (the first found counts). Dates
    may be dates or ISO text; a text that is no date or no number gives NULL. Prices keep the
    decimals they are written with, up to ten. Each row is placed by its table's header, without
    a shuffle.
    """
    tables = uploads.table_rows(parsed).withColumn("names", F.transform("columns", lambda x: x["name"]))
    price = F.coalesce(*[F.when(F.array_contains("names", p), F.lit(p)) for p in PRICES])
    sales = tables.withColumn("price", price).where(F.col("price").isNotNull() & F.forall(F.array(*map(F.lit, NEEDED)), lambda n: F.array_contains("names", n)))
    places = [F.array_position("names", n).cast("int").alias(f"at_{n}") for n in NEEDED]
    rows = sales.select("file_id", *places, F.array_position(F.col("names"), F.col("price")).cast("int").alias("at_precio"), F.explode("rows").alias("row"))

    def value(name: str):
        return F.get("row", F.col(f"at_{name}") - 1)

    return rows.select("file_id", coerce.parse_timestamp(value("fecha")).cast("date").alias("fecha"), value("producto").alias("producto"),
                       coerce.parse_decimal(value("cantidad"), T.DecimalType(18, 0)).cast("long").alias("cantidad"),
                       coerce.strip_ws(value("precio")).try_cast("decimal(20,10)").alias("precio"))
