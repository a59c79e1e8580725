"""Tables stored as folders of files, sales without units, and files that are parsed one by one."""

import datetime as dt
from decimal import Decimal

import pyarrow as pa

from tablero.queries import prep_reports, table_jobs

SALE = "venta_id long, registrado_en timestamp_ntz, sucursal string, fecha date, total decimal(12,2)"


def test_streamed_summary_of_a_table_stored_as_a_folder(spark, tmp_dir):
    day, first, later = dt.date(2024, 1, 9), dt.datetime(2024, 1, 9), dt.datetime(2024, 1, 10)
    rows = [(1, first, "A", day, Decimal("1.10")), (1, later, "B", day, Decimal("2.00")), (2, first, "B", day, None), (2, first, "B", day, None)]
    spark.createDataFrame(rows, SALE).repartition(4).write.parquet(f"{tmp_dir}/ventas_diarias.parquet")
    assert [tuple(r) for r in table_jobs.streamed_sales_summary(spark, tmp_dir).collect()] == [("B", dt.date(2024, 1, 1), 2, Decimal("2.00"))]


def test_cleaning_keeps_sales_of_no_units(spark, tmp_dir):
    spark.createDataFrame([("a ", None, 0, Decimal("5.00")), ("b", "web", 4, Decimal("5.00")), ("c", "web", None, Decimal("5.00"))],
                          "vendedor string, canal string, cantidad int, total decimal(12,2)").write.parquet(f"{tmp_dir}/ventas_diarias.parquet")
    assert {(r.vendedor, r.canal, r.precio_neto) for r in prep_reports.cleaned_sales(spark, tmp_dir).collect()} == {
        ("a", "desconocido", None), ("b", "web", Decimal("1.25"))}
