"""Cleaning reports over the stock (``inventario``), shift (``turnos``) and sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablero.functions import coerce
from tablero.functions.names import c
from tablero.operators import prep
from tablero.plans import cleaning
from tablero.session import new_run_dir
from tablero.sources.storage import TableStore
from tablero.sources.tables import read_table

STOCK = "inventario"
SHIFTS = "turnos"
SALES = "ventas_diarias"


def rename_shift_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Shift table with employee, bonus and date columns renamed in order."""
    shifts = read_table(spark, folder, SHIFTS)
    return prep.rename_columns(shifts, [("nombre_empleado", "empleado"),
                                        ("bono_pct", "bono_porcentaje"),
                                        ("fecha", "fecha_texto")])


RENAME_SHIFT_COLUMNS_SQL = """
SELECT turno_id, nombre_empleado AS empleado, departamento, fecha AS fecha_texto, hora_inicio,
       hora_fin, salario, activo, bono_pct AS bono_porcentaje FROM turnos
"""


def cast_stock_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Stock table with stock as numeric(12,2), the date as text and the update time as a date."""
    stock = read_table(spark, folder, STOCK)
    return prep.cast_columns(stock, {"stock_actual": "numeric(12,2)", "fecha": "string",
                                     "actualizado_en": "date"})


CAST_STOCK_COLUMNS_SQL = """
SELECT inventario_id, strftime(fecha, '%Y-%m-%d') AS fecha, sucursal, producto,
       CAST(stock_actual AS DECIMAL(12,2)) AS stock_actual, stock_minimo, estado,
       CAST(actualizado_en AS DATE) AS actualizado_en FROM inventario
"""


def fill_stock_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Stock table with missing stock levels and minimums set to 0."""
    stock = read_table(spark, folder, STOCK)
    return prep.fill_nulls(stock, ["stock_actual", "stock_minimo"], "0")


FILL_STOCK_NULLS_SQL = """
SELECT inventario_id, fecha, sucursal, producto, COALESCE(stock_actual, 0) AS stock_actual,
       COALESCE(stock_minimo, 0) AS stock_minimo, estado, actualizado_en FROM inventario
"""


def drop_stock_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Stock rows that have both a stock level and a state."""
    stock = read_table(spark, folder, STOCK)
    return prep.drop_nulls(stock, ["stock_actual", "estado"])


DROP_STOCK_NULLS_SQL = """
SELECT * FROM inventario WHERE stock_actual IS NOT NULL AND estado IS NOT NULL
"""


def stock_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Stock table with the shortfall below the minimum as a calculated column."""
    stock = read_table(spark, folder, STOCK)
    return prep.add_calculated(stock, "faltante", "stock_minimo - stock_actual")


STOCK_SHORTFALL_SQL = """
SELECT *, CAST(stock_minimo - stock_actual AS DOUBLE) AS faltante FROM inventario
"""


def shift_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Length of each shift in hours from its clock-time start and end."""
    shifts = read_table(spark, folder, SHIFTS)
    hours = prep.clock_duration(c("hora_inicio"), c("hora_fin"), "hours")
    return shifts.select("turno_id", "hora_inicio", "hora_fin", hours.alias("horas_turno"))


def _duck_clock_seconds(col: str) -> str:
    """DuckDB expression for seconds since midnight of a clock text, NULL if invalid."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    pat = "'^([0-9]{1,2})(:([0-9]{1,2})(:([0-9]{1,2}))?)?$'"
    h = f"TRY_CAST(regexp_extract({t}, {pat}, 1) AS INTEGER)"
    m = f"COALESCE(TRY_CAST(NULLIF(regexp_extract({t}, {pat}, 3), '') AS INTEGER), 0)"
    s = f"COALESCE(TRY_CAST(NULLIF(regexp_extract({t}, {pat}, 5), '') AS INTEGER), 0)"
    ok = (f"regexp_full_match({t}, {pat[1:-1]!r}) AND (({h} <= 23 AND {m} <= 59 AND {s} <= 59) "
          f"OR ({h} = 24 AND {m} = 0 AND {s} = 0))")
    return f"CASE WHEN {ok} THEN ({h} % 24) * 3600 + {m} * 60 + {s} END"


SHIFT_HOURS_SQL = f"""
SELECT turno_id, hora_inicio, hora_fin,
       CAST((((({_duck_clock_seconds('hora_fin')}) - ({_duck_clock_seconds('hora_inicio')}))
               % 86400 + 86400) % 86400) AS DOUBLE) / 3600.0 AS horas_turno
FROM turnos
"""


def trim_shift_text(spark: SparkSession, folder: str) -> DataFrame:
    """Employee names and salary text with surrounding spaces removed."""
    shifts = read_table(spark, folder, SHIFTS)
    return prep.trim_columns(shifts, ["nombre_empleado", "salario"]).select(
        "turno_id", "nombre_empleado", "salario")


TRIM_SHIFT_TEXT_SQL = """
SELECT turno_id, trim(nombre_empleado, ' ') AS nombre_empleado, trim(salario, ' ') AS salario
FROM turnos
"""


def lower_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Department names in lower case."""
    shifts = read_table(spark, folder, SHIFTS)
    return prep.lower_columns(shifts, ["departamento"]).select("turno_id", "departamento")


LOWER_DEPARTMENTS_SQL = "SELECT turno_id, lower(departamento) AS departamento FROM turnos"


def upper_stock_states(spark: SparkSession, folder: str) -> DataFrame:
    """Stock states in upper case, spaces kept."""
    stock = read_table(spark, folder, STOCK)
    return prep.upper_columns(stock, ["estado"]).select("inventario_id", "estado")


UPPER_STOCK_STATES_SQL = "SELECT inventario_id, upper(estado) AS estado FROM inventario"


def bonus_decimal_point(spark: SparkSession, folder: str) -> DataFrame:
    """Bonus percentages written with a decimal comma rewritten with a point."""
    shifts = read_table(spark, folder, SHIFTS)
    return prep.regex_replace(shifts, "bono_pct", r"^([0-9]+),([0-9]+)$", r"\1.\2").select(
        "turno_id", "bono_pct")


BONUS_DECIMAL_POINT_SQL = r"""
SELECT turno_id, regexp_replace(bono_pct, '^([0-9]+),([0-9]+)$', '\1.\2') AS bono_pct FROM turnos
"""


def parse_shift_fields(df: DataFrame) -> DataFrame:
    """Typed shift fields and a ``valid`` flag, plus the per-column failures.

    Returns the parsed table; failing (column, text) pairs are in the
    ``__failed`` array column, which callers drop or explode into a rejects
    table.
    """
    fields = {
        "fecha_d": ("fecha", coerce.parse_date(c("fecha"))),
        "inicio_t": ("hora_inicio", coerce.parse_clock(c("hora_inicio"))),
        "fin_t": ("hora_fin", coerce.parse_clock(c("hora_fin"))),
        "salario_n": ("salario", coerce.parse_decimal(c("salario"), T.DecimalType(10, 2))),
        "activo_b": ("activo", coerce.parse_bool(c("activo"))),
    }
    cols = [c("turno_id")]
    failures = []
    for out, (src, parsed) in fields.items():
        value = F.when(c(src) != "", parsed)
        cols.append(value.alias(out))
        failed = c(src).isNotNull() & (c(src) != "") & value.isNull()
        failures.append(F.when(failed, F.struct(F.lit(src).alias("column"),
                                                c(src).alias("text"))))
    failed_arr = F.filter(F.array(*failures), lambda x: x.isNotNull())
    return df.select(*cols, failed_arr.alias("__failed")).withColumn(
        "valid", F.size("__failed") == 0)


def parsed_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Shift fields parsed into dates, clock times, amounts and booleans, with validity.

    Failing fields are written to a rejects table (turno_id, column, text)
    under the session's workspace.
    """
    parsed = parse_shift_fields(read_table(spark, folder, SHIFTS))
    store = TableStore(spark, new_run_dir(spark, "shift_parse"))
    store.replace(shift_rejects(parsed), "turnos_rejects")
    return parsed.drop("__failed")


def shift_rejects(parsed: DataFrame) -> DataFrame:
    """One row per failing field of the parsed shifts: turno_id, column, text."""
    return parsed.select("turno_id", F.explode("__failed").alias("f")).select(
        "turno_id", "f.column", "f.text")


def _duck_shift_sql() -> str:
    clock = _duck_clock_seconds

    def fmt(col: str) -> str:
        s = clock(col)
        return (f"CASE WHEN {col} <> '' AND ({s}) IS NOT NULL THEN printf('%02d:%02d:%02d', "
                f"({s}) // 3600, (({s}) % 3600) // 60, ({s}) % 60) END")
    sal_t = "regexp_replace(salario, '^\\s+|\\s+$', '', 'g')"
    sal = (f"CASE WHEN salario <> '' AND regexp_full_match({sal_t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')"
           f" THEN TRY_CAST(ROUND(CAST({sal_t} AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END")
    act_t = "lower(regexp_replace(activo, '^\\s+|\\s+$', '', 'g'))"
    act = (f"CASE WHEN activo = '' THEN NULL WHEN {act_t} IN ('true','t','1','yes','y','si','sí') "
           f"THEN true WHEN {act_t} IN ('false','f','0','no','n') THEN false END")
    fec = ("CASE WHEN fecha <> '' AND regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
           "THEN TRY_CAST(fecha AS DATE) END")
    return f"""
WITH p AS (SELECT turno_id, fecha, hora_inicio, hora_fin, salario, activo,
                  {fec} AS fecha_d, {fmt('hora_inicio')} AS inicio_t, {fmt('hora_fin')} AS fin_t,
                  {sal} AS salario_n, {act} AS activo_b FROM turnos)
SELECT turno_id, fecha_d, inicio_t, fin_t, salario_n, activo_b,
       NOT ((fecha IS NOT NULL AND fecha <> '' AND fecha_d IS NULL)
         OR (hora_inicio IS NOT NULL AND hora_inicio <> '' AND inicio_t IS NULL)
         OR (hora_fin IS NOT NULL AND hora_fin <> '' AND fin_t IS NULL)
         OR (salario IS NOT NULL AND salario <> '' AND salario_n IS NULL)
         OR (activo IS NOT NULL AND activo <> '' AND activo_b IS NULL)) AS valid
FROM p
"""


PARSED_SHIFTS_SQL = _duck_shift_sql()

SALES_CLEANING_PLAN = {
    "intent": "tidy seller names, fill channels, drop incomplete sales, add net unit price",
    "operations": [
        {"op": "trim", "cols": ["vendedor"]},
        {"op": "lower", "cols": ["margen"]},
        {"op": "fill_nulls", "cols": ["canal"], "value": "desconocido"},
        {"op": "drop_nulls", "cols": ["total", "cantidad"]},
        # A sale of no units has no unit price.
        {"op": "add_calculated", "new_col": "precio_neto", "expr": "total / nullif(cantidad, 0)",
         "type": "numeric(12,2)"},
    ],
}


def cleaned_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table after the standard cleaning plan."""
    return cleaning.apply_plan(read_table(spark, folder, SALES), SALES_CLEANING_PLAN)


CLEANED_SALES_SQL = """
SELECT venta_id, fecha, registrado_en, trim(vendedor, ' ') AS vendedor, producto, categoria,
       sucursal, COALESCE(canal, 'desconocido') AS canal, cantidad, precio_unitario, descuento,
       total, pagado, devuelto, nota,
       CAST(sign(CAST(total * 100 AS BIGINT)) * sign(cantidad)
            * ((abs(CAST(total * 100 AS BIGINT)) * 2 + abs(cantidad)) // (2 * abs(cantidad)))
            / 100.0 AS DECIMAL(12,2)) AS precio_neto
FROM ventas_diarias WHERE total IS NOT NULL AND cantidad IS NOT NULL
"""


def filtered_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of coffee products sold outside the web channel by sellers starting 'cl'."""
    sales = read_table(spark, folder, SALES)
    out = prep.text_filter(sales, [("producto", "contains", "  CAFÉ "),
                                   ("canal", "notContains", "web"),
                                   ("vendedor", "startsWith", "cl")])
    return out.select("venta_id", "producto", "canal", "vendedor")


FILTERED_SALES_SQL = """
SELECT venta_id, producto, canal, vendedor FROM ventas_diarias
WHERE contains(lower(producto), lower('CAFÉ'))
  AND (canal IS NULL OR NOT contains(lower(canal), 'web'))
  AND starts_with(lower(vendedor), 'cl')
"""


def stock_page(spark: SparkSession, folder: str) -> DataFrame:
    """Page 3 (rows 101-150) of the stock table by stock level, highest first."""
    stock = read_table(spark, folder, STOCK)
    page = prep.sorted_page(stock, [F.col("stock_actual").desc_nulls_last(),
                                    F.col("inventario_id").asc()], page=3, page_size=50)
    return page.select("position", "inventario_id", "stock_actual", "total_count")


STOCK_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY stock_actual DESC NULLS LAST, inventario_id) AS position,
         inventario_id, stock_actual, COUNT(*) OVER () AS total_count FROM inventario)
WHERE position BETWEEN 101 AND 150
"""
