"""Cleaning steps: each takes a DataFrame and returns a new one.

Steps are projections or filters, so a chain of them collapses into one
scan-project-filter stage (``CollapseProject``, ``CombineFilters``). Steps
that must fail the whole call on a bad value (casts) validate with one
aggregate before returning, so the caller never receives a DataFrame that
would blow up halfway through a write.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablero.functions import coerce
from tablero.functions.names import c
from tablero.functions.types import is_integral, parse_type_name


class StepError(ValueError):
    """A cleaning step cannot be applied to this table."""


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Rename columns in mapping order; a target name that already exists is an error.

    Names match exactly. Each rename sees the names left by the previous ones,
    and every column keeps its position.
    """
    pairs = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    names = list(df.columns)
    for old, new in pairs:
        if old not in names:
            raise StepError(f"column {old!r} does not exist")
        if new != old and new in names:
            raise StepError(f"cannot rename {old!r} to {new!r}: the name exists")
        names[names.index(old)] = new
    return df.toDF(*names)


def _cast_expr(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast rounding to the nearest integer for integer targets instead of truncating."""
    if is_integral(target) and not is_integral(source) and isinstance(
            source, (T.FloatType, T.DoubleType)):
        return F.bround(col, 0).cast(target)
    if is_integral(target) and isinstance(source, T.DecimalType):
        return F.round(col, 0).cast(target)
    if is_integral(target) and isinstance(source, T.StringType):
        return F.round(col.cast(T.DecimalType(38, 10)), 0).cast(target)
    if isinstance(target, T.StringType) and isinstance(source, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(target, T.StringType) and isinstance(source, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    if isinstance(target, T.DecimalType) and isinstance(source, T.StringType):
        return F.round(coerce.strip_ws(col).cast(T.DecimalType(38, 10)), target.scale).cast(target)
    return col.cast(target)


def cast_columns(df: DataFrame, casts: Mapping[str, str], validate: bool = True) -> DataFrame:
    """Change column types; one value that cannot be converted fails the whole call.

    Types are aliases (``int``, ``float``, ``string``, ``date``,
    ``timestamp``) or SQL names such as ``numeric(10,2)``. Casting to an
    integer type rounds. With ``validate`` the table is checked in one
    aggregate before the new DataFrame is returned.
    """
    targets = {}
    for name, type_name in casts.items():
        if name not in df.columns:
            raise StepError(f"column {name!r} does not exist")
        targets[name] = parse_type_name(type_name)
    schema = {f.name: f.dataType for f in df.schema.fields}
    exprs = {n: _cast_expr(c(n), schema[n], t) for n, t in targets.items()}
    if validate:
        bad = []
        for n, t in targets.items():
            safe = _try_version(c(n), schema[n], t)
            bad.append(F.count_if(c(n).isNotNull() & safe.isNull()).alias(n))
        counts = df.agg(*bad).first().asDict()
        failing = {n: k for n, k in counts.items() if k}
        if failing:
            raise StepError(f"values that cannot be converted: {failing}")
    return df.select(*[exprs[n].alias(n) if n in exprs else c(n) for n in df.columns])


def _try_version(col: Column, source: T.DataType, target: T.DataType) -> Column:
    if isinstance(source, T.StringType):
        if isinstance(target, T.DecimalType):
            return coerce.parse_decimal(col, target)
        if is_integral(target):
            wide = coerce.parse_decimal(col, T.DecimalType(38, 10))
            return F.round(wide, 0).try_cast(target)
        if isinstance(target, (T.DoubleType, T.FloatType)):
            return coerce.parse_double(col)
        if isinstance(target, T.DateType):
            return coerce.parse_date(col)
        if isinstance(target, (T.TimestampType, T.TimestampNTZType)):
            return coerce.parse_timestamp(col, target)
        if isinstance(target, T.BooleanType):
            return coerce.parse_bool(col)
    if is_integral(target) and isinstance(source, (T.FloatType, T.DoubleType)):
        return F.bround(col, 0).try_cast(target)
    if is_integral(target) and isinstance(source, T.DecimalType):
        return F.round(col, 0).try_cast(target)
    return _cast_expr(col, source, target) if isinstance(target, T.StringType) else col.try_cast(target)


def fill_nulls(df: DataFrame, columns: Sequence[str], value: str) -> DataFrame:
    """Replace NULLs in ``columns`` with ``value``, given as text and converted per column."""
    schema = {f.name: f.dataType for f in df.schema.fields}
    missing = [x for x in columns if x not in schema]
    if missing:
        raise StepError(f"columns do not exist: {missing}")
    fills = {}
    for name in columns:
        typed = coerce.parse_as(F.lit(value), schema[name])
        fills[name] = F.coalesce(c(name), typed).alias(name)
    return df.select(*[fills.get(n, c(n)) for n in df.columns])


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Delete rows where any of ``columns`` is NULL; an empty list deletes nothing.

    NaN and empty text are values, not NULLs.
    """
    if not columns:
        return df
    cond = None
    for name in columns:
        if name not in df.columns:
            raise StepError(f"column {name!r} does not exist")
        term = c(name).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def add_calculated(df: DataFrame, name: str, expression: str, type_name: str | None = None,
                   ) -> DataFrame:
    """Add or overwrite a column computed per row from a SQL expression.

    A new column is double unless ``type_name`` is given, and goes last. An
    existing column keeps its type (unless one is given) and its position.
    Casts to integer and decimal types round half away from zero.
    """
    value = F.expr(expression)
    if name in df.columns:
        target = parse_type_name(type_name) if type_name else df.schema[name].dataType
    else:
        target = parse_type_name(type_name) if type_name else T.DoubleType()
    if isinstance(target, T.DecimalType):
        typed = F.round(value.cast(T.DecimalType(38, 18)), target.scale).cast(target)
    elif is_integral(target):
        typed = F.round(value, 0).cast(target)
    else:
        typed = value.cast(target)
    if name in df.columns:
        return df.select(*[typed.alias(n) if n == name else c(n) for n in df.columns])
    return df.select(*[c(n) for n in df.columns], typed.alias(name))


DURATION_UNITS = {"seconds": 1.0, "minutes": 60.0, "hours": 3600.0}


def clock_duration(start: Column, end: Column, unit: str = "hours") -> Column:
    """Length from clock time ``start`` to ``end`` (text), wrapping past midnight.

    22:00 to 06:00 is 8 hours; equal times give 0; an invalid time gives NULL.
    """
    a = coerce.clock_seconds(start)
    b = coerce.clock_seconds(end)
    return (F.pmod(b - a, F.lit(86400)) / F.lit(DURATION_UNITS[unit])).cast("double")


def timestamp_duration(start: Column, end: Column, unit: str = "hours") -> Column:
    """Length from timestamp ``start`` to ``end`` in ``unit``, negative when end is earlier."""
    seconds = (F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))) / 1e6
    return (seconds / F.lit(DURATION_UNITS[unit])).cast("double")


def add_duration(df: DataFrame, name: str, start: str, end: str, unit: str = "hours") -> DataFrame:
    """Add the duration between two columns in ``unit``, or as an ``interval``.

    Text or clock-time columns are read as clock times and wrap past
    midnight; date and timestamp columns are subtracted as instants.
    """
    if unit == "interval":
        seconds = add_duration(df, name, start, end, "seconds")
        return seconds.withColumn(name, F.make_dt_interval(secs=c(name).cast("decimal(18,6)")))
    if unit not in DURATION_UNITS:
        raise StepError(f"unknown unit {unit!r}")
    st = df.schema[start].dataType
    if isinstance(st, T.StringType):
        value = clock_duration(c(start), c(end), unit)
    else:
        value = timestamp_duration(c(start), c(end), unit)
    return df.select(*[c(n) for n in df.columns if n != name], value.alias(name))


def _map_text(df: DataFrame, columns: Sequence[str], fn) -> DataFrame:
    missing = [x for x in columns if x not in df.columns]
    if missing:
        raise StepError(f"columns do not exist: {missing}")
    todo = set(columns)
    return df.select(*[fn(c(n)).alias(n) if n in todo else c(n) for n in df.columns])


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip leading and trailing spaces (the space character only)."""
    return _map_text(df, columns, lambda x: F.trim(x))


def lower_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lower-case text by Unicode rules."""
    return _map_text(df, columns, F.lower)


def upper_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Upper-case text by Unicode rules."""
    return _map_text(df, columns, F.upper)


def _java_replacement(repl: str) -> str:
    r"""Turn a replacement with ``\1`` group references into Java's ``$1`` form.

    A literal ``$`` and a literal backslash stay literal.
    """
    out = []
    i = 0
    while i < len(repl):
        ch = repl[i]
        if ch == "\\" and i + 1 < len(repl) and repl[i + 1].isdigit():
            out.append("$" + repl[i + 1])
            i += 2
            continue
        if ch == "$":
            out.append("\\$")
        elif ch == "\\":
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def regex_replace(df: DataFrame, column: str, pattern: str, replacement: str = "") -> DataFrame:
    r"""Replace every match of ``pattern`` in the column's text; ``\1`` refers to group 1."""
    re.compile(pattern)
    repl = _java_replacement(replacement)
    return _map_text(df, [column], lambda x: F.regexp_replace(x.cast("string"), pattern, repl))


TEXT_FILTERS = ("contains", "notContains", "equals", "startsWith", "endsWith")


def text_filter(df: DataFrame, conditions: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Grid-style text filters ``(column, kind, value)``, ANDed, ignoring case.

    The value is trimmed; a blank value drops its condition. Column values
    are compared untrimmed after Unicode lower-casing. A NULL column value
    passes only ``notContains``.
    """
    cond = None
    for column, kind, value in conditions:
        if kind not in TEXT_FILTERS:
            raise StepError(f"unknown filter {kind!r}")
        v = (value or "").strip(" ")
        if not v:
            continue
        x = F.lower(c(column).cast("string"))
        lv = F.lower(F.lit(v))
        if kind == "contains":
            term = x.contains(lv)
        elif kind == "notContains":
            term = x.isNull() | ~x.contains(lv)
        elif kind == "equals":
            term = x == lv
        elif kind == "startsWith":
            term = x.startswith(lv)
        else:
            term = x.endswith(lv)
        term = F.coalesce(term, F.lit(False))
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def sorted_page(df: DataFrame, order: Sequence[Column], page: int = 1, page_size: int = 50,
                ) -> DataFrame:
    """One page of the table in ``order`` with a 1-based ``position`` and ``total_count``.

    ``order`` should end in a key so pages do not overlap. Spark keeps only
    the first ``page * page_size`` rows per partition, so the cost is a scan
    plus a bounded top-k, whatever the table size. For pages far into a large
    table, store it in order once (``operators.paging``).
    """
    skip = page_start(page, page_size)
    return rows_at(df, order, skip, page_size, skip, df.count())


def page_start(page: int, page_size: int) -> int:
    """How many rows come before a page."""
    if page < 1 or page_size < 1:
        raise StepError("page and page_size start at 1")
    return (page - 1) * page_size


def rows_at(df: DataFrame, order: Sequence[Column], skip: int, n: int, before: int, total: int) -> DataFrame:
    """The ``n`` rows after the first ``skip`` in ``order``, numbered from ``before + 1``, with ``total_count``."""
    rows = df.orderBy(*order).offset(skip).limit(n)
    numbered = rows.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + before).cast("long"))
    return numbered.withColumn("total_count", F.lit(total).cast("long"))
