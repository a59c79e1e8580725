"""Type names as users write them, mapped to Spark types."""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Aliases accepted by the cast and calculated-column steps, in the spelling of
# the SQL dialects users know (PostgreSQL and MySQL names included).
TYPE_ALIASES = {
    "int": T.IntegerType(), "integer": T.IntegerType(), "int4": T.IntegerType(),
    "smallint": T.ShortType(), "int2": T.ShortType(),
    "bigint": T.LongType(), "int8": T.LongType(), "long": T.LongType(),
    "float": T.DoubleType(), "double": T.DoubleType(), "double precision": T.DoubleType(),
    "float8": T.DoubleType(), "real": T.FloatType(), "float4": T.FloatType(),
    "string": T.StringType(), "text": T.StringType(), "varchar": T.StringType(),
    "char": T.StringType(), "uuid": T.StringType(),
    "boolean": T.BooleanType(), "bool": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampNTZType(), "datetime": T.TimestampNTZType(),
    "timestamp without time zone": T.TimestampNTZType(),
    "timestamptz": T.TimestampType(), "timestamp with time zone": T.TimestampType(),
    "numeric": T.DecimalType(38, 10), "decimal": T.DecimalType(38, 10),
    "money": T.DecimalType(19, 2),
    "bytea": T.BinaryType(), "binary": T.BinaryType(),
}

_DECIMAL = re.compile(r"^(numeric|decimal)\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)$")
_SIZED_TEXT = re.compile(r"^(varchar|char|character varying|character)\s*\(\s*\d+\s*\)$")

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
NUMERIC = INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


def parse_type_name(name: str) -> T.DataType:
    """Spark type for a user-written type name such as ``numeric(10,2)``."""
    key = " ".join(name.strip().lower().split())
    if key in TYPE_ALIASES:
        return TYPE_ALIASES[key]
    m = _DECIMAL.match(key)
    if m:
        precision = int(m.group(2))
        scale = int(m.group(3) or 0)
        return T.DecimalType(precision, scale)
    if _SIZED_TEXT.match(key):
        return T.StringType()
    return T._parse_datatype_string(name)


def is_numeric(dtype: T.DataType) -> bool:
    """True for integer, floating and decimal types."""
    return isinstance(dtype, NUMERIC)


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, INTEGRAL)


def is_profile_numeric(dtype: T.DataType) -> bool:
    """Types the profiler treats as measures: int, bigint, decimal, float, double.

    Small integers are codes more often than measures, so they are left out.
    """
    return isinstance(dtype, (T.IntegerType, T.LongType, T.FloatType,
                              T.DoubleType, T.DecimalType))


def is_temporal(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType))


def type_label(dtype: T.DataType) -> str:
    """Short SQL name of a type, as shown in profiles (``int``, ``decimal(12,2)``)."""
    return dtype.simpleString()
