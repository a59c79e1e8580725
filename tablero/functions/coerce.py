"""Parsing text into typed values, as column expressions.

Uploaded tables and edit forms carry every value as text. These builders turn
a string Column into a typed Column plus a boolean Column telling whether a
non-empty input parsed. Everything stays in Catalyst expressions (regular
expressions and ``try_cast``), so parsing runs inside whole-stage codegen.

Rules, shared by row edits, cleaning steps and the shift-table parser:

- exactly empty text is NULL and counts as parsed;
- booleans: trimmed and lower-cased, one of the words below;
- integers and numbers: surrounding white space ignored (tabs too);
- dates: ISO ``yyyy-MM-dd`` only;
- timestamps: ISO date and time with a space or ``T`` between them;
- clock times: ``H``, ``H:M`` or ``H:M:S`` after trimming, hour 0-23, or hour
  24 with zero minutes and seconds, which reads as midnight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words read as true and as false, after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "1", "yes", "y", "si", "sí"]
FALSE_WORDS = ["false", "f", "0", "no", "n"]

_INT_RE = r"^[+-]?[0-9]+$"
_PLAIN_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_NUMBER_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$"
_CLOCK_RE = r"^([0-9]{1,2})(:([0-9]{1,2})(:([0-9]{1,2}))?)?$"


def strip_ws(s: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines)."""
    return F.regexp_replace(s, r"^\s+|\s+$", "")


def _try_cast(s: Column, dtype: T.DataType) -> Column:
    return s.try_cast(dtype)


def parse_bool(s: Column) -> Column:
    t = F.lower(strip_ws(s))
    return (F.when(t.isin(TRUE_WORDS), F.lit(True))
            .when(t.isin(FALSE_WORDS), F.lit(False)))


def parse_integer(s: Column, dtype: T.DataType = T.LongType()) -> Column:
    t = strip_ws(s)
    as_long = F.when(t.rlike(_INT_RE), _try_cast(t, T.LongType()))
    if isinstance(dtype, T.LongType):
        return as_long
    return _try_cast(as_long, dtype)


def parse_double(s: Column) -> Column:
    t = strip_ws(s)
    return F.when(t.rlike(_NUMBER_RE), _try_cast(t, T.DoubleType()))


def parse_decimal(s: Column, dtype: T.DecimalType) -> Column:
    """Number text rounded half away from zero to the type's scale."""
    t = strip_ws(s)
    wide = F.when(t.rlike(_PLAIN_NUMBER_RE), _try_cast(t, T.DecimalType(38, 10)))
    rounded = F.round(wide, dtype.scale)
    return _try_cast(rounded, dtype)


def parse_date(s: Column) -> Column:
    return F.when(s.rlike(_DATE_RE), _try_cast(s, T.DateType()))


def parse_timestamp(s: Column, dtype: T.DataType = T.TimestampNTZType()) -> Column:
    t = strip_ws(s)
    return F.when(t.rlike(_TIMESTAMP_RE), _try_cast(F.regexp_replace(t, "T", " "), dtype))


def clock_seconds(s: Column) -> Column:
    """Seconds since midnight of a clock-time text, NULL when invalid."""
    t = strip_ws(s)
    h = _try_cast(F.regexp_extract(t, _CLOCK_RE, 1), T.IntegerType())
    m = F.coalesce(_try_cast(F.nullif(F.regexp_extract(t, _CLOCK_RE, 3), F.lit("")),
                             T.IntegerType()), F.lit(0))
    sec = F.coalesce(_try_cast(F.nullif(F.regexp_extract(t, _CLOCK_RE, 5), F.lit("")),
                               T.IntegerType()), F.lit(0))
    valid = t.rlike(_CLOCK_RE) & (
        ((h <= 23) & (m <= 59) & (sec <= 59)) | ((h == 24) & (m == 0) & (sec == 0)))
    return F.when(valid, (h % 24) * 3600 + m * 60 + sec)


def format_clock(seconds: Column) -> Column:
    """``HH:mm:ss`` text of seconds since midnight."""
    return F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600).cast("int"),
                           F.floor((seconds % 3600) / 60).cast("int"),
                           (seconds % 60).cast("int"))


def parse_clock(s: Column) -> Column:
    secs = clock_seconds(s)
    return F.when(secs.isNotNull(), format_clock(secs))


def parse_as(s: Column, dtype: T.DataType) -> Column:
    """Typed value of text ``s`` for a column of type ``dtype``; NULL if it fails."""
    if isinstance(dtype, T.StringType):
        return s
    if isinstance(dtype, T.BooleanType):
        return parse_bool(s)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return parse_integer(s, dtype)
    if isinstance(dtype, T.DecimalType):
        return parse_decimal(s, dtype)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return _try_cast(parse_double(s), dtype)
    if isinstance(dtype, T.DateType):
        return parse_date(s)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return parse_timestamp(s, dtype)
    return _try_cast(s, dtype)


def coerce_text(s: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, ok): exactly empty text gives NULL; ok is False when text failed."""
    value = F.when(s != "", parse_as(s, dtype))
    ok = s.isNull() | (s == "") | value.isNotNull()
    return value, ok
