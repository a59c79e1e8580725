"""Finding out which cleaning operations a table needs, and drafting its cleaning plan."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablero.functions.coerce import strip_ws
from tablero.functions.names import c, quote
from tablero.sources.file_formats import NA_TOKENS

_NUMBER = r"^[+-]?[0-9]*\.?[0-9]+$"
_SHORT_INTEGER = r"^[+-]?[0-9]{1,18}$"
#: What drafted plans put in place of NULLs; conspicuous, to be reviewed before a plan is applied.
FILLERS = {T.StringType: "desconocido", T.BooleanType: "false", T.DateType: "1900-01-01",
           T.TimestampType: "1900-01-01 00:00:00", T.TimestampNTZType: "1900-01-01 00:00:00"}


def column_findings(df: DataFrame) -> DataFrame:
    """Per column of ``df`` that has any: how many values need attention, and why.

    ``n_null`` counts NULLs. The others are NULL except for text columns: ``n_untrimmed`` values
    begin or end with a space; ``n_cased`` have, spaces aside, a twin that differs only in case;
    ``n_numbers`` are numbers, ``n_whole`` of them integers of up to 18 digits; ``n_marks`` stand
    for a missing value; ``n_other`` are none of these.

    Texts are compared by hash, so long ones never pass through the shuffle.
    """
    nulls = df.agg(*[F.count_if(c(n).isNull()).alias(f"n{i}") for i, n in enumerate(df.columns)]).select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"n{i}").alias("n_null")) for i, n in enumerate(df.columns)])))
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    if not texts:
        return nulls.select("*", *[F.lit(None).cast("long").alias(n) for n in ("n_untrimmed", "n_cased", "n_numbers", "n_whole", "n_marks", "n_other")])
    values = df.select(F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), c(n).alias("v")) for n in texts])).alias("x")).select("x.*").where("v is not null")
    trimmed, bare = F.btrim("v"), strip_ws(F.col("v"))
    number, mark = bare.rlike(_NUMBER), bare.isin(sorted(NA_TOKENS))
    twins = values.groupBy("column_name", F.unhex(F.md5(F.lower(trimmed))).alias("folded")).agg(
        F.count("*").alias("n"), F.min(F.xxhash64(trimmed)).alias("least"), F.max(F.xxhash64(trimmed)).alias("greatest"),
        F.count_if(F.col("v") != trimmed).alias("n_untrimmed"), F.count_if(number).alias("n_numbers"),
        F.count_if(bare.rlike(_SHORT_INTEGER)).alias("n_whole"), F.count_if(mark).alias("n_marks"), F.count_if(~number & ~mark).alias("n_other"))
    found = twins.groupBy("column_name").agg(
        F.sum("n_untrimmed").alias("n_untrimmed"), F.sum(F.when(F.col("least") != F.col("greatest"), F.col("n")).otherwise(0)).alias("n_cased"),
        *[F.sum(n).alias(n) for n in ("n_numbers", "n_whole", "n_marks", "n_other")])
    return nulls.join(found, "column_name", "left")


def needed_operations(findings: DataFrame) -> DataFrame:
    """``column_name, operation, n_rows``: the cleaning operations that concern any row.

    A text column needs a ``cast`` if all its values are numbers or marks of missing values.
    """
    return findings.select("column_name", F.inline(F.array(*[F.struct(F.lit(op).alias("operation"), n.alias("n_rows")) for op, n in (
        ("fill_nulls", F.col("n_null")), ("trim", F.col("n_untrimmed")), ("lower", F.col("n_cased")),
        ("cast", F.when(F.col("n_other") == 0, F.col("n_numbers"))))]))).where("n_rows > 0")


def draft_plan(findings: Sequence[Row], schema: T.StructType) -> dict[str, Any]:
    """A cleaning plan that does what the collected ``findings`` of a table call for.

    Marks of missing values become NULL before a column is cast; NULLs are filled last, with
    ``FILLERS`` or 0. Columns of other types keep their NULLs.
    """
    found = {r["column_name"]: r for r in findings}
    present = [f for f in schema if f.name in found]
    casts = {f.name: "bigint" if found[f.name]["n_whole"] == found[f.name]["n_numbers"] else "double" for f in present
             if found[f.name]["n_numbers"] and not found[f.name]["n_other"]}
    operations: list[dict[str, Any]] = []
    if trim := [f.name for f in present if found[f.name]["n_untrimmed"]]:
        operations.append({"op": "trim", "cols": trim})
    marks = ", ".join(f"'{m}'" for m in sorted(NA_TOKENS))
    for name in casts:
        if found[name]["n_marks"]:
            text = quote(name)
            operations.append({"op": "add_calculated", "new_col": name,
                               "expr": f"if(regexp_replace({text}, r'^\\s+|\\s+$', '') in ({marks}), null, {text})"})
    if casts:
        operations.append({"op": "cast", "types": casts})
    if lower := [f.name for f in present if found[f.name]["n_cased"] and f.name not in casts]:
        operations.append({"op": "lower", "cols": lower})
    fills: dict[str, list[str]] = {}
    for f in present:
        if found[f.name]["n_null"] or (f.name in casts and found[f.name]["n_marks"]):
            filler = "0" if f.name in casts or isinstance(f.dataType, T.NumericType) else FILLERS.get(type(f.dataType))
            if filler is not None:
                fills.setdefault(filler, []).append(f.name)
    operations += [{"op": "fill_nulls", "cols": cols, "value": value} for value, cols in fills.items()]
    return {"intent": "suggested from the data", "operations": operations}
