"""Cleaning plans: an ordered JSON list of steps applied as one change.

A plan looks like::

    {"intent": "tidy names",
     "operations": [
        {"op": "trim", "cols": ["vendedor"]},
        {"op": "lower", "cols": ["departamento"]},
        {"op": "upper", "cols": ["estado"]},
        {"op": "regex_replace", "col": "salario", "pattern": "[^0-9.]", "repl": ""},
        {"op": "rename", "mapping": {"old": "new"}},
        {"op": "cast", "types": {"stock": "int"}},
        {"op": "fill_nulls", "cols": ["canal"], "value": "desconocido"},
        {"op": "drop_nulls", "cols": ["total"]},
        {"op": "add_calculated", "new_col": "neto", "expr": "total / cantidad",
         "type": "numeric(12,2)"},
        {"op": "add_calculated", "new_col": "horas", "start": "hora_inicio",
         "end": "hora_fin", "unit": "hours"}]}

The whole plan is validated before any step runs: an unknown operation
rejects it. Steps then fold into one DataFrame, each seeing the previous
result; columns a step names that do not exist (any more) are skipped.
Because the result is one lazy plan, Catalyst fuses the steps into a single
scan, and writing it through a staged location makes it all or nothing.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from tablero.operators import prep

# Operations a plan may use.
ALLOWED_OPS = ("trim", "lower", "upper", "regex_replace", "rename", "cast",
               "fill_nulls", "drop_nulls", "add_calculated")


class PlanError(ValueError):
    """The plan is malformed or names an unknown operation."""


def parse_plan(plan: str | Mapping[str, Any]) -> list[dict[str, Any]]:
    """The plan's operations, after checking every one is allowed."""
    data = json.loads(plan) if isinstance(plan, str) else plan
    ops = data.get("operations") if isinstance(data, Mapping) else None
    if not isinstance(ops, list):
        raise PlanError("a plan needs an 'operations' list")
    for i, op in enumerate(ops):
        if not isinstance(op, Mapping) or op.get("op") not in ALLOWED_OPS:
            name = op.get("op") if isinstance(op, Mapping) else op
            raise PlanError(f"operation {i} is not allowed: {name!r}")
    return [dict(op) for op in ops]


def _present(df: DataFrame, cols) -> list[str]:
    return [x for x in (cols or []) if x in df.columns]


def apply_step(df: DataFrame, op: Mapping[str, Any]) -> DataFrame:
    """One plan step; names of columns that do not exist are skipped."""
    kind = op["op"]
    if kind in ("trim", "lower", "upper"):
        cols = _present(df, op.get("cols"))
        if not cols:
            return df
        fn = {"trim": prep.trim_columns, "lower": prep.lower_columns,
              "upper": prep.upper_columns}[kind]
        return fn(df, cols)
    if kind == "regex_replace":
        if op.get("col") not in df.columns:
            return df
        return prep.regex_replace(df, op["col"], op["pattern"], op.get("repl", ""))
    if kind == "rename":
        mapping = [(a, b) for a, b in (op.get("mapping") or {}).items() if a in df.columns]
        return prep.rename_columns(df, mapping) if mapping else df
    if kind == "cast":
        types = {k: v for k, v in (op.get("types") or {}).items() if k in df.columns}
        return prep.cast_columns(df, types, validate=False) if types else df
    if kind == "fill_nulls":
        cols = _present(df, op.get("cols"))
        return prep.fill_nulls(df, cols, str(op.get("value", ""))) if cols else df
    if kind == "drop_nulls":
        requested = op.get("cols") or []
        cols = _present(df, requested)
        return prep.drop_nulls(df, cols)
    if kind == "add_calculated":
        if op.get("start") and op.get("end"):
            if op["start"] not in df.columns or op["end"] not in df.columns:
                return df
            return prep.add_duration(df, op["new_col"], op["start"], op["end"],
                                     op.get("unit", "hours"))
        return prep.add_calculated(df, op["new_col"], op["expr"], op.get("type"))
    raise PlanError(f"unknown operation {kind!r}")


def apply_plan(df: DataFrame, plan: str | Mapping[str, Any]) -> DataFrame:
    """Validate the whole plan, then fold its steps into one DataFrame."""
    ops = parse_plan(plan)
    out = df
    for op in ops:
        out = apply_step(out, op)
    return out
