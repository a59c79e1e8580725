"""Row edits as change-set DataFrames: inserts, keyed updates, deletes and row ids.

A change set has one row per submitted change: ``change_id``, the key,
``operacion`` (``insert``, ``update`` or ``delete``, any case and spacing),
``cambios`` (column name to new value as text; a NULL value means "set to
NULL") and ``enviado_en``, the submission time that orders the changes.

Edits are joins, never per-row statements: deletes are an anti-join on the
keys, updates a left join with the last applied value per key and column
(one small map per key), inserts a union. A key's rows and its changes meet
in one task only after the changes were folded to one row per key, so a
hot key costs one map lookup per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablero.functions import coerce
from tablero.functions.names import c
from tablero.operators.rank import with_row_number


def normalized_changes(changes: DataFrame) -> DataFrame:
    """Change rows with ``op`` = trimmed, lower-cased ``operacion``."""
    return changes.withColumn("op", F.lower(F.trim(F.col("operacion"))))


def _entries(changes: DataFrame) -> DataFrame:
    """One row per (change, column, text value)."""
    return changes.select("*", F.explode_outer(F.map_entries("cambios")).alias("e")).select(
        "*", F.col("e.key").alias("col"), F.col("e.value").alias("val")).drop("e")


def _coercion_check(entries: DataFrame, schema: T.StructType) -> Column:
    """Per entry: NULL when fine, else the reason it cannot apply."""
    known = [f.name for f in schema.fields]
    reason = F.when(F.col("col").isNotNull() & ~F.col("col").isin(known),
                    F.concat(F.lit("unknown column "), F.col("col")))
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            continue
        _, ok = coerce.coerce_text(F.col("val"), f.dataType)
        reason = reason.when((F.col("col") == f.name) & ~ok,
                             F.format_string("value %s does not fit %s %s", F.col("val"),
                                             F.lit(f.name), F.lit(f.dataType.simpleString())))
    return reason


def validate_changes(changes: DataFrame, schema: T.StructType,
                     ignore_unknown: bool = False) -> DataFrame:
    """Changes with ``reason``: NULL for a valid change, else why it is rejected whole.

    A change is rejected when it names a column the table does not have
    (unless ``ignore_unknown``) or holds a value that does not convert to
    the column's type.
    """
    ent = _entries(changes)
    check = _coercion_check(ent, schema)
    if ignore_unknown:
        known = [f.name for f in schema.fields]
        check = F.when(F.col("col").isin(known), check)
    per_change = ent.withColumn("__r", check).groupBy("change_id").agg(
        F.min("__r").alias("reason"))
    return changes.join(per_change, "change_id", "left")


def coerced_columns(m: Column, schema: T.StructType, keep: DataFrame | None = None,
                    ) -> list[Column]:
    """Per table column: the typed value from map ``m`` where it has the key."""
    out = []
    for f in schema.fields:
        value, _ = coerce.coerce_text(m[f.name], f.dataType)
        if keep is None:
            out.append(F.when(F.map_contains_key(m, f.name), value)
                       .otherwise(F.lit(None).cast(f.dataType)).cast(f.dataType).alias(f.name))
        else:
            out.append(F.when(F.map_contains_key(m, f.name), value.cast(f.dataType))
                       .otherwise(c(f.name)).alias(f.name))
    return out


def last_values_per_key(updates: DataFrame, key: str) -> DataFrame:
    """``key, changes``: the last applied text value per column, as one map per key.

    Updates are ordered by ``(enviado_en, change_id)``; a NULL value wins
    like any other, so "set to NULL" differs from "unchanged".
    """
    ent = _entries(updates).where(F.col("col").isNotNull())
    order = F.struct(F.col("enviado_en"), F.col("change_id"))
    last = ent.groupBy(key, "col").agg(F.max_by(F.struct(F.col("val")), order).alias("v"))
    return last.groupBy(key).agg(F.map_from_entries(F.collect_list(
        F.struct(F.col("col"), F.col("v.val")))).alias("changes"))


def apply_updates(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """The table with valid ``updates`` applied to every row of each key."""
    folded = last_values_per_key(updates, key)
    j = table.join(folded, key, "left")
    m = F.col("changes")
    cols = coerced_columns(m, table.schema, keep=table)
    return j.select(*[F.when(m.isNull(), c(f.name)).otherwise(col).alias(f.name)
                      for f, col in zip(table.schema.fields, cols)])


def delete_keys(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose key is not in ``keys``."""
    return table.join(keys.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")


def merged_rows(table: DataFrame, edits: DataFrame, keys: Sequence[str], delete_others: bool = False) -> DataFrame:
    """``table`` after edits by a key of several columns, with ``change`` saying what became of a row.

    ``edits`` has one row per key: the ``keys`` and the columns to set; keys match by exact value
    and NULL matches nothing. Every row of a key is updated, and a key without rows is inserted
    with all other columns NULL. Rows of other keys are kept, or deleted with ``delete_others``.
    ``change`` is ``updated`` (some value differs), ``inserted``, ``deleted`` or ``kept``; deleted
    rows are still there to be counted. Both joins can be split where one key has very many rows.
    """
    new = edits.select(*[c(k).alias(f"__k{i}") for i, k in enumerate(keys)], F.struct(*[c(n) for n in edits.columns if n not in keys]).alias("__new"))
    match = [c(k) == F.col(f"__k{i}") for i, k in enumerate(keys)]
    values = {n: F.col("__new")[n] for n in edits.columns if n not in keys}
    found = F.col("__new").isNotNull()
    same = F.lit(True)
    for n, value in values.items():
        same = same & c(n).eqNullSafe(value.cast(table.schema[n].dataType))
    change = F.when(found & ~same, "updated").when(~found & F.lit(delete_others), "deleted").otherwise("kept")
    present = table.join(new, match, "left").select(
        *[(F.when(found, values[f.name].cast(f.dataType)).otherwise(c(f.name)) if f.name in values else c(f.name)).alias(f.name)
          for f in table.schema.fields], change.alias("change"))
    known = table.select(*[c(k) for k in keys]).distinct()
    missing = edits.where(F.forall(F.array(*[c(k).isNotNull() for k in keys]), lambda x: x)).join(known, list(keys), "left_anti").select(
        *[(c(f.name) if f.name in edits.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in table.schema.fields],
        F.lit("inserted").alias("change"))
    return present.unionByName(missing)


def rows_from_changes(inserts: DataFrame, schema: T.StructType) -> DataFrame:
    """One table row per insert: given columns coerced, others NULL, plus change fields."""
    cols = coerced_columns(F.col("cambios"), schema)
    return inserts.select("change_id", "enviado_en", *cols)


def has_known_key(schema: T.StructType) -> Column:
    names = F.array(*[F.lit(f.name) for f in schema.fields])
    return F.size(F.array_intersect(F.map_keys(F.col("cambios")), names)) > 0


def assign_row_ids(df: DataFrame, order: Sequence[Column], name: str = "row_id") -> DataFrame:
    """Give rows without an id a 0-based sequence number in ``order``.

    Rows that already carry an id in column ``name`` keep it; the others
    continue from the current maximum. The numbering is distributed (range
    partitions and per-partition offsets), so no task sees the whole table.
    """
    if name not in df.columns:
        return with_row_number(df, order, name, start=0).select(name, *df.columns)
    kept = df.where(F.col(name).isNotNull())
    start_row = kept.agg(F.max(name).alias("m")).first()
    start = 0 if start_row["m"] is None else int(start_row["m"]) + 1
    fresh = with_row_number(df.where(F.col(name).isNull()).drop(name), order, name, start=start)
    return kept.unionByName(fresh.select(*df.columns))


def changes_in_order(changes: DataFrame) -> Column:
    """The order in which changes apply."""
    return F.struct(F.col("enviado_en"), F.col("change_id"))


def first_delete_per_key(deletes: DataFrame, key: str) -> DataFrame:
    return deletes.groupBy(key).agg(F.min(changes_in_order(deletes)).alias("__deleted_at"))
