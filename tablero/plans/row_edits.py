"""Applying a batch of submitted row edits to a keyed table.

The batch is a change set (see ``tablero.operators.edits``). Changes are
validated first; rejected ones go to a quarantine table with their reason
and change nothing. Valid updates set cells (last change per key and
column wins), deletes remove every row of their key, and inserts append
rows with fresh keys. The result is written as a new version of the table,
so readers see either the old or the whole new table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.operators import edits
from tablero.operators.rank import with_row_number


@dataclass
class EditResult:
    table: DataFrame        # the edited table
    report: DataFrame       # op, n_changes, n_rejected, n_rows_matched
    quarantine: DataFrame   # rejected changes with their reason


def apply_change_set(table: DataFrame, changes: DataFrame, key: str,
                     stamp_column: str | None = None) -> EditResult:
    """Apply updates, deletes and inserts in submission order.

    Only the order among updates can change a result: deletes remove a key
    for good, and inserts get keys no earlier change could name. Inserts
    take new keys after the current maximum, numbered in submission order;
    ``stamp_column``, when given, receives the insert's submission time.
    """
    schema = table.schema
    norm = edits.normalized_changes(changes)
    checked = edits.validate_changes(norm, schema)
    known_ops = F.col("op").isin("update", "delete", "insert")
    bad = checked.where(F.col("reason").isNotNull() | ~known_ops).withColumn(
        "reason", F.coalesce("reason", F.concat(F.lit("unknown operation "), F.col("operacion"))))
    good = checked.where(F.col("reason").isNull() & known_ops).drop("reason")

    updates = good.where(F.col("op") == "update")
    deletes = good.where(F.col("op") == "delete")
    inserts = good.where(F.col("op") == "insert")

    kept = edits.delete_keys(table, deletes, key)
    updated = edits.apply_updates(kept, updates, key)

    start = table.agg(F.max(key).alias("m")).first()["m"]
    start = 0 if start is None else int(start) + 1
    new_rows = edits.rows_from_changes(inserts, schema)
    if stamp_column:
        new_rows = new_rows.withColumn(stamp_column, F.col("enviado_en").cast(
            schema[stamp_column].dataType))
    new_rows = with_row_number(new_rows.drop(key), [F.col("enviado_en"), F.col("change_id")],
                               key, start=start)
    new_rows = new_rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    edited = updated.unionByName(new_rows)

    # Matched rows: an update matches the rows of its key not deleted before it.
    key_rows = table.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    first_del = edits.first_delete_per_key(deletes, key)
    upd = (updates.select(key, edits.changes_in_order(updates).alias("__at"))
           .join(first_del, key, "left")
           .where(F.col("__deleted_at").isNull() | (F.col("__at") < F.col("__deleted_at"))))
    upd_matched = (upd.select(key).distinct().join(key_rows, key)
                   .agg(F.coalesce(F.sum("__rows"), F.lit(0)).alias("n")))
    del_matched = (deletes.select(key).distinct().join(key_rows, key)
                   .agg(F.coalesce(F.sum("__rows"), F.lit(0)).alias("n")))
    counts = checked.groupBy("op").agg(
        F.count_if(F.col("reason").isNull()).alias("n_changes"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"))
    matched = (upd_matched.select(F.lit("update").alias("op"), F.col("n").alias("n_rows_matched"))
               .unionByName(del_matched.select(F.lit("delete").alias("op"),
                                               F.col("n").alias("n_rows_matched"))))
    report = counts.join(matched, "op", "left").withColumn(
        "n_rows_matched", F.coalesce("n_rows_matched",
                                     F.when(F.col("op") == "insert", F.col("n_changes"))
                                     .otherwise(F.lit(0))).cast("long"))
    return EditResult(edited, report, bad.select("change_id", "operacion", key, "cambios",
                                                 "enviado_en", "reason"))
