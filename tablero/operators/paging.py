"""Pages of a large table stored in order, so that page 100,000 costs about as much as page 1.

The table is written once in ranges of its order, with the number of rows in each. A page lies in
one or two ranges (more if it is longer than a range), and only those are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.operators.prep import page_start, rows_at
from tablero.sources.storage import TableStore

_RANGE = "page_range"


def store_in_order(df: DataFrame, order: Sequence[Column], store: TableStore, name: str, rows_per_range: int = 1_000_000) -> None:
    """Store ``df`` as table ``name`` for ``stored_page``, replacing what it held.

    ``order`` should end in a key: rows that are equal in all its columns share one range.
    """
    total = df.count()
    placed = df.repartitionByRange(total // rows_per_range + 1, *order).withColumn(_RANGE, F.spark_partition_id())
    # A partitioned folder without rows would have no columns.
    store.replace(placed, name, partition_by=[_RANGE] if total else None)
    counts = store.read(name).groupBy(_RANGE).agg(F.count("*").alias("n"))
    # One task adds up the counts, of which there is one per range.
    so_far = F.sum("n").over(Window.orderBy(_RANGE))
    store.replace(counts.select(_RANGE, (so_far - F.col("n")).alias("first"), so_far.alias("end")), f"{name}_ranges")


def stored_page(store: TableStore, name: str, order: Sequence[Column], page: int = 1, page_size: int = 50) -> DataFrame:
    """One page of a table stored by ``store_in_order`` in the same ``order``.

    Gives the table's columns with ``position``, counted from 1, and ``total_count``. A negative
    ``page`` counts from the end: -1 is the last one. There are no rows past the end.
    """
    ranges = store.read(f"{name}_ranges")
    total = ranges.agg(F.max("end")).first()[0] or 0
    if page < 0:
        page = max(1, -(-total // page_size) + 1 + page)
    skip = page_start(page, page_size)
    held = ranges.where((F.col("first") < skip + page_size) & (F.col("end") > skip)).collect()
    rows = store.read(name).where(F.col(_RANGE).isin([r[_RANGE] for r in held])).drop(_RANGE)
    before = min((r["first"] for r in held), default=skip)
    return rows_at(rows, order, skip - before, page_size, skip, total)
