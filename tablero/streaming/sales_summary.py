"""A summary of sales per branch and month that stays right while raw rows stream in.

Each micro-batch stores the current version of every sale that it has rows of. Where an earlier
batch left an older version, that one is taken out of its branch and month and the new one added.
These differences are added to the summary of the batch before. Versions and summaries are stored
per batch, so a replayed batch writes the same ones again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.operators.versions import current_versions
from tablero.sources.storage import TableStore

_SALE, _AT = "venta_id", "registrado_en"


def _versions(sales: DataFrame) -> DataFrame:
    """The current version of every sale in ``sales``."""
    return current_versions(sales.select(_SALE, _AT, "sucursal", "fecha", "total"), _SALE, _AT)


def _counted(versions: DataFrame, sign: int) -> DataFrame:
    """What ``versions`` add to (or, with a ``sign`` of -1, take from) their branches and months."""
    cents = F.coalesce((F.col("total") * 100).cast("long"), F.lit(0))
    return versions.select(F.col("sucursal").alias("branch"), F.trunc("fecha", "month").alias("month"), F.lit(sign).cast("long").alias("n_sales"),
                           F.when(F.col("total").isNotNull(), sign).otherwise(0).cast("long").alias("n_totals"), (cents * sign).alias("cents"))


def _versions_name(batch_id: int) -> str:
    return f"sales-versions-{batch_id:012d}"


def summary_changes(store: TableStore, batch_id: int) -> DataFrame:
    """What the stored versions of a batch change in the summary of the batches before it."""
    new = store.read(_versions_name(batch_id))
    earlier = [store.read(n) for n in store.names() if n.startswith("sales-versions-") and n < _versions_name(batch_id)]
    if not earlier:
        return _counted(new, 1)
    known = reduce(DataFrame.unionByName, earlier)
    again = new.select(F.col(_SALE).alias("again"))
    old = _versions(known.join(again, known[_SALE].eqNullSafe(again["again"]), "left_semi"))
    return _counted(_versions(old.unionByName(new)), 1).unionByName(_counted(old, -1))


def _summary_name(batch_id: int) -> str:
    return f"sales-summary-{batch_id:012d}"


def latest_summary(store: TableStore, before: int | None = None) -> DataFrame | None:
    """The stored summary of the latest batch, or of the latest one ``before`` a batch."""
    names = [n for n in store.names() if n.startswith("sales-summary-") and (before is None or n < _summary_name(before))]
    return store.read(names[-1]) if names else None


def run_summary(sales: DataFrame, store: TableStore, checkpoint: str) -> None:
    """Bring the summary up to date with all rows that the stream ``sales`` has now, then stop.

    Run it again with the same ``store`` and ``checkpoint`` for rows that came since. Every batch
    stores ``branch, month, n_sales, n_totals, cents``; groups without sales are left out.
    """

    def handle(rows: DataFrame, batch_id: int) -> None:
        store.replace(_versions(rows), _versions_name(batch_id))
        moved, before = summary_changes(store, batch_id), latest_summary(store, batch_id)
        rows = moved if before is None else before.unionByName(moved)
        store.replace(rows.groupBy("branch", "month").agg(*[F.sum(n).alias(n) for n in ("n_sales", "n_totals", "cents")]).where("n_sales > 0"),
                      _summary_name(batch_id))

    query = (sales.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
