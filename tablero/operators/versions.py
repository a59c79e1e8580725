"""Current versions of records that were uploaded again or corrected later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablero.functions.names import c


def current_versions(df: DataFrame, key: str, loaded_at: str) -> DataFrame:
    """One row per ``key``: the latest by ``loaded_at``.

    Rows of one key and time are copies that fill each other's gaps: every column takes its
    greatest non-NULL value among them. Rows are spread over the tasks before they are sorted, so
    that a task's memory doesn't depend on the size of the files.
    """
    others = [n for n in df.columns if n not in (key, loaded_at)]
    versions = df.repartition(c(key), c(loaded_at)).groupBy(c(key), c(loaded_at)).agg(*[F.max(c(n)).alias(n) for n in others])
    latest = versions.groupBy(c(key)).agg(F.max_by(F.struct(*[c(n) for n in df.columns if n != key]), c(loaded_at)).alias("__latest"))
    return latest.select(key, "__latest.*").select(*[c(n) for n in df.columns])
