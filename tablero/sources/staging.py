"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tablero.session import checkpoint_dir


def written_once(df: DataFrame) -> DataFrame:
    """Write ``df`` and read it back, so that every later use sees the same rows.

    Two uses of a range partitioning may sample different boundaries; what is derived from
    partition numbers must come from one run of it.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/written-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
