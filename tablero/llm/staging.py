"""Intermediate tables kept in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablero.session import checkpoint_dir


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    The result is computed a single time, its lineage is cut, and a lost executor costs
    no more than reading the files again.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later filters and lambdas read as values, never as expressions.

    The optimizer moves a filter below a projection by repeating the filtered expression there;
    for long array expressions that costs more than the filter saves. A generator stops it.
    """
    return df.select("*", F.inline_outer(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
