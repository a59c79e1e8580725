"""Ordering helpers that stay distributed.

A window without ``partitionBy`` sorts the whole table in one task. These
helpers give the same answers while every task sees a bounded share:

- ``with_row_number``: global 0- or 1-based positions. The table is
  range-partitioned on the order, each partition numbers its rows locally,
  and per-partition row counts (one small row per partition) give offsets.
- ``top_k_per_group``: the first k rows per group. Rows are first cut down to
  k per (group, salt) bucket, so a group holding a third of the table is
  spread over many tasks, then the survivors are ranked per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablero.sources.staging import written_once

_PART = "__part"
_MID = "__mid"
_LOCAL = "__local"


def with_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_id",
                    start: int = 0, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the position of each row in ``order``, counting from ``start``.

    ``order`` must be total (break every tie) for the numbering to be
    reproducible; rows that are equal in every column are interchangeable.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = written_once(df.repartitionByRange(n, *order)
                          .sortWithinPartitions(*order)
                          .withColumn(_PART, F.spark_partition_id())
                          .withColumn(_MID, F.monotonically_increasing_id()))
    # monotonically_increasing_id packs the partition id in the upper 31 bits
    # and the row's place inside the partition in the lower 33.
    local = F.col(_MID) - F.shiftleft(F.col(_PART).cast("long"), 33)
    counts = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    numbered = ranged.join(F.broadcast(offsets), _PART, "left")
    return (numbered
            .withColumn(name, F.coalesce(F.col("__offset"), F.lit(0)) + local + F.lit(start))
            .drop(_PART, _MID, "__offset"))


def positions_in_order(df: DataFrame, name: str = "point", start: int = 1) -> DataFrame:
    """Number the rows of an already sorted DataFrame in its own order.

    Used for results whose order was fixed by their query (``ORDER BY``):
    the sort left the rows range-partitioned and sorted inside partitions,
    so partition index and place in partition give the global position.
    """
    tagged = written_once(df.withColumn(_PART, F.spark_partition_id())
                          .withColumn(_MID, F.monotonically_increasing_id()))
    local = F.col(_MID) - F.shiftleft(F.col(_PART).cast("long"), 33)
    counts = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    return (tagged.join(F.broadcast(offsets), _PART, "left")
            .withColumn(name, F.coalesce(F.col("__offset"), F.lit(0)) + local + F.lit(start))
            .drop(_PART, _MID, "__offset"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank", salt_buckets: int = 64,
                    salt_on: Sequence[str] | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their 1-based rank."""
    salt_cols = [F.col(s) for s in (salt_on or df.columns)]
    salted = df.withColumn("__salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "__salt").orderBy(*order)
    pre = salted.withColumn("__r1", F.row_number().over(w1)).where(F.col("__r1") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (pre.withColumn(rank_name, F.row_number().over(w2))
            .where(F.col(rank_name) <= k)
            .drop("__salt", "__r1"))
