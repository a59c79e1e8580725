"""Joining events with the state that was last recorded before them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablero.functions.names import c


def with_last_before(events: DataFrame, states: DataFrame, keys: Sequence[str], at: str, newest: Sequence[str] = (),
                     span: str = "month") -> DataFrame:
    """Each event with ``state``, a struct of the last row of ``states`` before it.

    A state belongs to an event if they agree in ``keys`` and its ``at`` (a date or timestamp in
    both tables) is strictly earlier. Of states with the same ``at``, the one with the greatest
    ``newest`` columns counts. Events without an earlier state, or with a NULL key or time, are
    left out; repeated events stay repeated.

    Time is cut into calendar ``span`` s: an event looks for a state within its own span first and
    otherwise takes the one carried over from the spans before. So a key with very many rows is
    spread over its spans, and only one row per key and span is compared across them.
    """
    names = [f"k{i}" for i in range(len(keys))]
    known = reduce(lambda a, b: a & b, [c(n).isNotNull() for n in (*keys, at)])

    def placed(df: DataFrame, event, state) -> DataFrame:
        return df.where(known).select(*[c(k).alias(n) for k, n in zip(keys, names)], c(at).alias("at"), event.alias("event"), state.alias("state"))

    def whole(df: DataFrame):
        return F.struct(*[c(n) for n in df.columns])

    def nothing(df: DataFrame):
        return F.lit(None).cast(df.schema.simpleString())

    latest = placed(states, nothing(events), whole(states)).groupBy(*names, "at").agg(
        F.max_by("state", F.struct(*[F.col("state")[n] for n in newest] or [F.lit(0)])).alias("state"))
    rows = placed(events, whole(events), nothing(states)).unionByName(
        latest.withColumn("event", nothing(events))).withColumn("part", F.date_trunc(span, "at"))
    ends = rows.groupBy(*names, "part").agg(F.max_by("state", F.when(F.col("state").isNotNull(), F.col("at"))).alias("end"))
    carried = ends.select(*names, "part", F.last("end", ignorenulls=True).over(
        Window.partitionBy(*names).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    # Events sort before states of the same time, which are too late for them.
    within = Window.partitionBy(*names, "part").orderBy("at", F.col("state").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("found", F.last("state", ignorenulls=True).over(within)).where("event is not null")
    return found.join(carried, [*names, "part"]).select("event", F.coalesce("found", "carried").alias("state")).where(
        "state is not null").select("event.*", "state")
