"""Chart data: grouped aggregates, top-N lists, trends and chart series.

Each function returns a small DataFrame of chart points. The heavy part is
always one ``groupBy`` (partial aggregation on the map side, so a hot label
costs no more than a cold one) or one global ``agg``; top-N lists end in
``orderBy().limit()``, which Spark runs as a per-partition top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablero.functions.coerce import strip_ws
from tablero.functions.names import c
from tablero.operators.rank import positions_in_order

# Aggregates a chart may ask for, by their SQL names.
CHART_AGGREGATES = {
    "count": F.count,
    "sum": F.sum,
    "avg": F.avg,
    "min": F.min,
    "max": F.max,
}

# Aggregates the grouped preview accepts, by their SQL names.
GROUP_AGGREGATES = {
    "count": F.count,
    "sum": F.sum,
    "avg": F.avg,
    "mean": F.avg,
    "min": F.min,
    "max": F.max,
    "median": F.median,
    "stddev": F.stddev_samp,
    "stddev_samp": F.stddev_samp,
    "stddev_pop": F.stddev_pop,
    "variance": F.var_samp,
    "var_samp": F.var_samp,
    "var_pop": F.var_pop,
    "count_distinct": F.count_distinct,
}

PREVIEW_GROUPS = 200

_NUMERIC_TEXT = r"^[+-]?[0-9]*\.?[0-9]+$"


def _ranked(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Top ``limit`` rows in ``order`` with a 1-based ``rank`` column first."""
    top = df.orderBy(*order).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *[x for x in df.columns])


def group_aggregate(df: DataFrame, keys: Sequence[str], aggregates: Sequence[tuple[str, str]],
                    limit: int | None = PREVIEW_GROUPS) -> DataFrame:
    """Group by ``keys`` and compute ``(op, column)`` aggregates named ``<op>_<column>``.

    NULL keys form their own group. With no aggregates the result is the
    distinct key combinations. Groups are ordered by the keys ascending, NULLs
    first, and at most ``limit`` are returned.
    """
    exprs = []
    for op, column in aggregates:
        fn = GROUP_AGGREGATES.get(op.lower())
        if fn is None:
            raise ValueError(f"unknown aggregate {op!r}")
        exprs.append(fn(c(column)).alias(f"{op.lower()}_{column}"))
    key_cols = [c(k) for k in keys]
    if exprs:
        out = df.groupBy(*key_cols).agg(*exprs) if keys else df.agg(*exprs)
    else:
        out = df.select(*key_cols).distinct()
    if keys:
        out = out.orderBy(*[c(k).asc_nulls_first() for k in keys])
    if limit is not None:
        out = out.limit(limit)
    return out


def top_n(df: DataFrame, label: str, value: str | None = None, agg: str = "count",
          limit: int = 10) -> DataFrame:
    """Top-N bar chart: ``rank, label, value`` per label, largest value first.

    NULL labels are dropped, and NULL values too unless counting rows. Ties go
    to the smaller label.
    """
    op = agg.lower()
    if op not in CHART_AGGREGATES:
        raise ValueError(f"unknown chart aggregate {agg!r}")
    rows = df.where(c(label).isNotNull())
    if op == "count" and value is None:
        measure = F.count(F.lit(1))
    else:
        if value is None:
            raise ValueError(f"aggregate {agg!r} needs a value column")
        rows = rows.where(c(value).isNotNull())
        measure = CHART_AGGREGATES[op](c(value))
    grouped = rows.groupBy(c(label).alias("label")).agg(measure.alias("value"))
    return _ranked(grouped, [F.col("value").desc(), F.col("label").asc()], limit)


def scatter(df: DataFrame, x: str, value: str | None = None, agg: str = "count",
            limit: int = 10) -> DataFrame:
    """Scatter points ``x, value``: an aggregate per numeric x, ascending by x.

    A text x column keeps only values that read as plain numbers and groups
    on the parsed number.
    """
    op = agg.lower()
    if op not in CHART_AGGREGATES:
        raise ValueError(f"unknown chart aggregate {agg!r}")
    dtype = df.schema[x].dataType
    if isinstance(dtype, T.StringType):
        x_col = F.when(c(x).rlike(_NUMERIC_TEXT), c(x).try_cast("double"))
    else:
        x_col = c(x).cast("double")
    rows = df.select(x_col.alias("x"), *([c(value).alias("v")] if value else []))
    rows = rows.where(F.col("x").isNotNull())
    if op == "count" and value is None:
        measure = F.count(F.lit(1))
    else:
        rows = rows.where(F.col("v").isNotNull())
        measure = CHART_AGGREGATES[op](F.col("v"))
    grouped = rows.groupBy("x").agg(measure.cast("double").alias("value"))
    return grouped.orderBy("x").limit(limit)


def distribution(df: DataFrame, dim: str) -> DataFrame:
    """Row count per non-NULL value of ``dim``: ``label, value``, largest first."""
    return (df.where(c(dim).isNotNull())
            .groupBy(c(dim).alias("label")).agg(F.count(F.lit(1)).alias("value"))
            .orderBy(F.col("value").desc(), F.col("label").asc()))


def monthly_trend(df: DataFrame, time_col: str, metric: str | None = None) -> DataFrame:
    """``month, value``: the sum of ``metric`` (or the row count) per calendar month.

    Rows with a NULL time are dropped; months without rows are absent.
    """
    month = F.trunc(c(time_col).cast("date"), "month").alias("month")
    rows = df.where(c(time_col).isNotNull())
    measure = F.sum(c(metric)) if metric else F.count(F.lit(1))
    return rows.groupBy(month).agg(measure.alias("value")).orderBy("month")


def avg_by_dimension(df: DataFrame, dim: str, metric: str, limit: int = 10) -> DataFrame:
    """``rank, label, value``: labels with the highest mean of ``metric``."""
    rows = df.where(c(dim).isNotNull() & c(metric).isNotNull())
    grouped = rows.groupBy(c(dim).alias("label")).agg(
        F.avg(c(metric)).cast("double").alias("value"))
    return _ranked(grouped, [F.col("value").desc(), F.col("label").asc()], limit)


def top_values(df: DataFrame, dim: str, limit: int = 10) -> DataFrame:
    """``rank, label, value``: the most frequent non-NULL values of ``dim``."""
    rows = df.where(c(dim).isNotNull())
    grouped = rows.groupBy(c(dim).alias("label")).agg(F.count(F.lit(1)).alias("value"))
    return _ranked(grouped, [F.col("value").desc(), F.col("label").asc()], limit)


def min_avg_max(df: DataFrame, metric: str) -> DataFrame:
    """Three rows ``label, value`` for the minimum, mean and maximum of ``metric``."""
    stats = df.agg(F.min(c(metric)).cast("double").alias("min"),
                   F.avg(c(metric)).cast("double").alias("avg"),
                   F.max(c(metric)).cast("double").alias("max"))
    return stats.unpivot([], ["min", "avg", "max"], "label", "value")


def trend_insight(series: DataFrame, x: str = "month", y: str = "value") -> DataFrame:
    """Headline numbers of a time series: first and last point and the change.

    ``pct_change`` is NULL for one point and 0 when the first value is 0.
    ``direction`` is ``up``, ``down`` or ``unchanged``; ``headline`` is a
    sentence a dashboard can show.
    """
    s = series.select(F.col(x).alias("x"), F.col(y).cast("double").alias("y"))
    agg = s.agg(F.min("x").alias("first_x"), F.max("x").alias("last_x"),
                F.min_by("y", "x").alias("first_value"), F.max_by("y", "x").alias("last_value"),
                F.count(F.lit(1)).cast("int").alias("n_points"))
    delta = F.col("last_value") - F.col("first_value")
    pct = (F.when(F.col("n_points") <= 1, F.lit(None).cast("double"))
           .when(F.col("first_value") == 0, F.lit(0.0))
           .otherwise(delta / F.col("first_value") * 100))
    direction = (F.when(F.col("n_points") <= 1, F.lit("unchanged"))
                 .when(delta > 0, F.lit("up")).when(delta < 0, F.lit("down"))
                 .otherwise(F.lit("unchanged")))
    out = agg.withColumn("pct_change", pct).withColumn("direction", direction)
    headline = (F.when(F.col("n_points") == 1,
                       F.format_string("Single period %s: %s", F.col("first_x").cast("string"),
                                       F.format_number("first_value", 2)))
                .when(F.col("direction") == "unchanged",
                      F.format_string("Unchanged from %s to %s at %s",
                                      F.col("first_x").cast("string"),
                                      F.col("last_x").cast("string"),
                                      F.format_number("last_value", 2)))
                .otherwise(F.format_string("%s %s%% from %s to %s",
                                           F.when(F.col("direction") == "up", F.lit("Up"))
                                           .otherwise(F.lit("Down")),
                                           F.format_number(F.abs(F.col("pct_change")), 1),
                                           F.col("first_x").cast("string"),
                                           F.col("last_x").cast("string"))))
    return out.withColumn("headline", headline)


def leader_insight(series: DataFrame, label: str = "label", value: str = "value") -> DataFrame:
    """Headline of a categorical series: the leader and its share of the total."""
    s = series.select(F.col(label).cast("string").alias("l"), F.col(value).cast("double").alias("v"))
    agg = s.agg(F.max_by("l", F.struct(F.col("v"), F.col("l"))).alias("leader"),
                F.max("v").alias("leader_value"), F.sum("v").alias("total"),
                F.count(F.lit(1)).cast("int").alias("n_points"))
    share = F.when(F.col("total") != 0, F.col("leader_value") / F.col("total") * 100)
    return agg.withColumn("share_pct", share).withColumn(
        "headline", F.format_string("%s leads with %s%% of the total", F.col("leader"),
                                    F.format_number(F.coalesce(F.col("share_pct"), F.lit(0.0)), 1)))


def range_insight(series: DataFrame, value: str = "value") -> DataFrame:
    """Headline of a min/avg/max chart: the spread of the values."""
    s = series.select(F.col(value).cast("double").alias("v"))
    agg = s.agg(F.min("v").alias("low"), F.max("v").alias("high"), F.avg("v").alias("mean"))
    return agg.withColumn("headline", F.format_string(
        "Values range from %s to %s", F.format_number("low", 2), F.format_number("high", 2)))


def chart_series(result: DataFrame, ordered: bool = False) -> DataFrame:
    """Chart labels and numbers from a query result: ``label, value``.

    The first column becomes text (NULL stays NULL); the second is read as a
    number after trimming white space, with NULL or unparseable text as 0.
    Results with fewer than two columns give no rows. With ``ordered`` the
    result's own order is kept as a 1-based ``point`` column.
    """
    if len(result.columns) < 2:
        empty = result.sparkSession.createDataFrame(
            [], "point int, label string, value double" if ordered else "label string, value double")
        return empty
    first, second = result.columns[0], result.columns[1]
    dtype = result.schema[second].dataType
    if isinstance(dtype, T.StringType):
        t = strip_ws(c(second))
        number = F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                        t.try_cast("double"))
    elif isinstance(dtype, T.BooleanType):
        number = c(second).cast("int").cast("double")
    else:
        number = c(second).try_cast("double")
    label = c(first).cast("string")
    if isinstance(result.schema[first].dataType, T.BooleanType):
        label = F.when(c(first), F.lit("true")).when(~c(first), F.lit("false"))
    out = result.select(label.alias("label"), F.coalesce(number, F.lit(0.0)).alias("value"))
    if ordered:
        out = positions_in_order(out, "point").select(
            F.col("point").cast("int").alias("point"), "label", "value")
    return out
