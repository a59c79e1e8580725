"""Automatic dashboards for every uploaded file at once.

Each file's tables are ingested into typed cells; the main table of each
file (first non-empty table by name) is profiled with grouped aggregates
over all files together, its columns get roles, and up to three charts are
planned per file from those roles. Only per-column metadata (one profile
row per column, at most five sample values per candidate dimension) reaches
the driver, where the chart choice is made; the chart points are then
computed for all files in a handful of grouped aggregates and joins on
(file, row), and one headline per chart comes from a last aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablero.operators import profile
from tablero.plans.dashboard import DISTRIBUTION_MAX, MAX_POINTS, plan_dashboard
from tablero.sources.staging import written_once

NUMERIC_TYPES = ("int", "bigint", "double", "float")
SPECS_SCHEMA = ("file_id bigint, position int, kind string, chart_type string, title string, "
                "dim string, metric string, time_col string")


def main_tables(summary: DataFrame) -> DataFrame:
    """Per file, its main table: the first non-empty one by name, else the first by name."""
    ok = summary.where(F.col("status") == "ok")
    w = Window.partitionBy("file_id").orderBy((F.col("n_rows") == 0).asc(), F.col("table_name"))
    return (ok.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
            .select("file_id", "table_name", "n_rows"))


def _is_numeric_type(t: Column) -> Column:
    return t.isin(*NUMERIC_TYPES) | t.startswith("decimal")


def profile_cells(cells: DataFrame, mains: DataFrame) -> DataFrame:
    """Column profiles of every file's main table from its typed cells."""
    main_cells = cells.join(mains.select("file_id", "table_name", "n_rows"),
                            ["file_id", "table_name"])
    num = F.when(_is_numeric_type(F.col("column_type")), F.col("value").try_cast("double"))
    return main_cells.groupBy("file_id", "column_pos", "column_name", "column_type").agg(
        F.first("n_rows").alias("n_rows"), F.count("value").alias("non_null"),
        F.count_distinct("value").alias("distinct_count"), F.min(num).alias("min_value"),
        F.max(num).alias("max_value"), F.avg(num).alias("mean"), F.stddev_samp(num).alias("stddev"))


def dimension_samples(cells: DataFrame, candidates: DataFrame) -> DataFrame:
    """The five smallest non-empty values of each candidate (file, column)."""
    vals = (cells.join(candidates, ["file_id", "column_name"], "left_semi")
            .where(F.col("value").isNotNull() & (F.col("value") != ""))
            .select("file_id", "column_name", "value").distinct())
    w = Window.partitionBy("file_id", "column_name").orderBy("value")
    return vals.withColumn("r", F.row_number().over(w)).where(F.col("r") <= profile.SAMPLE_SIZE)


def plan_all(spark: SparkSession, cells: DataFrame, mains: DataFrame) -> DataFrame:
    """One row per planned chart of every file (see ``SPECS_SCHEMA``)."""
    prof = written_once(profile_cells(cells, mains))
    rows = [r.asDict() for r in prof.collect()]
    by_file: dict[int, list[dict]] = {}
    for r in rows:
        by_file.setdefault(r["file_id"], []).append(r)
    candidates = []
    for fid, cols in by_file.items():
        for r in cols:
            if not (r["column_type"] in NUMERIC_TYPES or r["column_type"].startswith("decimal")
                    or r["column_type"] in ("date", "timestamp")) and \
                    profile.DIMENSION_MIN <= r["distinct_count"] <= profile.DIMENSION_MAX:
                candidates.append((fid, r["column_name"]))
    cand = spark.createDataFrame(candidates, "file_id bigint, column_name string")
    measured = prof.select(
        "file_id", "column_name", F.col("column_pos").alias("position"),
        F.when(F.col("column_type") == "timestamp", "timestamp_ntz").otherwise(F.col("column_type")).alias("data_type"),
        "n_rows", "distinct_count", F.try_divide("distinct_count", "n_rows").alias("distinct_ratio"),
        "min_value", "max_value", "mean", "stddev")
    roles_of: dict[int, list[dict]] = {}
    for r in profile.role_columns(measured, dimension_samples(cells, cand), ["file_id"]).orderBy("file_id", "position").collect():
        roles_of.setdefault(r["file_id"], []).append(r.asDict())
    names = prof.select(F.col("file_id").alias("table_name"), "column_name")
    domains = {r["table_name"]: r["domain"] for r in profile.dataset_domain(names).collect()}
    specs = []
    for fid, roles in roles_of.items():
        domain = domains[fid]
        words = profile.metric_priority(domain)
        metrics = [r for r in roles if r["role"] == "metric"]
        ranked = sorted(metrics, key=lambda r: (next((i for i, w in enumerate(words)
                                                      if w in r["column_name"].lower()),
                                                     profile.NO_PRIORITY), r["position"]))
        for pos, spec in enumerate(plan_dashboard(roles, domain,
                                                  [r["column_name"] for r in ranked][:3]), 1):
            dim = metric = time_col = None
            if spec.kind in ("distribution", "top_values"):
                dim = spec.columns[0]
            elif spec.kind == "monthly_trend":
                time_col = spec.columns[0]
                metric = spec.columns[1] if len(spec.columns) > 1 else None
            elif spec.kind == "avg_by_dimension":
                dim, metric = spec.columns
            else:
                metric = spec.columns[0]
            specs.append((fid, pos, spec.kind, spec.chart_type, spec.title, dim, metric, time_col))
    return spark.createDataFrame(specs, SPECS_SCHEMA)


def chart_points(cells: DataFrame, mains: DataFrame, specs: DataFrame) -> DataFrame:
    """``file_id, position, chart_type, title, point, label, value`` for every planned chart."""
    main_cells = cells.join(mains.select("file_id", "table_name"), ["file_id", "table_name"]) \
        .select("file_id", "row_no", "column_name", "value")
    dims = main_cells.select("file_id", "row_no", F.col("column_name").alias("dim"),
                             F.col("value").alias("label"))
    mets = main_cells.select("file_id", "row_no", F.col("column_name").alias("metric"),
                             F.col("value").try_cast("double").alias("m"))
    times = main_cells.select("file_id", "row_no", F.col("column_name").alias("time_col"),
                              F.col("value").try_cast("date").alias("d"))
    key = ["file_id", "position"]

    dist = specs.where(F.col("kind") == "distribution")
    p1 = (dims.join(dist.select("file_id", "position", "dim"), ["file_id", "dim"])
          .where(F.col("label").isNotNull())
          .groupBy(*key, "label").agg(F.count(F.lit(1)).cast("double").alias("value"))
          .withColumn("__o1", -F.col("value")).withColumn("__o2", F.col("label")))

    top = specs.where(F.col("kind") == "top_values")
    p4 = (dims.join(top.select("file_id", "position", "dim"), ["file_id", "dim"])
          .where(F.col("label").isNotNull())
          .groupBy(*key, "label").agg(F.count(F.lit(1)).cast("double").alias("value"))
          .withColumn("__o1", -F.col("value")).withColumn("__o2", F.col("label")))

    trend = specs.where(F.col("kind") == "monthly_trend")
    t_rows = times.join(trend.select("file_id", "position", "time_col", "metric"),
                        ["file_id", "time_col"]).where(F.col("d").isNotNull())
    t_with_metric = t_rows.join(mets, ["file_id", "row_no", "metric"], "left")
    p2 = (t_with_metric.groupBy(*key, F.trunc("d", "month").alias("month")).agg(
        F.when(F.first(F.col("metric").isNull()), F.count(F.lit(1)).cast("double"))
        .otherwise(F.sum("m")).alias("value"))
        .select(*key, F.date_format("month", "yyyy-MM").alias("label"), "value")
        .withColumn("__o1", F.lit(0.0)).withColumn("__o2", F.col("label")))

    avg_spec = specs.where(F.col("kind") == "avg_by_dimension")
    a_rows = (dims.join(avg_spec.select("file_id", "position", "dim", "metric"), ["file_id", "dim"])
              .join(mets, ["file_id", "row_no", "metric"])
              .where(F.col("label").isNotNull() & F.col("m").isNotNull()))
    p3 = (a_rows.groupBy(*key, "label").agg(F.avg("m").alias("value"))
          .withColumn("__o1", -F.col("value")).withColumn("__o2", F.col("label")))

    rng = specs.where(F.col("kind") == "min_avg_max")
    r_rows = mets.join(rng.select("file_id", "position", "metric"), ["file_id", "metric"]) \
        .where(F.col("m").isNotNull())
    stats = r_rows.groupBy(*key).agg(F.min("m").alias("min"), F.avg("m").alias("avg"),
                                     F.max("m").alias("max"))
    p5 = (stats.select(*key, F.inline(F.array(
        F.struct(F.lit("min").alias("label"), F.col("min").alias("value"), F.lit(1.0).alias("__o1")),
        F.struct(F.lit("avg").alias("label"), F.col("avg").alias("value"), F.lit(2.0).alias("__o1")),
        F.struct(F.lit("max").alias("label"), F.col("max").alias("value"), F.lit(3.0).alias("__o1")))))
          .withColumn("__o2", F.col("label")))

    cols = [*key, "label", "value", "__o1", "__o2"]
    allp = p1.select(*cols)
    for p in (p2, p3, p4, p5):
        allp = allp.unionByName(p.select(*cols))
    w = Window.partitionBy(*key).orderBy("__o1", "__o2")
    numbered = allp.withColumn("point", F.row_number().over(w).cast("int"))
    with_spec = numbered.join(specs.select(*key, "kind", "chart_type", "title"), key)
    limit = (F.when(F.col("kind") == "avg_by_dimension", F.lit(10))
             .when(F.col("kind") == "top_values", F.lit(10))
             .when(F.col("chart_type").isin("bar", "line"), F.lit(MAX_POINTS))
             .otherwise(F.lit(DISTRIBUTION_MAX)))
    return (with_spec.where(F.col("point") <= limit)
            .select("file_id", "position", "chart_type", "title", "point", "label",
                    F.col("value").cast("double").alias("value")))


def chart_headlines(points: DataFrame, specs: DataFrame) -> DataFrame:
    """One headline per chart: first-to-last change for lines, leader share otherwise."""
    key = ["file_id", "position"]
    j = points.join(specs.select(*key, "kind"), key)
    agg = j.groupBy(*key, "kind").agg(
        F.min_by("value", "point").alias("first_v"), F.max_by("value", "point").alias("last_v"),
        F.min_by("label", "point").alias("first_l"), F.max_by("label", "point").alias("last_l"),
        F.max_by("label", F.struct("value", "label")).alias("leader"), F.max("value").alias("top"),
        F.sum("value").alias("total"), F.min("value").alias("low"), F.count(F.lit(1)).alias("n"))
    pct = F.when(F.col("first_v") != 0, (F.col("last_v") - F.col("first_v")) / F.col("first_v") * 100)
    head = (F.when(F.col("kind") == "monthly_trend", F.when(
        F.col("n") == 1, F.format_string("Single period %s: %s", F.col("first_l"),
                                         F.format_number("first_v", 2)))
        .otherwise(F.format_string("%s %s%% from %s to %s",
                                   F.when(F.col("last_v") >= F.col("first_v"), F.lit("Up"))
                                   .otherwise(F.lit("Down")),
                                   F.format_number(F.abs(F.coalesce(pct, F.lit(0.0))), 1),
                                   F.col("first_l"), F.col("last_l"))))
            .when(F.col("kind") == "min_avg_max",
                  F.format_string("Values range from %s to %s", F.format_number("low", 2),
                                  F.format_number("top", 2)))
            .otherwise(F.format_string("%s leads with %s%% of the total", F.col("leader"),
                                       F.format_number(F.when(F.col("total") != 0,
                                                              F.col("top") / F.col("total") * 100)
                                                       .otherwise(F.lit(0.0)), 1))))
    return agg.select(*key, head.alias("headline"))

