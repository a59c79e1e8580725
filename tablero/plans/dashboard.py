"""The automatic dashboard and saved-chart refreshes.

``plan_dashboard`` looks at a table's column roles and picks up to three
charts; ``auto_dashboard`` computes them as one DataFrame of points. The
profile is the only thing brought to the driver (one row per column); the
charts themselves are lazy aggregates over the table.

Choice rules, ties going to the earlier column:

1. a distribution of the dimension with the fewest distinct values, if it
   has at most 12 (a pie up to 6 values, else bars);
2. a monthly line of the first temporal column, summing the top-ranked
   metric (or counting rows without one), keeping the earliest 15 months;
3. with metrics and dimensions, bars of the top metric's mean per the unused
   dimension with the fewest values; with no metrics and two or more
   dimensions, the most frequent values of the first unused dimension;
4. while there are fewer than three charts, the min/avg/max of the first
   unused metric.

Bar and line charts keep their first 15 points.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablero.operators import charts, profile
from tablero.operators.sql import QUERY_FAILURES, dataset_sql

log = logging.getLogger(__name__)

MAX_POINTS = 15
PIE_MAX, DISTRIBUTION_MAX = 6, 12


@dataclass
class ChartSpec:
    kind: str          # distribution, monthly_trend, avg_by_dimension, top_values, min_avg_max
    chart_type: str    # pie, bar, line
    title: str
    columns: list[str] = field(default_factory=list)


def plan_dashboard(roles: list[dict], domain: str = "general",
                   ranked_metrics: list[str] | None = None) -> list[ChartSpec]:
    """Pick up to three charts from column roles (rows of ``profile.column_roles``)."""
    by_pos = sorted(roles, key=lambda r: r["position"])
    dims = [r for r in by_pos if r["role"] == "dimension"]
    temporal = [r for r in by_pos if r["role"] == "temporal"]
    metrics = [r["column_name"] for r in by_pos if r["role"] == "metric"]
    ranked = ranked_metrics or metrics
    used: set[str] = set()
    specs: list[ChartSpec] = []
    if dims:
        d = min(dims, key=lambda r: (r["distinct_count"], r["position"]))
        if d["distinct_count"] <= DISTRIBUTION_MAX:
            specs.append(ChartSpec("distribution", "pie" if d["distinct_count"] <= PIE_MAX
                                   else "bar", f"Rows by {d['column_name']}", [d["column_name"]]))
            used.add(d["column_name"])
    if temporal:
        t = temporal[0]["column_name"]
        m = ranked[0] if ranked else None
        title = f"{m} per month" if m else "Rows per month"
        specs.append(ChartSpec("monthly_trend", "line", title, [t] + ([m] if m else [])))
        used.add(t)
        if m:
            used.add(m)
    unused_dims = [r for r in dims if r["column_name"] not in used]
    if metrics and unused_dims:
        d = min(unused_dims, key=lambda r: (r["distinct_count"], r["position"]))
        m = ranked[0]
        specs.append(ChartSpec("avg_by_dimension", "bar", f"Mean {m} by {d['column_name']}",
                               [d["column_name"], m]))
        used.update([d["column_name"], m])
    elif not metrics and len(dims) >= 2 and unused_dims:
        d = unused_dims[0]["column_name"]
        specs.append(ChartSpec("top_values", "bar", f"Most frequent {d}", [d]))
        used.add(d)
    if len(specs) < 3:
        rest = [m for m in metrics if m not in used]
        if rest:
            specs.append(ChartSpec("min_avg_max", "bar", f"Range of {rest[0]}", [rest[0]]))
    return specs[:3]


def chart_points(df: DataFrame, spec: ChartSpec) -> DataFrame:
    """``label, value, point`` of one chart, in chart order."""
    if spec.kind == "distribution":
        pts = charts.distribution(df, spec.columns[0])
        order = [F.col("value").desc(), F.col("label").asc()]
    elif spec.kind == "monthly_trend":
        pts = charts.monthly_trend(df, spec.columns[0], spec.columns[1] if len(spec.columns) > 1
                                   else None)
        pts = pts.select(F.date_format("month", "yyyy-MM").alias("label"), "value")
        order = [F.col("label").asc()]
    elif spec.kind == "avg_by_dimension":
        pts = charts.avg_by_dimension(df, spec.columns[0], spec.columns[1]).drop("rank")
        order = [F.col("value").desc(), F.col("label").asc()]
    elif spec.kind == "top_values":
        pts = charts.top_values(df, spec.columns[0]).drop("rank")
        order = [F.col("value").desc(), F.col("label").asc()]
    else:
        pts = charts.min_avg_max(df, spec.columns[0])
        pts = pts.withColumn("__o", F.when(F.col("label") == "min", 1)
                             .when(F.col("label") == "avg", 2).otherwise(3))
        order = [F.col("__o")]
    labelled = pts.select(F.col("label").cast("string").alias("label"),
                          F.col("value").cast("double").alias("value"), *(
                              ["__o"] if "__o" in pts.columns else []))
    if spec.chart_type in ("bar", "line"):
        labelled = labelled.orderBy(*order).limit(MAX_POINTS)
    return labelled.withColumn("point", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .drop("__o")


def auto_dashboard(df: DataFrame, roles: list[dict] | None = None,
                   domain: str | None = None) -> tuple[list[ChartSpec], DataFrame]:
    """Plan and compute the dashboard of ``df``.

    Returns the chart specs and one DataFrame of points:
    ``position, chart_type, title, point, label, value``.
    """
    spark = df.sparkSession
    if roles is None:
        roles = [r.asDict() for r in profile.column_roles(df).collect()]
    if domain is None:
        cols = profile.catalog_columns(spark, {"t": df})
        domain = profile.dataset_domain(cols).first()["domain"]
    metrics = [r for r in roles if r["role"] == "metric"]
    words = profile.metric_priority(domain)
    ranked = sorted(metrics, key=lambda r: (next((i for i, w in enumerate(words)
                                                  if w in r["column_name"].lower()),
                                                 profile.NO_PRIORITY), r["position"]))
    specs = plan_dashboard(roles, domain, [r["column_name"] for r in ranked][:3])
    parts = []
    for pos, spec in enumerate(specs, start=1):
        pts = chart_points(df, spec)
        parts.append(pts.select(F.lit(pos).cast("int").alias("position"),
                                F.lit(spec.chart_type).alias("chart_type"),
                                F.lit(spec.title).alias("title"), "point", "label", "value"))
    if not parts:
        return specs, spark.createDataFrame(
            [], "position int, chart_type string, title string, point int, label string, value double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return specs, out


def dashboard_insights(points: DataFrame, specs: list[ChartSpec]) -> DataFrame:
    """One headline per chart: leader share, first-to-last change, or value range."""
    parts = []
    for pos, spec in enumerate(specs, start=1):
        pts = points.where(F.col("position") == pos)
        if spec.kind == "monthly_trend":
            ins = charts.trend_insight(pts.select(F.col("label").alias("month"), "value"))
        elif spec.kind == "min_avg_max":
            ins = charts.range_insight(pts)
        else:
            ins = charts.leader_insight(pts)
        parts.append(ins.select(F.lit(pos).cast("int").alias("position"), "headline"))
    if not parts:
        return points.sparkSession.createDataFrame([], "position int, headline string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REFRESH_SCHEMA = "chart_id bigint, status string, point int, label string, value double"


def refresh_charts(spark: SparkSession, saved: DataFrame, tables: dict[str, DataFrame],
                   ) -> DataFrame:
    """Re-run every active saved chart's SQL and build its fresh series.

    ``saved`` has ``chart_id, consulta_sql, activo``. Output rows are
    ``chart_id, status, point, label, value``: ``ok`` points in the query's
    own order, one ``failed`` row for a query that is refused or fails, be it
    while running, and one ``empty`` row for a result with under two columns
    or no rows. One failing chart does not stop the others.
    """
    defs = [r.asDict() for r in saved.where(F.col("activo")).select(
        "chart_id", "consulta_sql").collect()]
    statuses = []
    ok_parts = []
    for d in defs:
        try:
            result = dataset_sql(spark, tables, d["consulta_sql"])
            # The series is written here, so a statement that fails while running fails here too.
            series = charts.chart_series(result, ordered=True)
        except QUERY_FAILURES as exc:
            log.warning("chart %s failed: %s", d["chart_id"], exc)
            statuses.append((d["chart_id"], "failed"))
            continue
        ok_parts.append(series.select(F.lit(d["chart_id"]).cast("long").alias("chart_id"),
                                      F.lit("ok").alias("status"), "point", "label", "value"))
        statuses.append((d["chart_id"], "pending"))
    ok_rows = spark.createDataFrame([], REFRESH_SCHEMA)
    for p in ok_parts:
        ok_rows = ok_rows.unionByName(p)
    st = spark.createDataFrame(statuses, "chart_id bigint, status string")
    pending = st.where(F.col("status") == "pending").select("chart_id")
    empty = (pending.join(ok_rows.select("chart_id").distinct(), "chart_id", "left_anti")
             .select("chart_id", F.lit("empty").alias("status")))
    markers = st.where(F.col("status").isin("failed", "empty")).unionByName(empty)
    marker_rows = markers.select("chart_id", "status", F.lit(None).cast("int").alias("point"),
                                 F.lit(None).cast("string").alias("label"),
                                 F.lit(None).cast("double").alias("value"))
    return ok_rows.unionByName(marker_rows)


def series_to_store(refreshed: DataFrame, previous: DataFrame | None) -> DataFrame:
    """The series table to write: fresh rows, but a failed chart keeps its previous points."""
    if previous is None:
        return refreshed
    failed = refreshed.where(F.col("status") == "failed").select("chart_id")
    kept = previous.where(F.col("status") == "ok").join(failed, "chart_id", "left_semi")
    fresh = refreshed.join(failed, "chart_id", "left_anti")
    return fresh.unionByName(kept.select(*refreshed.columns))
