"""Column profiles, column roles, business domains and metric ranking.

The statistics of all columns come from one aggregate per batch of columns
(exact distinct counts use (column, value) pairs; the approximate variant
uses HyperLogLog++ sketches, which merge map-side and need no shuffle of
values). The role, domain and ranking rules then run on
the profile, which has one row per column.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablero.functions.names import c
from tablero.functions.types import is_profile_numeric, is_temporal, type_label

PROFILE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("non_null", T.LongType()),
    T.StructField("distinct_count", T.LongType()),
    T.StructField("distinct_ratio", T.DoubleType()),
    T.StructField("min_value", T.DoubleType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("stddev", T.DoubleType()),
])


def _distinct_counts(df: DataFrame, fields: dict[int, T.StructField]) -> DataFrame:
    """``position, distinct_count`` of the columns in ``fields``, from (column, value) pairs.

    Pairs are narrow and combined before the shuffle, so no row is copied whole.
    """
    def as_text(f: T.StructField) -> Column:
        # Zero and negative zero are one value.
        return (c(f.name) + F.lit(0.0) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c(f.name)).cast("string")

    pairs = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("position"), as_text(f).alias("value")) for i, f in fields.items()])))
    return pairs.where("value is not null").distinct().groupBy("position").agg(F.count("*").alias("distinct_count"))


def _profile_part(df: DataFrame, fields: dict[int, T.StructField], approx: bool, rsd: float) -> DataFrame:
    """The profile of some columns, by position."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in fields.items():
        aggs.append(F.count(c(f.name)).alias(f"nn{i}"))
        if approx:
            aggs.append(F.approx_count_distinct(c(f.name), rsd).alias(f"d{i}"))
        if is_profile_numeric(f.dataType):
            x = c(f.name).cast("double")
            aggs += [F.min(x).alias(f"mn{i}"), F.max(x).alias(f"mx{i}"), F.avg(x).alias(f"av{i}"), F.stddev_samp(x).alias(f"sd{i}")]
    none = F.lit(None).cast("double")
    rows = []
    for i, f in fields.items():
        num = is_profile_numeric(f.dataType)
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"), F.lit(i).alias("position"), F.lit(type_label(f.dataType)).alias("data_type"),
            F.col("n").alias("n_rows"), F.col(f"nn{i}").alias("non_null"),
            *[(F.col(f"{stat}{i}") if num else none).alias(name) for stat, name in
              (("mn", "min_value"), ("mx", "max_value"), ("av", "mean"), ("sd", "stddev"))],
            *([F.col(f"d{i}").cast("long").alias("distinct_count")] if approx else [])))
    part = df.agg(*aggs).select(F.inline(F.array(*rows)))
    return part if approx else part.join(_distinct_counts(df, fields), "position", "left").fillna(0, "distinct_count")


def column_profile(df: DataFrame, approx: bool = False, rsd: float = 0.02, batch: int = 40) -> DataFrame:
    """One row per column: counts, distinct values and numeric range, mean and spread.

    ``distinct_count`` counts distinct non-NULL values exactly, or estimates
    them with relative standard deviation ``rsd`` when ``approx``. Numeric
    statistics are doubles over non-NULL values and NULL for other types;
    ``stddev`` is the sample deviation, NULL under two values. Wide tables are
    read ``batch`` columns at a time, each scan reading only its own columns.
    """
    fields = dict(enumerate(df.schema.fields, 1))
    parts = [_profile_part(df, {i: f for i, f in fields.items() if start < i <= start + batch}, approx, rsd)
             for start in range(0, len(fields), batch)]
    return reduce(DataFrame.unionByName, parts).select(
        "column_name", "position", "data_type", "n_rows", "non_null", "distinct_count",
        F.when(F.col("n_rows") > 0, F.col("distinct_count") / F.col("n_rows")).alias("distinct_ratio"),
        "min_value", "max_value", "mean", "stddev").orderBy("position")


# Name fragments that mark a column as an identifier, to be ignored.
ID_WORDS = ["id", "codigo", "key", "index", "pk", "uuid"]
# Name fragments that mark a column as temporal.
TIME_WORDS = ["fecha", "date", "año", "year", "mes", "month", "dia", "day", "periodo", "period"]
# Name fragments that mark a numeric column as a business metric.
METRIC_WORDS = [
    "cantidad", "amount", "total", "suma", "sum",
    "precio", "price", "costo", "cost", "valor", "value",
    "venta", "sale", "ingreso", "revenue", "ganancia", "profit",
    "score", "punto", "point", "nota", "grade", "calificacion",
    "duracion", "duration", "tiempo", "time", "hora", "hour",
    "peso", "weight", "altura", "height", "edad", "age",
    "distancia", "distance", "velocidad", "speed", "temperatura",
    "porcentaje", "percentage", "ratio", "rate", "promedio", "average",
]
# Name fragments that make a metric monetary.
MONEY_WORDS = ["precio", "costo", "venta", "ingreso"]

DIMENSION_MIN, DIMENSION_MAX, PRIMARY_MAX = 2, 100, 10
SAMPLE_SIZE = 5


def _looks_like_code(value: Column) -> Column:
    """Long texts and texts with many hyphens or underscores are codes, not labels."""
    return (F.char_length(value) > 20) | value.rlike("(-.*){4}") | value.rlike("(_.*){4}")


def _dimension_samples(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name, value``: the smallest non-empty distinct values (as text) per column.

    Only columns already known to hold at most ``DIMENSION_MAX`` distinct
    values come here, so each column contributes a bounded number of rows.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, value string")
    cells = F.array(*[F.struct(F.lit(n).alias("column_name"), c(n).cast("string").alias("value")) for n in columns])
    values = df.select(F.inline(cells)).where("value <> ''").distinct()
    first = Window.partitionBy("column_name").orderBy("value")
    return values.withColumn("r", F.row_number().over(first)).where(F.col("r") <= SAMPLE_SIZE).drop("r")


def role_columns(profile: DataFrame, samples: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Add ``role, is_primary, monetary`` to profile rows of one or more tables.

    ``key`` names the columns that tell the tables apart. ``samples`` has the
    key, ``column_name`` and ``value``; a dimension needs a sampled value that
    doesn't look like a code. Roles are tried in the order ignored, temporal,
    metric, dimension.
    """
    def named(words: Sequence[str]) -> Column:
        return F.lower("column_name").rlike("|".join(map(re.escape, words)))

    on = [*key, "column_name"]
    labels = samples.where(~_looks_like_code(F.col("value"))).select(*on).distinct().withColumn("has_labels", F.lit(True))
    count, kind = F.coalesce("distinct_count", F.lit(0)), F.col("data_type")
    gaps = F.abs(F.col("max_value") - F.col("min_value") + 1 - count)
    numbered = kind.isin("int", "bigint") & (count > 10) & (gaps < (F.col("max_value") - F.col("min_value") + 1) / 10)
    number = kind.rlike("^(int|bigint|float|double|decimal.*)$")
    varied = (count > 5) & (F.abs(F.try_divide("stddev", "mean")) > 0.1)
    role = (F.when(F.col("n_rows") == 0, "none")
            .when(named(ID_WORDS) | numbered | (F.col("distinct_ratio") > 0.95), "ignored")
            .when(kind.rlike("^(date|timestamp.*)$") | named(TIME_WORDS), "temporal")
            .when(number & (named(METRIC_WORDS) | varied), "metric")
            .when(~number & count.between(DIMENSION_MIN, DIMENSION_MAX) & F.col("has_labels"), "dimension")
            .otherwise("none"))
    return profile.join(labels, on, "left").withColumn("role", role).withColumns({
        "is_primary": (F.col("role") == "dimension") & (count <= PRIMARY_MAX),
        "monetary": (F.col("role") == "metric") & named(MONEY_WORDS), "distinct_count": count}).drop("has_labels")


def column_roles(df: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """One row per column with its role: ignored, temporal, metric, dimension or none."""
    rows = (profile or column_profile(df)).collect()
    measured = df.sparkSession.createDataFrame(rows, PROFILE_SCHEMA)
    few = {r["column_name"] for r in rows if DIMENSION_MIN <= (r["distinct_count"] or 0) <= DIMENSION_MAX}
    texts = [f.name for f in df.schema.fields
             if f.name in few and not is_profile_numeric(f.dataType) and not is_temporal(f.dataType)]
    return role_columns(measured, _dimension_samples(df, texts)).select(
        "column_name", "position", "role", "is_primary", "monetary", "distinct_count", "data_type").orderBy("position")


# Business domains in tie-break order, with the column-name fragments that
# point to each (Spanish and English).
DOMAINS = [
    ("ventas", ["venta", "sale", "cliente", "customer", "producto", "product", "precio", "price"]),
    ("academico", ["estudiante", "student", "curso", "course", "nota", "grade", "calificacion",
                   "score"]),
    ("rrhh", ["empleado", "employee", "salario", "salary", "departamento", "department", "cargo",
              "position"]),
    ("inventario", ["stock", "inventory", "producto", "item", "cantidad", "quantity", "almacen",
                    "warehouse"]),
    ("financiero", ["cuenta", "account", "transaccion", "transaction", "balance", "monto",
                    "amount"]),
    ("salud", ["paciente", "patient", "diagnostico", "diagnosis", "tratamiento", "treatment",
               "medico", "doctor"]),
    ("marketing", ["campaña", "campaign", "conversion", "click", "impresion", "impression", "ctr",
                   "roi"]),
    ("logistica", ["envio", "shipment", "pedido", "order", "entrega", "delivery", "ruta",
                   "route"]),
    ("deportes", ["jugador", "player", "equipo", "team", "partido", "game", "gol", "goal", "punto",
                  "score"]),
    ("investigacion", ["experimento", "experiment", "muestra", "sample", "resultado", "result",
                       "medicion", "measurement"]),
]

# Metric keywords in priority order per domain; other domains use the default.
DOMAIN_METRIC_PRIORITY = {
    "ventas": ["total", "venta", "ingreso", "cantidad", "precio"],
    "academico": ["nota", "calificacion", "score", "promedio", "puntos"],
    "financiero": ["monto", "balance", "total", "valor", "cantidad"],
    "salud": ["resultado", "medicion", "valor", "duracion", "cantidad"],
    "deportes": ["puntos", "goles", "score", "tiempo", "distancia"],
}
DEFAULT_METRIC_PRIORITY = ["total", "cantidad", "valor"]
NO_PRIORITY = 10


def catalog_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, position, column_name`` for every column of the given tables."""
    rows = [(t, i + 1, f.name) for t, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string")


def domain_scores(columns: DataFrame) -> DataFrame:
    """Per table and domain, how many of the domain's keywords occur in any column name.

    ``columns`` has ``table_name`` and ``column_name``. Keyword matching is a
    projection over a fixed keyword list, so no join is needed.
    """
    low = F.lower(F.col("column_name"))
    hits = []
    for order, (domain, words) in enumerate(DOMAINS):
        for w in words:
            hits.append(F.when(low.contains(w), F.struct(F.lit(order).alias("domain_order"),
                                                         F.lit(domain).alias("domain"),
                                                         F.lit(w).alias("keyword"))))
    matched = (columns.select("table_name", F.explode(F.filter(F.array(*hits),
                                                               lambda x: x.isNotNull())).alias("h"))
               .select("table_name", "h.*"))
    return (matched.groupBy("table_name", "domain_order", "domain")
            .agg(F.count_distinct("keyword").alias("n_matches")))


def dataset_domain(columns: DataFrame) -> DataFrame:
    """The best domain per table: most keyword matches, earlier domain on ties, else general."""
    scores = domain_scores(columns)
    w = Window.partitionBy("table_name").orderBy(F.col("n_matches").desc(), F.col("domain_order"))
    best = (scores.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1)
            .select("table_name", "domain", "n_matches"))
    tables = columns.select("table_name").distinct()
    return (tables.join(best, "table_name", "left")
            .select("table_name", F.coalesce("domain", F.lit("general")).alias("domain"),
                    F.coalesce("n_matches", F.lit(0)).cast("long").alias("n_matches")))


def metric_priority(domain: str) -> list[str]:
    return DOMAIN_METRIC_PRIORITY.get(domain, DEFAULT_METRIC_PRIORITY)


def metric_ranking(metrics: DataFrame, domains: DataFrame, top: int = 3) -> DataFrame:
    """Rank each table's metric columns by its domain's keyword priorities; keep ``top``.

    ``metrics`` has ``table_name, position, column_name`` of metric columns;
    ``domains`` has ``table_name, domain``. A column's priority is the index
    of the first listed keyword its name contains (10 if none); ties keep
    column order.
    """
    low = F.lower(F.col("column_name"))
    branches = None
    for domain in list(DOMAIN_METRIC_PRIORITY) + [None]:
        words = metric_priority(domain) if domain else DEFAULT_METRIC_PRIORITY
        expr = F.lit(NO_PRIORITY)
        for idx in range(len(words) - 1, -1, -1):
            expr = F.when(low.contains(words[idx]), F.lit(idx)).otherwise(expr)
        cond = (F.col("domain") == domain) if domain else ~F.col("domain").isin(
            list(DOMAIN_METRIC_PRIORITY))
        branches = (F.when(cond, expr) if branches is None else branches.when(cond, expr))
    scored = metrics.join(domains.select("table_name", "domain"), "table_name", "left") \
        .withColumn("domain", F.coalesce("domain", F.lit("general"))) \
        .withColumn("priority", branches)
    w = Window.partitionBy("table_name").orderBy("priority", "position")
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("table_name", "rank", "column_name", "priority", "domain"))
