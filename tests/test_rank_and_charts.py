"""Distributed numbering, top-k per group and chart aggregates."""

from pyspark.sql import functions as F

from tablero.operators import charts
from tablero.operators.rank import top_k_per_group, with_row_number


def test_row_numbers_are_dense_and_stable(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), (F.col("id") % 13).alias("b"),
                                     "id")
    order = [F.col("a"), F.col("b"), F.col("id")]
    one = {r["id"]: r["n"] for r in with_row_number(df, order, "n").collect()}
    two = {r["id"]: r["n"] for r in with_row_number(df.repartition(7), order, "n", num_partitions=3)
           .collect()}
    assert sorted(one.values()) == list(range(5000))
    assert one == two
    expect = [r["id"] for r in df.orderBy(*order).collect()]
    assert [k for k, _ in sorted(one.items(), key=lambda kv: kv[1])] == expect


def test_top_k_per_group_matches_brute_force(spark):
    # One hot group holds most rows.
    rows = [("hot" if i % 3 else f"g{i % 5}", i, (i * 31) % 17) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, id int, v int")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 4).collect()
    brute = {}
    for g, i, v in sorted(rows, key=lambda r: (-r[2], r[1])):
        brute.setdefault(g, [])
        if len(brute[g]) < 4:
            brute[g].append(i)
    mine = {}
    for r in sorted(got, key=lambda r: (r["g"], r["rank"])):
        mine.setdefault(r["g"], []).append(r["id"])
    assert mine == brute


def test_top_n_drops_null_labels_and_breaks_ties(spark):
    df = spark.createDataFrame([("b", 2.0), ("a", 2.0), (None, 9.0), ("c", None), ("c", 1.0)],
                               "l string, v double")
    out = [(r["rank"], r["label"], r["value"]) for r in charts.top_n(df, "l", "v", "sum", 10).collect()]
    assert out == [(1, "a", 2.0), (2, "b", 2.0), (3, "c", 1.0)]


def test_scatter_text_x_keeps_numbers(spark):
    df = spark.createDataFrame([("1", 2.0), ("1.0", 4.0), ("x", 1.0), ("-2", 5.0), (".5", 1.0)],
                               "x string, v double")
    out = [(r["x"], r["value"]) for r in charts.scatter(df, "x", "v", "avg", 10).collect()]
    assert out == [(-2.0, 5.0), (0.5, 1.0), (1.0, 3.0)]


def test_trend_insight_single_and_flat(spark):
    one = spark.createDataFrame([("2024-01-01", 5.0)], "month string, value double")
    r = charts.trend_insight(one).first()
    assert r["pct_change"] is None and r["direction"] == "unchanged" and r["n_points"] == 1
    zero = spark.createDataFrame([("2024-01-01", 0.0), ("2024-02-01", 3.0)],
                                 "month string, value double")
    r = charts.trend_insight(zero).first()
    assert r["pct_change"] == 0.0 and r["direction"] == "up"


def test_chart_series_reads_numbers_and_zero_fills(spark):
    df = spark.createDataFrame([("a", " 1.5\t"), ("b", "N/A"), (None, ""), ("c", None)],
                               "l string, v string")
    out = [(r["label"], r["value"]) for r in charts.chart_series(df).collect()]
    assert out == [("a", 1.5), ("b", 0.0), (None, 0.0), ("c", 0.0)]
    assert charts.chart_series(df.select("l")).count() == 0


def test_group_aggregate_keys_only_is_distinct(spark):
    df = spark.createDataFrame([(None, 1), ("a", 1), ("a", 2), (None, 3)], "k string, v int")
    out = charts.group_aggregate(df, ["k"], [])
    assert [r["k"] for r in out.collect()] == [None, "a"]
    agg = charts.group_aggregate(df, ["k"], [("sum", "v"), ("count", "v")]).collect()
    assert [(r["k"], r["sum_v"], r["count_v"]) for r in agg] == [(None, 4, 2), ("a", 3, 2)]
