"""Text coercion and cleaning steps on small hand-made tables with awkward values."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablero.functions import coerce
from tablero.operators import prep
from tablero.plans import cleaning


def test_boolean_words(spark):
    df = spark.createDataFrame([(" Sí ",), ("no",), ("Y",), ("0",), ("quizás",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(coerce.parse_bool(F.col("s"))).collect()]
    assert got == [True, False, True, False, None, None, None]


def test_clock_times(spark):
    vals = ["7", "7:5", " 07:30:00 ", "24:00", "24:30", "25:10", "", None, "23:59:59", "7:60"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(coerce.parse_clock(F.col("s"))).collect()]
    assert got == ["07:00:00", "07:05:00", "07:30:00", "00:00:00", None, None, None, None,
                   "23:59:59", None]


def test_coerce_flags_failures(spark):
    df = spark.createDataFrame([("12",), ("abc",), ("",), (None,), (" 3 ",)], "s string")
    value, ok = coerce.coerce_text(F.col("s"), T.IntegerType())
    got = [(r[0], r[1]) for r in df.select(value, ok).collect()]
    assert got == [(12, True), (None, False), (None, True), (None, True), (3, True)]


def test_decimal_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("1.005",), ("-1.005",), ("\t1250.50 ",), ("N/A",)], "s string")
    got = [r[0] for r in df.select(coerce.parse_decimal(F.col("s"), T.DecimalType(10, 2))
                                   .cast("string")).collect()]
    assert got == ["1.01", "-1.01", "1250.50", None]


def test_iso_dates_only(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2024-02-30",), ("08/08/2023",),
                                ("2024-01-05 00:00:00",), ("sin fecha",)], "s string")
    got = [r[0] for r in df.select(coerce.parse_date(F.col("s")).cast("string")).collect()]
    assert got == ["2024-02-29", None, None, None, None]


@pytest.fixture
def dirty(spark):
    # Made-up rows with spaces, tabs, NULLs and names holding spaces and dots.
    return spark.createDataFrame(
        [(1, "  Ana ", "2.5", "sí", 3), (2, "\tLuis", None, "no", None), (3, None, "7", "x", 5)],
        "id int, `full name` string, `amount.v` string, flag string, n int")


def test_rename_keeps_positions_and_refuses_collisions(dirty):
    out = prep.rename_columns(dirty, [("full name", "name"), ("n", "count")])
    assert out.columns == ["id", "name", "amount.v", "flag", "count"]
    with pytest.raises(prep.StepError):
        prep.rename_columns(dirty, [("flag", "id")])


def test_trim_spaces_only(dirty):
    out = prep.trim_columns(dirty, ["full name"]).orderBy("id").collect()
    assert [r["full name"] for r in out] == ["Ana", "\tLuis", None]


def test_cast_fails_whole_call_and_rounds(spark, dirty):
    with pytest.raises(prep.StepError):
        prep.cast_columns(dirty, {"flag": "int"})
    out = prep.cast_columns(dirty, {"amount.v": "int"}).orderBy("id").collect()
    assert [r["amount.v"] for r in out] == [3, None, 7]


def test_fill_and_drop_nulls(dirty):
    filled = prep.fill_nulls(dirty, ["n"], "0").orderBy("id").collect()
    assert [r["n"] for r in filled] == [3, 0, 5]
    assert prep.drop_nulls(dirty, []).count() == 3
    assert prep.drop_nulls(dirty, ["n", "full name"]).count() == 1


def test_add_calculated_types_and_positions(dirty):
    new = prep.add_calculated(dirty, "twice", "n * 2")
    assert new.columns[-1] == "twice" and dict(new.dtypes)["twice"] == "double"
    over = prep.add_calculated(dirty, "n", "n + 1")
    assert over.columns == dirty.columns and dict(over.dtypes)["n"] == "int"


def test_regex_groups_and_literal_dollar(spark):
    df = spark.createDataFrame([("7,5",), ("10",), (None,)], "s string")
    out = prep.regex_replace(df, "s", r"^([0-9]+),([0-9]+)$", r"\1.\2").collect()
    assert [r[0] for r in out] == ["7.5", "10", None]
    out2 = prep.regex_replace(df, "s", "^10$", "$10").collect()
    assert out2[1][0] == "$10"


def test_text_filter_null_passes_only_not_contains(spark):
    df = spark.createDataFrame([("Café molido", None), ("te", "web"), (None, "tienda")],
                               "p string, canal string")
    assert prep.text_filter(df, [("canal", "notContains", " WEB ")]).count() == 2
    assert prep.text_filter(df, [("p", "contains", "CAFÉ")]).count() == 1
    assert prep.text_filter(df, [("p", "contains", "   ")]).count() == 3


def test_clock_duration_wraps_midnight(spark):
    df = spark.createDataFrame([("22:00", "06:00"), ("7", "7"), ("08:00", "24:30")], "a string, b string")
    got = [r[0] for r in df.select(prep.clock_duration(F.col("a"), F.col("b"))).collect()]
    assert got == [8.0, 0.0, None]


def test_plan_rejects_unknown_ops_and_skips_missing_columns(dirty):
    with pytest.raises(cleaning.PlanError):
        cleaning.apply_plan(dirty, {"operations": [{"op": "trim", "cols": ["flag"]},
                                                   {"op": "explode"}]})
    out = cleaning.apply_plan(dirty, {"operations": [
        {"op": "trim", "cols": ["full name", "ghost"]},
        {"op": "rename", "mapping": {"full name": "name"}},
        {"op": "upper", "cols": ["name"]}]})
    assert [r["name"] for r in out.orderBy("id").collect()] == ["ANA", "\tLUIS", None]


def test_sorted_page_positions(spark):
    df = spark.createDataFrame([(i, (i * 7) % 5 if i % 4 else None) for i in range(1, 23)],
                               "k int, v int")
    page = prep.sorted_page(df, [F.col("v").desc_nulls_last(), F.col("k")], page=2, page_size=5)
    rows = page.orderBy("position").collect()
    assert [r["position"] for r in rows] == [6, 7, 8, 9, 10]
    assert all(r["total_count"] == 22 for r in rows)
    full = [r["k"] for r in df.orderBy(F.col("v").desc_nulls_last(), "k").collect()]
    assert [r["k"] for r in rows] == full[5:10]
