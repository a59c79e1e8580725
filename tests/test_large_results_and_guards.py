"""Positions on many rows with extra columns, refused statements and long CSV fields."""

import pytest
from pyspark.sql import functions as F

from tablero.operators import rank, sql

ROWS = 1_000_000


@pytest.fixture(scope="module")
def many(spark):
    value = F.xxhash64("id")
    return spark.range(ROWS).select(value.alias("k"), (value % 7).alias("extra"), (F.abs(value) / 2.0**63).alias("score"),
                                    (F.xxhash64(value, F.lit(2)) % 3 == 0).alias("actual"))


def test_positions_are_dense(many):
    out = rank.with_row_number(many, [F.col("k")]).groupBy().agg(
        F.count_distinct("row_id"), F.min("row_id"), F.max("row_id"), F.sum("extra")).first()
    assert tuple(out)[:3] == (ROWS, 0, ROWS - 1)


@pytest.mark.parametrize("statement", [
    "WITH x AS (SELECT 1 a) INSERT OVERWRITE DIRECTORY '/tmp/never' USING parquet SELECT * FROM x", "DROP TABLE t"])
def test_writing_statements_are_refused(spark, statement):
    with pytest.raises(sql.StatementRefused):
        sql.dataset_sql(spark, {}, statement)


def test_files_are_no_tables(spark, sf001):
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND|UNSUPPORTED|not found"):
        sql.dataset_sql(spark, {}, f"SELECT * FROM parquet.`{sf001}/region.parquet`")
