"""Ad-hoc SQL over the tables of one dataset.

Statements are Spark SQL. Each table of the dataset is registered as a
temporary view under its name, so joins, subqueries and windows resolve
through Spark's analyzer and the optimizer sees the whole statement.
Only a single read-only query is accepted: the text must start with
``SELECT`` or ``WITH`` and hold one statement; anything else is refused
before Spark sees it, so no command ever runs.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Whether a query may name a file path in place of a table.
ON_FILES_CONF = "spark.sql.runSQLOnFiles"


class StatementRefused(ValueError):
    """The text is not a single read-only query."""


#: What a statement written by a user may raise: refusal, analysis errors and errors of its tasks.
QUERY_FAILURES = (StatementRefused, PySparkException, Py4JJavaError)

_COMMENT = re.compile(r"--[^\n]*|/\*.*?\*/", re.S)


def _outside_quotes(sql: str) -> str:
    """The statement with quoted strings and identifiers blanked out."""
    out = []
    quote = None
    i = 0
    while i < len(sql):
        ch = sql[i]
        if quote:
            if ch == quote:
                if i + 1 < len(sql) and sql[i + 1] == quote:
                    i += 2
                    continue
                quote = None
            out.append(" ")
        elif ch in ("'", '"', "`"):
            quote = ch
            out.append(" ")
        else:
            out.append(ch)
        i += 1
    return "".join(out)


def check_select(sql: str) -> str:
    """Return the statement without a trailing semicolon, or refuse it."""
    bare = _COMMENT.sub(" ", _outside_quotes(sql)).strip()
    if bare.endswith(";"):
        bare = bare[:-1].rstrip()
        sql = sql.rstrip().rstrip(";")
    if ";" in bare:
        raise StatementRefused("only one statement is accepted")
    first = re.match(r"[\s(]*([A-Za-z]+)", bare)
    if not first or first.group(1).upper() not in ("SELECT", "WITH"):
        raise StatementRefused("only SELECT statements are accepted")
    if re.search(r"\b(INSERT\s+(INTO|OVERWRITE)|MERGE\s+INTO|DELETE\s+FROM|UPDATE\s+\S+\s+SET)\b", bare, re.I):
        raise StatementRefused("statements that write are not accepted")
    return sql


def register_dataset(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def dataset_sql(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Run one SELECT over ``tables`` (name to DataFrame) and return its result."""
    statement = check_select(sql)
    register_dataset(spark, tables)
    on_files = spark.conf.get(ON_FILES_CONF)
    spark.conf.set(ON_FILES_CONF, "false")
    try:
        return spark.sql(statement)
    finally:
        spark.conf.set(ON_FILES_CONF, on_files)


def dataset_sql_or_empty(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str,
                         schema: str) -> DataFrame:
    """``dataset_sql``, or an empty result of ``schema`` when the statement is refused."""
    try:
        return dataset_sql(spark, tables, sql)
    except StatementRefused:
        return spark.createDataFrame([], schema)
