"""Identifier quoting.

Column names in uploaded tables may hold spaces, dots or accents, so every
reference to a user column goes through ``c`` (a Column) or ``quote`` (SQL
text), never through bare strings that Spark would parse as nested fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote an identifier for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def c(name: str) -> Column:
    """A Column for a top-level field, whatever characters its name holds."""
    return F.col(quote(name))
