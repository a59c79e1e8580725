"""Column expressions shared by the operators."""

from tablero.functions.names import c, quote
from tablero.functions.types import is_numeric, parse_type_name

__all__ = ["c", "quote", "is_numeric", "parse_type_name"]
