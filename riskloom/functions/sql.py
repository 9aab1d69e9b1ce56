"""Helpers for escaping identifiers and literals in Spark SQL."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float) -> str:
    """Render a string or double as a lossless SQL literal."""
    if not isinstance(value, str):
        return f"double('{value!r}')"
    if value.isprintable() and "'" not in value and "${" not in value:
        return f"r'{value}'"
    return f"string(x'{value.encode().hex()}')"


def to_column_exprs(sql_exprs: Mapping[str, str]) -> dict[str, Column]:
    """Convert named SQL expressions to columns for ``withColumns``."""
    return {name: F.expr(sql_expr) for name, sql_expr in sql_exprs.items()}
