"""Helpers for building column and SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Operators accept an expression either as a Column or as a SQL string.
Expression = Column | str


def as_column(expression: Expression) -> Column:
    return F.expr(expression) if isinstance(expression, str) else expression


def quote_columns(names: Iterable[str]) -> list[str]:
    """Quote column names with backticks for use in SQL expressions."""
    return [f"`{name}`" for name in names]


def to_sql_column_list(names: Iterable[str]) -> str:
    """Return the quoted column names as a comma-separated SQL list."""
    return ", ".join(quote_columns(names))


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that all the columns are non-null. Unlike ``dropna``, it is pushed down to Parquet scans."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names) or "true")
