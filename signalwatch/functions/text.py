"""Helpers for SQL string expressions, which keep formulas readable and are fast to build."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_sql_expressions(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to columns."""
    return {name: F.expr(sql) for name, sql in expressions.items()}


def double_sql(value: float) -> str:
    """Format any double, including infinities, as an exact SQL literal."""
    return f"double('{value}')"
