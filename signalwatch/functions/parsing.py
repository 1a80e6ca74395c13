"""Parsers for raw receiver log fields. Each function takes a column name and never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _number_sql(name: str) -> str:
    # Spark's cast also accepts "41.2f", "0x1p3" and "NaN"; the character allowlist rejects those.
    cast_sql = (
        rf"try_cast(if({name} RLIKE r'^[0-9.eE +-]++\z', {name}, NULL) AS DOUBLE)"
    )
    # Modulo infinity leaves finite values unchanged and turns an overflow such as 1e999 into NaN.
    return f"nanvl({cast_sql} % double('inf'), NULL)"


def _integer_sql(expr: str, sql_type: str) -> str:
    return rf"try_cast(if({expr} RLIKE r'^ *+[+-]?[0-9]++ *+\z', {expr}, NULL) AS {sql_type})"


def number(name: str) -> Column:
    """Parse a finite ASCII decimal as a double, or null if invalid. Ignores surrounding spaces."""
    return F.expr(_number_sql(name))


def whole_number(name: str) -> Column:
    """Parse a :func:`number` with no fractional part as an int, so "7.0" and "007" are both 7."""
    value_sql = _number_sql(name)
    return F.expr(
        f"if({value_sql} = rint({value_sql}), try_cast({value_sql} AS INT), NULL)"
    )


def parse_long(name: str) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return F.expr(_integer_sql(name, "BIGINT"))


def channel_number(name: str) -> Column:
    """Parse a channel number, so "ch3" and "3" are both 3."""
    return F.expr(_integer_sql(f"replace({name}, 'ch', '')", "INT"))


def label(name: str) -> Column:
    """Parse a binary label: 1 if the text is a number that truncates to 1, otherwise 0."""
    return F.expr(f"int(try_cast({_number_sql(name)} AS INT) <=> 1)")


def is_finite(name: str) -> Column:
    """Check that a double is not null, NaN or infinite."""
    return F.expr(f"{name} > double('-inf') AND {name} < double('inf')")
