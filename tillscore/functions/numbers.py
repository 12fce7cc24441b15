"""Numeric expressions. Null, NaN and infinity are all treated as missing values.

The ``*_sql`` helpers return SQL strings. They are used for expressions that repeat for every feature,
because sending one string to the JVM is much faster than making hundreds of ``Column`` calls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillscore.functions.names import column_sql


def double_sql(value: float) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return f"double('{float(value)!r}')"


def fill_non_finite_sql(col_name: str, fill_value: float | None = None) -> str:
    """Return SQL that casts a column to double and replaces missing values with ``fill_value`` (default null)."""
    cast_sql = f"try_cast({column_sql(col_name)} AS DOUBLE)"
    fill_sql = "NULL" if fill_value is None else double_sql(fill_value)
    return f"IF(abs({cast_sql}) < double('inf'), {cast_sql}, {fill_sql})"


def fill_non_finite(col_name: str, fill_value: float | None = None) -> Column:
    """Cast a column to double and replace missing values with ``fill_value`` (default null)."""
    return F.expr(fill_non_finite_sql(col_name, fill_value))


def log_magnitude(amount: Column) -> Column:
    """Return ``ln(1 + |amount|)``, the magnitude of a payment or refund, log-scaled to compress long tails."""
    return F.log1p(F.abs(amount))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
