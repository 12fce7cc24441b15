"""Unpivot feature columns into rows so that a single aggregation can handle any number of features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscore.functions.names import column_sql, with_sanitised_names
from tillscore.functions.numbers import fill_non_finite


def stack_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep``, ``series`` (the column index) and ``value`` (cast to double)."""
    casts_sql = ", ".join(f"try_cast({column_sql(name)} AS DOUBLE)" for name in columns)
    return with_sanitised_names(df).selectExpr(
        *map(column_sql, keep),
        f"posexplode(CAST(array({casts_sql}) AS ARRAY<DOUBLE>)) AS (series, value)",
    )


def stack_finite(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    fill: float | None = None,
) -> DataFrame:
    """Apply ``stack_numeric`` and replace null, NaN and infinite values with ``fill`` (null by default)."""
    return stack_numeric(df, columns, keep).withColumn(
        "value", fill_non_finite("value", fill)
    )


def series_name(columns: Sequence[str]) -> Column:
    """Map a stacked row's ``series`` index to its source column name."""
    return F.lit(list(columns)).cast("array<string>")[F.col("series")]


def to_long_format(df: DataFrame, key: str) -> DataFrame:
    """Unpivot a feature table to ``(key, feature, value)`` rows, a schema independent of the observed levels."""
    feature_cols = [name for name in df.columns if name != key]
    return stack_numeric(df, feature_cols, [key]).select(
        key, series_name(feature_cols).alias("feature"), "value"
    )


def fill_missing_series(series_stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls to a per-``series`` aggregate for each column that had no input rows."""
    spine = series_stats.sparkSession.range(0, len(columns), 1, 1).select(
        F.col("id").cast("int").alias("series")
    )
    return spine.join(F.broadcast(series_stats), "series", "left")


def stack_categorical(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep``, ``series`` (the column index) and ``level`` (cast to string)."""
    casts_sql = ", ".join(f"CAST({column_sql(name)} AS STRING)" for name in columns)
    return with_sanitised_names(df).selectExpr(
        *map(column_sql, keep),
        f"posexplode(CAST(array({casts_sql}) AS ARRAY<STRING>)) AS (series, level)",
    )
