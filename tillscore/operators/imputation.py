"""Median and mode imputation of missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscore.functions.names import plain_name, with_sanitised_names
from tillscore.functions.numbers import fill_non_finite
from tillscore.operators.quantiles import compute_exact_quantiles
from tillscore.operators.statistics import (
    count_levels,
    summarise_levels,
    summarise_columns,
)

# Fill value for a string column with no non-null values.
UNKNOWN_LEVEL = "unknown"

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4_000


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the exact median of each column's finite values, averaging the middle two for an even count."""
    return {
        name: median
        for name, (median,) in compute_exact_quantiles(df, columns, [0.5]).items()
    }


def compute_approx_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's finite and missing value counts and approximate median (``fill_value``) in one scan."""

    def build_summary(name: str) -> Column:
        finite_count = F.count(fill_non_finite(name))
        median = F.percentile_approx(fill_non_finite(name), 0.5, SKETCH_ACCURACY)
        return F.struct(
            finite_count.alias("present"),
            (F.count("*") - finite_count).alias("filled"),
            median.alias("fill_value"),
        )

    return summarise_columns(df, columns, build_summary)


def modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each string column. Ties resolve to the smallest level by code point."""
    mode_by_column = {
        columns[row.series]: row.mode
        for row in summarise_levels(count_levels(df, columns)).collect()
    }
    return {name: mode_by_column.get(name, UNKNOWN_LEVEL) for name in columns}


def impute_numeric(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace null, NaN and infinite values in each column with its fill value."""
    imputed_cols = {
        plain_name(name): fill_non_finite(name, fill_value)
        for name, fill_value in fill_values.items()
    }
    return with_sanitised_names(df).withColumns(imputed_cols).toDF(*df.columns)


def impute_categorical(df: DataFrame, fill_values: Mapping[str, str]) -> DataFrame:
    """Replace nulls in each string column with its fill value. Empty strings are not treated as missing."""
    imputed_cols = {
        plain_name(name): F.coalesce(
            F.col(plain_name(name)).cast("string"), F.lit(fill_value)
        )
        for name, fill_value in fill_values.items()
    }
    return with_sanitised_names(df).withColumns(imputed_cols).toDF(*df.columns)
