"""Per-column summary statistics, each computed in a single table scan."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscore.functions.names import with_sanitised_names
from tillscore.operators.reshape import (
    fill_missing_series,
    series_name,
    stack_finite,
    stack_categorical,
)


def compute_column_moments(
    df: DataFrame, columns: Sequence[str], fill: float | None = None
) -> DataFrame:
    """Compute counts, mean, variance, standard deviation and range over each column's finite values.

    Missing values are first imputed with ``fill``, if given. A constant column has exactly its value as the mean
    and 0 as the variance, with no floating-point error.
    """
    non_null_count = F.count("value")
    minimum = F.min("value")
    maximum = F.max("value")
    is_constant = minimum == maximum
    moments = (
        stack_finite(df, columns, fill=fill)
        .groupBy("series")
        .agg(
            non_null_count.alias("present"),
            (F.count("*") - non_null_count).alias("missing"),
            F.when(is_constant, minimum).otherwise(F.avg("value")).alias("mean"),
            F.when(is_constant & (non_null_count > 1), 0.0)
            .otherwise(F.var_samp("value"))
            .alias("variance"),
            F.when(is_constant, 0.0)
            .otherwise(F.stddev_pop("value"))
            .alias("population_std"),
            minimum.alias("minimum"),
            maximum.alias("maximum"),
        )
    )
    all_moments = fill_missing_series(moments, columns).fillna(
        0, ["present", "missing"]
    )
    return all_moments.withColumn("column_name", series_name(columns))


def summarise_columns(
    df: DataFrame, columns: Sequence[str], agg_fn: Callable[[str], Column]
) -> DataFrame:
    """Return one row per column with ``column_name`` and the fields of the aggregate struct built by ``agg_fn``."""
    return (
        with_sanitised_names(df)
        .agg(F.array(*map(agg_fn, columns)).alias("summaries"))
        .select(F.posexplode("summaries").alias("series", "summary"))
        .select(series_name(columns).alias("column_name"), "summary.*")
    )


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per non-null level of each column, returning ``series``, ``level`` and ``row_count``."""
    levels = stack_categorical(df, columns).filter(F.col("level").isNotNull())
    return levels.groupBy("series", "level").agg(F.count("*").alias("row_count"))


def summarise_levels(level_counts: DataFrame) -> DataFrame:
    """Aggregate the output of ``count_levels`` into ``rows``, ``levels``, ``first`` level and ``mode`` per series.

    Levels are ordered by code point, and ties for the mode resolve to the level that sorts first.
    """
    return level_counts.groupBy("series").agg(
        F.sum("row_count").alias("rows"),
        F.count("*").alias("levels"),
        F.min("level").alias("first"),
        F.min_by("level", F.struct(-F.col("row_count"), "level")).alias("mode"),
    )
