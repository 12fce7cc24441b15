"""Data quality checks and summary statistics to run on transactions before modelling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscore.errors import UnusableDataError
from tillscore.functions.names import plain_name
from tillscore.functions.times import parse_time
from tillscore.operators.quantiles import compute_exact_quantiles
from tillscore.operators.reshape import series_name
from tillscore.operators.statistics import (
    compute_column_moments,
    count_levels,
    summarise_columns,
)
from tillscore.schema import CUSTOMER_ID_COL, TRANSACTION_TIME_COL, TRANSACTION_ID_COL

# Minimum number of transactions considered sufficient to train a production model.
MIN_PRODUCTION_ROWS = 1_000_000

# 2^15 sketch registers give a standard error of about 0.6%.
_SKETCH_BITS = 15


def build_volume_report(
    transactions: DataFrame, min_rows: int = MIN_PRODUCTION_ROWS
) -> DataFrame:
    """Return a single-row report of input size, customer count and whether the input is too small for production."""
    row_count = F.coalesce(F.sum("count"), F.lit(0))
    null_customer_count = F.coalesce(
        F.sum(F.when(F.col(CUSTOMER_ID_COL).isNull(), F.col("count"))), F.lit(0)
    )
    return (
        transactions.groupBy(CUSTOMER_ID_COL)
        .count()
        .agg(
            row_count.alias("row_count"),
            F.lit(len(transactions.columns)).cast("long").alias("column_count"),
            F.count(CUSTOMER_ID_COL).alias("customer_count"),
            null_customer_count.alias("rows_without_customer"),
            (row_count < min_rows).alias("is_small"),
        )
    )


def find_unparseable_timestamps(transactions: DataFrame) -> DataFrame:
    """Return each distinct unparseable timestamp string with its row count and lowest transaction ID."""
    return (
        _filter_unparseable_timestamps(transactions)
        .groupBy(F.col(TRANSACTION_TIME_COL).alias("time_text"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(TRANSACTION_ID_COL).alias("first_transaction_id"),
        )
    )


def validate_timestamps(transactions: DataFrame) -> None:
    """Raise ``UnusableDataError`` with an example value if any non-null timestamp cannot be parsed."""
    invalid_row = (
        _filter_unparseable_timestamps(transactions)
        .select(TRANSACTION_TIME_COL)
        .first()
    )
    if invalid_row is not None:
        raise UnusableDataError(
            f"Unreadable {TRANSACTION_TIME_COL}: {invalid_row[TRANSACTION_TIME_COL]!r}"
        )


def summarise_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's present and missing counts, mean, sample standard deviation, range and exact quartiles."""
    quartiles = compute_exact_quantiles(df, columns, (0.25, 0.5, 0.75))
    q1, median, q3 = (
        F.lit([quartiles[name][index] for name in columns]).cast("array<double>")[
            F.col("series")
        ]
        for index in range(3)
    )
    return compute_column_moments(df, columns).select(
        "column_name",
        "present",
        "missing",
        "mean",
        F.sqrt("variance").alias("std"),
        "minimum",
        q1.alias("q1"),
        median.alias("median"),
        q3.alias("q3"),
        "maximum",
    )


def compute_level_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per non-null level of each column, with each level's share of the column's non-null rows."""
    counts = count_levels(df, columns)
    column_totals = counts.groupBy("series").agg(F.sum("row_count").alias("rows"))
    return counts.join(F.broadcast(column_totals), "series").select(
        series_name(columns).alias("column_name"),
        "level",
        "row_count",
        (F.col("row_count") / F.col("rows")).alias("share"),
    )


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count and HyperLogLog distinct count estimate; only sketches are shuffled."""

    def build_cardinality_expr(name: str) -> Column:
        value = F.col(plain_name(name))
        # Values are hashed first because the sketch would skip the empty string.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
        )
        return F.struct(
            F.count(value).alias("present"),
            F.hll_sketch_estimate(sketch).alias("levels"),
        )

    return summarise_columns(df, columns, build_cardinality_expr)


def _filter_unparseable_timestamps(transactions: DataFrame) -> DataFrame:
    return transactions.filter(
        F.col(TRANSACTION_TIME_COL).isNotNull()
        & parse_time(F.col(TRANSACTION_TIME_COL)).isNull()
    )
