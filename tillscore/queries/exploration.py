"""Queries for exploratory data analysis and data quality checks before modelling."""

from pyspark.sql import DataFrame, SparkSession

from tillscore.operators import quality
from tillscore.operators.correlation import pairwise_correlations
from tillscore.operators.profiles import (
    MODE_COLUMNS,
    POPULARITY_COLUMNS,
    UNUSED_COLUMNS,
)
from tillscore.queries.shared import NUMERIC_COLUMNS, stacked_sql, with_timestamp_sql
from tillscore.schema import CUSTOMER_ID_COL
from tillscore.sources.tables import load_table

_CATEGORY_COLUMNS = (*MODE_COLUMNS, *POPULARITY_COLUMNS)


def volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of the transaction table and flag it if it is too small for production."""
    return quality.build_volume_report(load_table(spark, data_dir, "raw_transactions"))


def strict_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable timestamp strings that would cause labelling with ``strict_times`` to fail."""
    return quality.find_unparseable_timestamps(
        load_table(spark, data_dir, "raw_transactions")
    )


def transaction_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing counts, summary statistics and exact quartiles for the numeric transaction columns."""
    return quality.summarise_numeric_columns(
        load_table(spark, data_dir, "raw_transactions"), NUMERIC_COLUMNS
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count and share for each value of the category, product and provider columns."""
    return quality.compute_level_frequencies(
        load_table(spark, data_dir, "raw_transactions"), _CATEGORY_COLUMNS
    )


def approx_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of ID and categorical columns, to choose between one-hot and frequency encoding."""
    columns = (*UNUSED_COLUMNS, CUSTOMER_ID_COL, *_CATEGORY_COLUMNS)
    return quality.estimate_cardinality(
        load_table(spark, data_dir, "raw_transactions"), columns
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of all features and the label, to detect redundancy and target leakage."""
    features_df = load_table(spark, data_dir, "labeled_features").drop(CUSTOMER_ID_COL)
    return pairwise_correlations(features_df, features_df.columns)


VOLUME_SQL = """
SELECT count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE raw_transactions)) AS column_count,
       count(DISTINCT customer_id) AS customer_count, count(*) - count(customer_id) AS rows_without_customer,
       count(*) < 1000000 AS is_small
FROM raw_transactions"""

UNPARSEABLE_TIMESTAMPS_SQL = f"""
SELECT transaction_start_time AS time_text, count(*) AS row_count, min(transaction_id) AS first_transaction_id
FROM ({with_timestamp_sql("raw_transactions")})
WHERE ts IS NULL AND transaction_start_time IS NOT NULL GROUP BY 1"""

COLUMN_SUMMARY_SQL = f"""
SELECT feature AS column_name, count(value) AS present, count(*) - count(value) AS missing, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS minimum, quantile_cont(value, 0.25) AS q1, median(value) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS maximum
FROM ({stacked_sql("raw_transactions", str(list(NUMERIC_COLUMNS)))}) GROUP BY feature"""

LEVEL_FREQUENCIES_SQL = f"""
SELECT column_name, level, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
FROM (SELECT CAST(COLUMNS({list(_CATEGORY_COLUMNS)}) AS VARCHAR) FROM raw_transactions)
UNPIVOT (level FOR column_name IN (COLUMNS(*)))
GROUP BY column_name, level"""

CORRELATIONS_SQL = f"""
WITH stacked AS ({stacked_sql("labeled_features", "* EXCLUDE (customer_id)", keep="customer_id")})
SELECT a.feature AS column_a, b.feature AS column_b, count(a.value + b.value) AS pair_rows,
       nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM stacked a JOIN stacked b ON a.customer_id = b.customer_id AND a.feature < b.feature GROUP BY 1, 2"""
