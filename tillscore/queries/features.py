"""Queries for per-transaction features, customer profiles and the feature table."""

from pyspark.sql import DataFrame, SparkSession

from tillscore.operators.profiles import (
    MODE_COLUMNS,
    ProfileSpec,
    build_customer_profiles,
    compute_customer_statistics,
    with_frequencies,
    with_transaction_features,
)
from tillscore.operators.reshape import to_long_format
from tillscore.plans.features import (
    build_features,
    first_customers,
    run_feature_job,
    run_profile_job,
)
from tillscore.plans.refresh import run_refresh_job
from tillscore.queries.ingestion import MERGED_TRANSACTIONS_SQL
from tillscore.queries.shared import stacked_sql, with_timestamp_sql
from tillscore.schema import CUSTOMER_ID_COL, TRANSACTION_TIME_COL, TRANSACTION_ID_COL
from tillscore.sources.scratch import work_folder
from tillscore.sources.tables import load_table

ACCOUNT_PROFILE_SPEC = ProfileSpec(
    key="account_id",
    aggregates={
        "txn_value": ("sum", "std", "median"),
        "amount": ("min", "max"),
        "transaction_hour": ("max",),
        "product_id": ("nunique",),
    },
    popularity=("channel_id",),
    favourites=("provider_id", "product_category"),
)


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the hour, day, month, year and log-transformed absolute amount of each transaction."""
    transactions_df = load_table(spark, data_dir, "raw_transactions").select(
        TRANSACTION_ID_COL, CUSTOMER_ID_COL, TRANSACTION_TIME_COL, "amount"
    )
    return with_transaction_features(transactions_df).drop("amount")


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode each transaction's product and provider, and add the mean frequencies per customer."""
    id_columns = ("product_id", "provider_id")
    transactions_df = load_table(spark, data_dir, "raw_transactions").select(
        TRANSACTION_ID_COL, CUSTOMER_ID_COL, *id_columns
    )
    return with_frequencies(transactions_df).drop(*id_columns)


def customer_numeric_aggs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend, fraud and timing statistics per customer in a single scan (cheaper than a full profile)."""
    return compute_customer_statistics(
        load_table(spark, data_dir, "raw_transactions"), favourites=()
    )


def customer_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most frequent category, channel, country and pricing strategy."""
    return compute_customer_statistics(
        load_table(spark, data_dir, "raw_transactions").select(
            CUSTOMER_ID_COL, *MODE_COLUMNS
        )
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer profiles with spend, fraud and timing statistics, frequency encodings and categorical modes."""
    return build_customer_profiles(load_table(spark, data_dir, "raw_transactions"))


def custom_profile_job(
    spark: SparkSession, data_dir: str, spec: ProfileSpec | None = ACCOUNT_PROFILE_SPEC
) -> DataFrame:
    """Build profiles from ``spec`` (one per account by default), write them to CSV and read them back."""
    return run_profile_job(
        spark,
        load_table(spark, data_dir, "raw_transactions"),
        work_folder(spark, "profiles"),
        spec,
    )


def refresh_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write profiles from the transaction history, refresh them with incoming transactions and return them."""
    history_df, incoming_df = (
        load_table(spark, data_dir, f"{prefix}_transactions")
        for prefix in ("raw", "incoming")
    )
    return run_refresh_job(
        spark, incoming_df, work_folder(spark, "customers"), history_df
    )


def feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scaled, encoded and variance-filtered features and return them in long format."""
    result = run_feature_job(
        spark,
        load_table(spark, data_dir, "raw_transactions"),
        work_folder(spark, "features"),
    )
    return to_long_format(result.table, CUSTOMER_ID_COL)


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the feature job: fit on all customers and return the first five without writing output."""
    features_df, _ = build_features(load_table(spark, data_dir, "raw_transactions"))
    return to_long_format(first_customers(features_df), CUSTOMER_ID_COL)


def _transaction_features_sql(relation: str) -> str:
    return f"""
        SELECT *, hour(ts) AS transaction_hour, day(ts) AS transaction_day, month(ts) AS transaction_month,
               year(ts) AS transaction_year, CASE WHEN isfinite(amount) THEN amount END AS finite_amount,
               ln(1 + abs(finite_amount)) AS log_amount,
               nullif(count(product_id) OVER (PARTITION BY product_id), 0) AS product_id_freq,
               nullif(count(provider_id) OVER (PARTITION BY provider_id), 0) AS provider_id_freq
        FROM ({with_timestamp_sql(relation)})"""


def _mode_join_sql(column: str, join_key: str = CUSTOMER_ID_COL) -> str:
    return f"""
        LEFT JOIN (SELECT {join_key}, {column} FROM rows WHERE {column} IS NOT NULL GROUP BY {join_key}, {column}
                   QUALIFY row_number() OVER (PARTITION BY {join_key} ORDER BY count(*) DESC, {column}) = 1
        ) USING ({join_key})"""


def _profiles_sql(relation: str) -> str:
    return f"""
        WITH rows AS ({_transaction_features_sql(relation)}), numbers AS (
            SELECT customer_id, sum(finite_amount) AS amount_sum, avg(finite_amount) AS amount_mean,
                   stddev_samp(finite_amount) AS amount_std, count(finite_amount) AS amount_count,
                   sum(log_amount) AS log_amount_sum, avg(log_amount) AS log_amount_mean,
                   stddev_samp(log_amount) AS log_amount_std, CAST(sum(fraud_result) AS BIGINT) AS fraud_result_sum,
                   avg(fraud_result) AS fraud_result_mean, avg(transaction_hour) AS transaction_hour_mean,
                   stddev_samp(transaction_hour) AS transaction_hour_std,
                   avg(transaction_day) AS transaction_day_mean, avg(transaction_month) AS transaction_month_mean,
                   max(transaction_year) AS transaction_year_max, avg(product_id_freq) AS product_id_mean_freq,
                   avg(provider_id_freq) AS provider_id_mean_freq
            FROM rows WHERE customer_id IS NOT NULL GROUP BY customer_id
        )
        SELECT filled.*, coalesce(product_category, '0') AS product_category, coalesce(channel_id, '0') AS channel_id,
               coalesce(country_code, 0) AS country_code, coalesce(pricing_strategy, 0) AS pricing_strategy
        FROM (SELECT coalesce(COLUMNS(*), 0) FROM numbers) filled
        {_mode_join_sql("product_category")} {_mode_join_sql("channel_id")}
        {_mode_join_sql("country_code")} {_mode_join_sql("pricing_strategy")}"""


def preprocessed_sql(fit_profiles_sql: str, transform_profiles_sql: str) -> str:
    """Build DuckDB SQL that fits scaling and one-hot encoding on one set of profiles and transforms another."""
    numeric_template = "(SELECT * EXCLUDE (product_category, channel_id) FROM {})"
    categorical_template = "SELECT customer_id, name, level FROM {} UNPIVOT (level FOR name IN (product_category, channel_id))"
    return f"""
        WITH fitted AS ({fit_profiles_sql}), applied AS ({transform_profiles_sql}), scaling AS (
            SELECT feature, avg(value) AS mean,
                   CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS std
            FROM ({stacked_sql(numeric_template.format("fitted"), "* EXCLUDE (customer_id)", "customer_id")}) GROUP BY feature
        ), indicators AS (
            SELECT name, level FROM ({categorical_template.format("fitted")}) GROUP BY name, level
            QUALIFY level > min(level) OVER (PARTITION BY name)
        )
        SELECT customer_id, 'num__' || feature AS feature, (value - mean) / std AS value
        FROM ({stacked_sql(numeric_template.format("applied"), "* EXCLUDE (customer_id)", "customer_id")})
        JOIN scaling USING (feature)
        UNION ALL
        SELECT customer_id, 'cat__' || name || '_' || indicators.level, CAST(own.level = indicators.level AS DOUBLE)
        FROM ({categorical_template.format("applied")}) own JOIN indicators USING (name)"""


TEMPORAL_FEATURES_SQL = f"""
SELECT transaction_id, customer_id, transaction_hour, transaction_day, transaction_month, transaction_year, log_amount
FROM ({_transaction_features_sql("raw_transactions")})"""

FREQUENCIES_SQL = f"""
SELECT transaction_id, customer_id, product_id_freq, provider_id_freq,
       avg(product_id_freq) FILTER (customer_id IS NOT NULL) OVER customer AS product_id_mean_freq,
       avg(provider_id_freq) FILTER (customer_id IS NOT NULL) OVER customer AS provider_id_mean_freq
FROM ({_transaction_features_sql("raw_transactions")}) WINDOW customer AS (PARTITION BY customer_id)"""

PROFILES_SQL = _profiles_sql("raw_transactions")

ACCOUNT_PROFILES_SQL = f"""
WITH rows AS (
    SELECT *, CASE WHEN isfinite(txn_value) THEN txn_value END AS finite_value,
           nullif(count(channel_id) OVER (PARTITION BY channel_id), 0) AS channel_id_freq
    FROM ({_transaction_features_sql("raw_transactions")})
), numbers AS (
    SELECT account_id, sum(finite_value) AS txn_value_sum, stddev_samp(finite_value) AS txn_value_std,
           median(finite_value) AS txn_value_median, min(finite_amount) AS amount_min, max(finite_amount) AS amount_max,
           max(transaction_hour) AS transaction_hour_max, count(DISTINCT product_id) AS product_id_nunique,
           avg(channel_id_freq) AS channel_id_mean_freq
    FROM rows WHERE account_id IS NOT NULL GROUP BY account_id
)
SELECT filled.*, coalesce(provider_id, 0) AS provider_id, coalesce(product_category, '0') AS product_category
FROM (SELECT coalesce(COLUMNS(*), 0) FROM numbers) filled
{_mode_join_sql("provider_id", "account_id")} {_mode_join_sql("product_category", "account_id")}"""

CUSTOMER_STATISTICS_SQL = f"""
SELECT * EXCLUDE (product_id_mean_freq, provider_id_mean_freq, {", ".join(MODE_COLUMNS)}) FROM ({PROFILES_SQL})"""

CUSTOMER_MODES_SQL = (
    f"SELECT customer_id, {', '.join(MODE_COLUMNS)} FROM ({PROFILES_SQL})"
)

REFRESHED_PROFILES_SQL = _profiles_sql(f"({MERGED_TRANSACTIONS_SQL})")

_IMPUTED_TRANSACTIONS_SQL = """(
    SELECT * REPLACE (coalesce(product_category, (
        SELECT product_category FROM raw_transactions WHERE product_category IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'unknown') AS product_category)
    FROM raw_transactions)"""

FEATURE_TABLE_SQL = f"""
SELECT * FROM ({preprocessed_sql(_profiles_sql(_IMPUTED_TRANSACTIONS_SQL), "FROM fitted")})
QUALIFY var_samp(value) OVER (PARTITION BY feature) > 0.02"""

FIRST_CUSTOMERS_SQL = (
    f"FROM ({FEATURE_TABLE_SQL}) QUALIFY dense_rank() OVER (ORDER BY customer_id) <= 5"
)
