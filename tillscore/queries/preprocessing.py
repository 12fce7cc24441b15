"""Imputation, scaling, encoding and feature selection queries."""

from pyspark.sql import DataFrame, SparkSession

from tillscore.functions.names import feature_names
from tillscore.operators.encoding import SparseOneHot
from tillscore.operators.history import apply_deliveries
from tillscore.operators.imputation import (
    compute_approx_medians,
    impute_categorical,
    impute_numeric,
    compute_medians,
    modes,
)
from tillscore.operators.preprocessing import fit_scaling_params
from tillscore.operators.profiles import build_customer_profiles
from tillscore.operators.selection import (
    compute_feature_variances,
    keep_selected_features,
)
from tillscore.operators.sparse_preprocessing import SparsePreprocessor
from tillscore.queries.features import (
    PROFILES_SQL,
    REFRESHED_PROFILES_SQL,
    preprocessed_sql,
)
from tillscore.queries.shared import (
    FEATURE_VALUES_SQL,
    MONEY_COLUMNS,
    NUMERIC_COLUMNS,
    CATEGORICAL_COLUMNS,
)
from tillscore.schema import TRANSACTION_ID_COL
from tillscore.session import run_concurrently
from tillscore.sources.scratch import materialize, work_folder
from tillscore.sources.tables import load_table, write_table


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each monetary column with its exact median."""
    amounts = load_table(spark, data_dir, "raw_transactions").select(
        TRANSACTION_ID_COL, *MONEY_COLUMNS
    )
    return impute_numeric(amounts, compute_medians(amounts, MONEY_COLUMNS))


def approx_median_impute(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute monetary columns with approximate medians, write the transactions and return an imputation report."""
    transactions = load_table(spark, data_dir, "raw_transactions")
    report = materialize(compute_approx_medians(transactions, MONEY_COLUMNS))
    imputed = impute_numeric(
        transactions, {row.column_name: row.fill_value for row in report.collect()}
    )
    write_table(imputed, output or work_folder(spark, "filled"))
    return report


def mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null product categories and channels with each column's mode."""
    categories = load_table(spark, data_dir, "raw_transactions").select(
        TRANSACTION_ID_COL, *CATEGORICAL_COLUMNS
    )
    return impute_categorical(categories, modes(categories, CATEGORICAL_COLUMNS))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the numeric transaction columns to zero mean and unit variance after median imputation."""
    transactions = load_table(spark, data_dir, "raw_transactions")
    scalers = fit_scaling_params(transactions, NUMERIC_COLUMNS)
    return transactions.select(
        TRANSACTION_ID_COL,
        *(scaler.apply().alias(scaler.feature) for scaler in scalers),
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode incoming product categories and channels with an encoder fitted on historical transactions."""
    encoder = SparseOneHot.fit(
        load_table(spark, data_dir, "raw_transactions"), CATEGORICAL_COLUMNS
    )
    return encoder.transform(
        load_table(spark, data_dir, "incoming_transactions"), keep=["delivery_id"]
    )


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scaled and encoded customer profile features, before variance-based selection."""
    profiles = materialize(
        build_customer_profiles(load_table(spark, data_dir, "raw_transactions"))
    )
    return SparsePreprocessor.fit(profiles).as_rows(profiles)


def apply_saved_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a preprocessor on historical profiles, save and reload it, then apply it to the refreshed profiles."""
    history, deliveries = (
        load_table(spark, data_dir, f"{name}_transactions")
        for name in ("raw", "incoming")
    )
    preprocessor_path = work_folder(spark, "preprocessor")
    _, refreshed_profiles = run_concurrently(
        spark,
        lambda: SparsePreprocessor.fit(
            materialize(build_customer_profiles(history)), impute=False
        ).save(preprocessor_path),
        lambda: materialize(
            build_customer_profiles(apply_deliveries(history, deliveries))
        ),
    )
    return SparsePreprocessor.load(spark, preprocessor_path).as_rows(refreshed_profiles)


def variance_select(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feature table without low-variance features and return the variance of every feature."""
    features = load_table(spark, data_dir, "labeled_features")
    report = materialize(compute_feature_variances(features, feature_names(features)))
    write_table(
        keep_selected_features(features, report),
        output or work_folder(spark, "selected"),
    )
    return report


def _median_imputed_sql(columns: tuple[str, ...]) -> str:
    imputed_exprs = (
        f"CASE WHEN isfinite({name}) THEN {name} ELSE (SELECT median({name}) FROM numbers WHERE isfinite({name})) END"
        f" AS {name}"
        for name in columns
    )
    return f"""
        WITH numbers AS (SELECT transaction_id, CAST(COLUMNS({list(columns)}) AS DOUBLE) FROM raw_transactions)
        SELECT transaction_id, {", ".join(imputed_exprs)} FROM numbers"""


def _standardised_sql(name: str) -> str:
    return f"({name} - avg({name}) OVER ()) / coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS num__{name}"


MEDIAN_IMPUTED_SQL = _median_imputed_sql(MONEY_COLUMNS)

STANDARDISED_SQL = f"""
SELECT transaction_id, {", ".join(map(_standardised_sql, NUMERIC_COLUMNS))}
FROM ({_median_imputed_sql(NUMERIC_COLUMNS)})"""

_LEVELS_SQL = """
WITH levels AS (
    SELECT column_name, level, count(*) AS n, row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS place
    FROM raw_transactions UNPIVOT (level FOR column_name IN (product_category, channel_id))
    GROUP BY column_name, level
), modes AS (
    SELECT column_name, first(level ORDER BY n DESC, level) AS mode, max(place) AS width FROM levels GROUP BY 1
)"""

MODE_IMPUTED_SQL = f"""{_LEVELS_SQL}
SELECT transaction_id,
       coalesce(product_category, (SELECT mode FROM modes WHERE column_name = 'product_category'), 'unknown')
           AS product_category,
       coalesce(channel_id, (SELECT mode FROM modes WHERE column_name = 'channel_id'), 'unknown') AS channel_id
FROM raw_transactions"""

ONE_HOT_SQL = f"""{_LEVELS_SQL}
SELECT delivery_id, given.column_name, coalesce(width, 0) AS width,
       'cat__' || given.column_name || '_' || levels.level AS feature, place AS position
FROM (FROM incoming_transactions UNPIVOT INCLUDE NULLS (level FOR column_name IN (product_category, channel_id))) given
LEFT JOIN modes USING (column_name)
LEFT JOIN levels ON levels.column_name = given.column_name
                AND levels.level = coalesce(given.level, mode) AND place > 0"""

PROFILE_FEATURES_SQL = preprocessed_sql(PROFILES_SQL, "FROM fitted")

REFRESHED_FEATURES_SQL = preprocessed_sql(PROFILES_SQL, REFRESHED_PROFILES_SQL)

VARIANCES_SQL = f"""
SELECT feature, count(value) AS present, var_samp(value) AS variance,
       coalesce(var_samp(value) > 0.02, false) AS selected
FROM ({FEATURE_VALUES_SQL}) GROUP BY feature"""
