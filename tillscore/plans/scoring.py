"""Batch scoring of feature tables, lookups, requests and raw transactions with the registry's serving model.

``local_copy`` is the path to a fallback model, used if the registry has no production version. Every job
fails before reading any data if no model is available.
"""

from pyspark.sql import DataFrame, SparkSession

from tillscore.errors import MissingInputError
from tillscore.functions.time_layouts import in_standard_layout
from tillscore.models.registry import ModelRegistry, ModelVersion
from tillscore.operators import rfm
from tillscore.operators.requests import build_responses
from tillscore.operators.scoring import score_customer_lookups, compute_customer_scores
from tillscore.plans.features import REQUIRED_COLUMNS, FeatureRecipe, build_features
from tillscore.schema import CUSTOMER_ID_COL, TRANSACTION_TIME_COL
from tillscore.session import run_concurrently
from tillscore.sources.outputs import require_replaceable
from tillscore.sources.scratch import temporary_tables
from tillscore.sources.tables import Source, read_table, read_transactions, write_table


def run_table_scoring(
    spark: SparkSession,
    features: Source,
    registry: str,
    output: str,
    local_copy: str | None = None,
) -> DataFrame:
    """Score every row of the feature table and write the scores."""
    serving_version = ModelRegistry(spark, registry).load_serving(local_copy)
    features = read_table(spark, features, "the feature table", [CUSTOMER_ID_COL])
    return write_table(compute_customer_scores(features, serving_version), output)


def run_lookups(
    spark: SparkSession,
    lookups: Source,
    features: Source,
    registry: str,
    local_copy: str | None = None,
) -> DataFrame:
    """Return scores for a table of customer IDs, flagging those with no feature data."""
    serving_version = ModelRegistry(spark, registry).load_serving(local_copy)
    lookups = read_table(spark, lookups, "the customer ids", [CUSTOMER_ID_COL])
    return score_customer_lookups(
        lookups,
        read_table(spark, features, "the feature table", [CUSTOMER_ID_COL]),
        serving_version.model,
    )


def run_request_scoring(
    spark: SparkSession,
    requests: Source,
    registry: str,
    output: str,
    local_copy: str | None = None,
) -> DataFrame:
    """Write a response for every request, including rejected ones."""
    serving_version = ModelRegistry(spark, registry).load_serving(local_copy)
    return write_table(
        build_responses(
            read_table(spark, requests, "the requests", ["body"]), serving_version.model
        ),
        output,
    )


def run_transaction_scoring(
    spark: SparkSession,
    transactions: Source,
    registry: str,
    output: str,
    local_copy: str | None = None,
    fitted_on: str | None = None,
) -> DataFrame:
    """Score every customer directly from their transactions and write the scores.

    Features are built with the recipe of the feature table at ``fitted_on``, defaulting to the one saved with the
    model. Scaling and encoding are fitted on these transactions only if neither is provided.
    """
    serving_version = ModelRegistry(spark, registry).load_serving(local_copy)
    recipe_path = fitted_on or serving_version.recipe_folder
    return _score_transactions(
        spark,
        transactions,
        serving_version,
        recipe_path and FeatureRecipe.load(spark, recipe_path),
        output,
    )


def run_bundle_scoring(
    spark: SparkSession, transactions: Source, registry: str, output: str
) -> DataFrame:
    """Score transactions with a registered model and its bundled preprocessing, writing each score with its inputs."""
    serving_version = ModelRegistry(spark, registry).load_serving()
    if serving_version.recipe_folder is None:
        raise MissingInputError(
            f"Version {serving_version.version} at {registry} was registered without its preprocessing"
        )
    recipe = FeatureRecipe.load(spark, serving_version.recipe_folder)
    return _score_transactions(
        spark, transactions, serving_version, recipe, output, with_inputs=True
    )


def _score_transactions(
    spark: SparkSession,
    transactions: Source,
    serving_version: ModelVersion,
    recipe: FeatureRecipe | None,
    output: str,
    with_inputs: bool = False,
) -> DataFrame:
    require_replaceable(spark, output)
    with temporary_tables(spark):
        transactions = read_transactions(
            spark, transactions, dict.fromkeys(REQUIRED_COLUMNS + rfm.REQUIRED_COLUMNS)
        )
        transactions_utc = in_standard_layout(
            transactions,
            TRANSACTION_TIME_COL,
            recipe.time_layouts if recipe else (),
            utc=True,
        )
        features, rfm_df = run_concurrently(
            spark,
            lambda: (
                recipe.apply(transactions)
                if recipe
                else build_features(transactions)[0]
            ),
            lambda: rfm.compute_customer_rfm(transactions_utc).select(
                CUSTOMER_ID_COL, *rfm.RFM_COLUMNS
            ),
        )
        return write_table(
            compute_customer_scores(
                features.join(rfm_df, CUSTOMER_ID_COL), serving_version, with_inputs
            ),
            output,
        )
