"""Train and register a model bundled with its preprocessing, so it can score raw transactions directly."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillscore.functions.names import feature_names
from tillscore.functions.time_layouts import in_standard_layout
from tillscore.models.base import build_training_set
from tillscore.models.logistic import fit_logistic
from tillscore.models.registry import ModelRegistry
from tillscore.models.segments import Segmentation
from tillscore.operators import rfm
from tillscore.operators.splits import filter_labeled
from tillscore.plans.features import REQUIRED_COLUMNS, build_features
from tillscore.plans.labels import join_labels
from tillscore.plans.training import require_both_classes
from tillscore.schema import CUSTOMER_ID_COL, LABEL_COL, TRANSACTION_TIME_COL
from tillscore.session import run_concurrently
from tillscore.sources.scratch import materialize, temporary_tables
from tillscore.sources.tables import Source, read_transactions


@dataclass(frozen=True)
class BundleResult:
    """The registered model version and the customer labels it was trained on."""

    model_version: int
    labels: DataFrame


def run_bundle_training(
    spark: SparkSession,
    transactions: Source,
    registry: str,
    time_layouts: Sequence[str] = (),
) -> BundleResult:
    """Build features and proxy labels, fit a logistic regression, and register it with its feature recipe."""

    def build_labels() -> DataFrame:
        rfm_df = rfm.materialise_rfm(
            in_standard_layout(
                transactions, TRANSACTION_TIME_COL, time_layouts, utc=True
            )
        )
        return Segmentation.fit(rfm_df).assign(rfm_df)

    with temporary_tables(spark) as retain:
        transactions = read_transactions(
            spark, transactions, dict.fromkeys(REQUIRED_COLUMNS + rfm.REQUIRED_COLUMNS)
        )
        (features, recipe), labels = run_concurrently(
            spark,
            lambda: build_features(transactions, time_layouts=time_layouts),
            build_labels,
        )
        training_df = materialize(join_labels(features, labels))
        require_both_classes(training_df)
        model = fit_logistic(
            build_training_set(filter_labeled(training_df), feature_names(training_df))
        )
        version = ModelRegistry(spark, registry).register(model, recipe.save)
        return BundleResult(
            version, retain(training_df.select(CUSTOMER_ID_COL, LABEL_COL))
        )
