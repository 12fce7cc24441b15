"""The common classifier interface and shared training data preparation."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscore.functions.names import column_sql, feature_names, with_sanitised_names
from tillscore.functions.numbers import fill_non_finite_sql
from tillscore.operators.splits import stratified_sample
from tillscore.schema import CUSTOMER_ID_COL, LABEL_COL, PROBABILITY_COL

MAX_TRAINING_ROWS = 1_000_000

_MAX_ROWS_PER_TASK = 250_000
_MIN_ROWS_PER_TASK = 8_000
_TASKS_PER_WAVE = 8


class Classifier(Protocol):
    """A fitted model that predicts the probability that a customer is high risk."""

    model_type: str

    @property
    def features(self) -> list[str]:
        """The input signature: feature names in training order."""

    def predict(self, df: DataFrame, output_col: str = PROBABILITY_COL) -> DataFrame:
        """Add the predicted probability as ``output_col``.

        Features are matched by exact name. Missing values and missing columns are treated as 0.
        """


@dataclass(frozen=True)
class TrainingSet:
    """Training rows (label, ``fold``, imputed features with sanitised names) and the ``sample`` used to fit trees."""

    rows: DataFrame
    features: list[str]
    sample: DataFrame
    sample_size: int


def build_training_set(
    labelled_df: DataFrame,
    features: Sequence[str],
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> TrainingSet:
    """Prepare labelled rows for fitting, excluding the test split if the input comes from ``with_split``.

    Tree ensembles need hundreds of passes, so they are trained on a hash-based stratified sample of at most
    ``max_training_rows`` rows with exact class proportions. Logistic fits, validation, testing and scoring always
    use every row.

    Rows are partitioned and sorted by customer id, and the partition count depends only on the row count, so a
    seeded fit is reproducible regardless of input partitioning or executor loss.
    """
    df = with_sanitised_names(labelled_df)
    df = (
        df.filter("NOT is_test")
        if "is_test" in df.columns
        else df.withColumn("fold", F.lit(0))
    )
    feature_exprs = [
        f"{fill_non_finite_sql(name, 0.0)} AS {column_sql(name)}" for name in features
    ]

    def prepare_rows(source_df: DataFrame, num_rows: int) -> DataFrame:
        partitioned_df = source_df.repartition(
            _task_count(num_rows), CUSTOMER_ID_COL
        ).sortWithinPartitions(CUSTOMER_ID_COL)
        return partitioned_df.selectExpr(LABEL_COL, "fold", *feature_exprs)

    full_df = prepare_rows(df, total_rows := df.count())
    if total_rows <= max_training_rows:
        return TrainingSet(full_df, list(features), full_df, total_rows)
    sample_df = stratified_sample(df, Fraction(max_training_rows, total_rows))
    return TrainingSet(
        full_df,
        list(features),
        prepare_rows(sample_df, max_training_rows),
        max_training_rows,
    )


def input_sql(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return a SQL expression per model input on ``with_sanitised_names(df)``. The id and label are never inputs."""
    available = set(feature_names(df))
    return [
        fill_non_finite_sql(name, 0.0) if name in available else "0D"
        for name in features
    ]


def predict_with_models(
    df: DataFrame,
    models: Mapping[int | str, Classifier],
    key_col: str,
    keep: Sequence[str],
) -> DataFrame:
    """Score with several models in one scan, returning ``keep``, the model key as ``key_col`` and the probability."""
    output_cols = [f"_probability_{index}" for index in range(len(models))]
    for model, output_col in zip(models.values(), output_cols):
        df = model.predict(df, output_col)
    stacked_df = df.select(
        *keep,
        F.posexplode(F.array(*output_cols).cast("array<double>")).alias(
            "_model", PROBABILITY_COL
        ),
    )
    return stacked_df.select(
        *keep, F.lit(list(models))[F.col("_model")].alias(key_col), PROBABILITY_COL
    )


def _task_count(num_rows: int) -> int:
    num_waves = math.ceil(num_rows / (_MAX_ROWS_PER_TASK * _TASKS_PER_WAVE))
    return max(
        1, min(num_waves * _TASKS_PER_WAVE, math.ceil(num_rows / _MIN_ROWS_PER_TASK))
    )
