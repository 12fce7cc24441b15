"""Variance-threshold feature selection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscore.functions.names import select_case_sensitive
from tillscore.operators.statistics import compute_column_moments
from tillscore.schema import CUSTOMER_ID_COL

MIN_VARIANCE = 0.02


def compute_feature_variances(
    df: DataFrame, feature_cols: Sequence[str], threshold: float = MIN_VARIANCE
) -> DataFrame:
    """Compute each feature's sample variance over its finite values and flag those strictly above the threshold."""
    return compute_column_moments(df, feature_cols).select(
        F.col("column_name").alias("feature"),
        "present",
        "variance",
        F.coalesce(F.col("variance") > threshold, F.lit(False)).alias("selected"),
    )


def get_selected_features(df: DataFrame, report: DataFrame) -> list[str]:
    """Return the features marked ``selected`` in a variance or information-value report, in ``df`` column order."""
    selected = {
        row.feature for row in report.filter("selected").select("feature").collect()
    }
    return [name for name in df.columns if name in selected]


def keep_selected_features(
    df: DataFrame, report: DataFrame, key: str = CUSTOMER_ID_COL
) -> DataFrame:
    """Return only the selected feature columns, followed by the key column."""
    return select_case_sensitive(df, [*get_selected_features(df, report), key])
