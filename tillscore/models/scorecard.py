"""Credit scorecard: logistic regression on weight of evidence (WoE) features selected by information value."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillscore.functions.names import column_sql, with_sanitised_names
from tillscore.functions.numbers import double_sql, fill_non_finite_sql
from tillscore.models.base import build_training_set
from tillscore.models.logistic import LogisticModel, fit_logistic
from tillscore.operators.binning import MISSING_BIN, Bins
from tillscore.operators.evidence import (
    MIN_INFORMATION_VALUE,
    compute_woe_by_bin,
    compute_information_values,
)
from tillscore.schema import PROBABILITY_COL
from tillscore.session import cached, create_local_dataframe

_SCORECARD_SCHEMA = """feature string, bin bigint, lower_edge double, upper_edge double, good bigint, bad bigint,
                   woe double, coefficient double, log_odds double"""


@dataclass(frozen=True)
class Scorecard:
    """The selected features' bins, one ``compute_woe_by_bin`` record per non-empty bin, and the logistic model."""

    bins: Bins
    evidence: list[dict]
    regression: LogisticModel

    @classmethod
    def fit(
        cls,
        split_df: DataFrame,
        features: Sequence[str],
        min_iv: float = MIN_INFORMATION_VALUE,
        c: float = 1.0,
    ) -> "Scorecard":
        """Fit the bins, WoE values, feature selection and model using only the training rows of ``split_df``."""
        train_df = split_df.filter("NOT is_test")
        candidate_bins = Bins.exact(train_df, features)
        with cached(compute_woe_by_bin(train_df, candidate_bins)) as woe_df:
            selected_df = compute_information_values(woe_df, min_iv).filter("selected")
            woe_records = [
                row.asDict()
                for row in sorted(
                    woe_df.join(selected_df, "feature", "left_semi").collect()
                )
            ]
        bins = Bins(
            {
                record["feature"]: candidate_bins.edges[record["feature"]]
                for record in woe_records
            }
        )
        training_set = build_training_set(
            _encode_woe(split_df, bins, woe_records), bins.features
        )
        return cls(bins, woe_records, fit_logistic(training_set, c))

    @property
    def features(self) -> list[str]:
        return self.bins.features

    def predict(self, df: DataFrame, output_col: str = PROBABILITY_COL) -> DataFrame:
        """Replace the selected features with their WoE values and add the predicted probability."""
        return self.regression.predict(
            _encode_woe(df, self.bins, self.evidence), output_col
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the scorecard as a table. A customer's log-odds are the intercept plus the log-odds of their bins."""
        intercept = self.regression.intercept
        coefficients = self.regression.weights
        rows = [
            {"feature": "intercept", "coefficient": intercept, "log_odds": intercept}
        ]
        for record in self.evidence:
            coefficient = coefficients[record["feature"]]
            rows.append(
                {
                    **record,
                    "coefficient": coefficient,
                    "log_odds": coefficient * record["woe"],
                }
            )
        return create_local_dataframe(spark, rows, _SCORECARD_SCHEMA)


def _encode_woe(df: DataFrame, bins: Bins, woe_records: list[dict]) -> DataFrame:
    woe_lookup = {
        (record["feature"], record["bin"]): record["woe"] for record in woe_records
    }

    def build_woe_sql(name: str) -> str:
        edges = bins.edges[name]
        woe_values_sql = ", ".join(
            double_sql(woe_lookup.get((name, bin_index), 0.0))
            for bin_index in range(MISSING_BIN, len(edges) + 1)
        )
        edges_below_sql = f"filter(array({', '.join(map(double_sql, [*edges, math.inf]))}), edge -> edge < {column_sql(name)})"
        return f"get(array({woe_values_sql}), IF({fill_non_finite_sql(name)} IS NULL, 0, 1 + array_size({edges_below_sql})))"

    select_exprs = [
        build_woe_sql(name) if name in bins.edges else column_sql(name)
        for name in df.columns
    ]
    return with_sanitised_names(df).selectExpr(*select_exprs).toDF(*df.columns)
