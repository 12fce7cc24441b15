"""Feature engineering steps as ``pyspark.ml`` stages that can be chained, saved and loaded in a ``Pipeline``."""

import json
from dataclasses import asdict

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tillscore.functions.names import select_case_sensitive
from tillscore.operators.preprocessing import Preprocessor, split_columns_by_type
from tillscore.operators.profiles import (
    ProfileSpec,
    build_customer_profiles,
    with_calendar_features,
)
from tillscore.operators.selection import (
    MIN_VARIANCE,
    compute_feature_variances,
    get_selected_features,
)
from tillscore.schema import CUSTOMER_ID_COL, LABEL_COL
from tillscore.session import cached


class CalendarFeatureExtractor(
    Transformer, DefaultParamsReadable, DefaultParamsWritable
):
    """Replaces the transaction timestamp with its hour, day, month and year."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_calendar_features(dataset)


class CustomerProfiler(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Aggregates transactions into one profile per key, using the given or default ``ProfileSpec``."""

    spec = Param(
        Params._dummy(), "spec", "the specification as JSON", TypeConverters.toString
    )

    def __init__(self, spec: ProfileSpec | None = None):
        super().__init__()
        self._set(spec=json.dumps(spec and asdict(spec)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spec = json.loads(self.getOrDefault(self.spec))
        return build_customer_profiles(dataset, spec and ProfileSpec(**spec))


class FeatureEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Applies a fitted ``Preprocessor``."""

    state = Param(
        Params._dummy(),
        "state",
        "the fitted preprocessor as JSON",
        TypeConverters.toString,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return Preprocessor.from_document(
            json.loads(self.getOrDefault(self.state))
        ).transform(dataset)


class FeatureEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits imputation and scaling for numeric columns, and imputation and one-hot encoding for string columns."""

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        with cached(dataset):
            return FeatureEncoderModel()._set(
                state=json.dumps(Preprocessor.fit(dataset).to_document())
            )


class VarianceFilterModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps only the selected feature columns, followed by the customer ID."""

    selected = Param(
        Params._dummy(),
        "selected",
        "the features to keep, in order",
        TypeConverters.toListString,
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return select_case_sensitive(
            dataset, [*self.getOrDefault(self.selected), CUSTOMER_ID_COL]
        )


class VarianceFilter(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Selects the numeric features whose sample variance is strictly above a threshold."""

    threshold = Param(
        Params._dummy(), "threshold", "the variance to exceed", TypeConverters.toFloat
    )

    def __init__(self, threshold: float = MIN_VARIANCE):
        super().__init__()
        self._set(threshold=threshold)

    def _fit(self, dataset: DataFrame) -> VarianceFilterModel:
        numeric_cols, _, _ = split_columns_by_type(
            dataset, exclude=[CUSTOMER_ID_COL, LABEL_COL]
        )
        variance_report = compute_feature_variances(
            dataset, numeric_cols, self.getOrDefault(self.threshold)
        )
        return VarianceFilterModel()._set(
            selected=get_selected_features(dataset, variance_report)
        )
