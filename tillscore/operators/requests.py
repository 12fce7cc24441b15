"""Validate and score JSON requests. Both steps are row-wise, so batch and streaming jobs share them."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscore.functions.barrier import pushdown_barrier
from tillscore.functions.json_requests import with_request_features
from tillscore.functions.scores import (
    four_decimals,
    exceeds_risk_threshold,
    score_columns,
)
from tillscore.functions.times import hour_start
from tillscore.models.base import Classifier
from tillscore.schema import PROBABILITY_COL

# Rejection reasons in priority order; only the first match is reported.
ERROR_CODES = ("malformed", "missing", "unknown", "not_finite")

_INVALID_FEATURE_COLUMNS = ("missing_features", "unknown_features", "infinite_features")


def extract_feature_values(requests: DataFrame) -> DataFrame:
    """Explode well-formed requests into one row per feature; ``defaulted`` flags invalid values replaced with 0."""
    raw = F.col("raw")
    parsed = with_request_features(requests.select("request_id", "body"))
    return parsed.select(
        "request_id", F.explode("features").alias("feature", "raw")
    ).select(
        "request_id",
        "feature",
        F.when(raw.isNull(), 0.0).when(F.abs(raw) < math.inf, raw).alias("value"),
        raw.isNull().alias("defaulted"),
    )


def validate_requests(requests: DataFrame, signature: Sequence[str]) -> DataFrame:
    """Replace ``body`` with its ``features`` map, the lists of invalid feature names and the ``error`` code, if any."""
    expected = F.lit(sorted(signature)).cast("array<string>")
    actual = F.map_keys("features")
    values = F.map_values("features")
    # The lists are computed only for the few requests that fail these two cheap checks, and are null otherwise.
    has_name_mismatch = actual != expected
    has_infinite = (F.array_max(values) == math.inf) | (
        F.array_min(values) == -math.inf
    )
    invalid_features = (
        F.when(has_name_mismatch, F.array_except(expected, actual)),
        F.when(has_name_mismatch, F.array_except(actual, expected)),
        F.when(
            has_infinite,
            F.map_keys(
                F.map_filter("features", lambda _, value: F.abs(value) == math.inf)
            ),
        ),
    )
    error = F.when(F.col("features").isNull(), ERROR_CODES[0])
    for name, error_code in zip(_INVALID_FEATURE_COLUMNS, ERROR_CODES[1:]):
        error = error.when(F.array_size(name) > 0, error_code)
    parsed = with_request_features(requests)
    return parsed.withColumns(
        dict(zip(_INVALID_FEATURE_COLUMNS, invalid_features))
    ).withColumn("error", pushdown_barrier(error))


def get_rejected_requests(requests: DataFrame, signature: Sequence[str]) -> DataFrame:
    """Return rejected requests with their missing, unknown and infinite features as sorted, comma-separated lists."""
    detail_cols = [
        F.when(F.array_size(name) > 0, F.array_join(F.sort_array(name), ",")).alias(
            name
        )
        for name in _INVALID_FEATURE_COLUMNS
    ]
    return (
        validate_requests(requests, signature)
        .filter("error IS NOT NULL")
        .select("request_id", "error", *detail_cols)
    )


def prepare_request_inputs(requests: DataFrame, signature: Sequence[str]) -> DataFrame:
    """Replace ``body`` with ``error`` and one column per signature feature, valid only where ``error`` is null."""
    passthrough_cols = [*(name for name in requests.columns if name != "body"), "error"]
    expected = F.lit(sorted(signature)).cast("array<string>")
    # Map keys arrive sorted, so nearly every request already has its values in the expected order.
    by_name = F.transform(expected, lambda name: F.col("features")[name])
    ordered_values = F.when(
        F.map_keys("features") == expected, F.map_values("features")
    ).otherwise(by_name)
    validated = validate_requests(requests, signature).withColumn(
        "features", pushdown_barrier(ordered_values)
    )
    feature_cols = [
        F.expr(f"get(features, {index})") for index in range(len(signature))
    ]
    return validated.select(*passthrough_cols, *feature_cols).toDF(
        *passthrough_cols, *sorted(signature)
    )


def with_request_probability(requests: DataFrame, model: Classifier) -> DataFrame:
    """Replace ``body`` with ``error`` and the full-precision probability, which is null for rejected requests."""
    scored = model.predict(prepare_request_inputs(requests, model.features))
    probability = F.when(F.col("error").isNull(), F.col(PROBABILITY_COL)).alias(
        PROBABILITY_COL
    )
    return scored.select(
        *(name for name in requests.columns if name != "body"), "error", probability
    )


def build_responses(requests: DataFrame, model: Classifier) -> DataFrame:
    """Build one response per request: probability to four decimals, score and category, or the error if rejected."""
    probability = F.col(PROBABILITY_COL)
    return with_request_probability(requests, model).select(
        *(name for name in requests.columns if name != "body"),
        *score_columns(probability, shown=four_decimals(probability)),
        "error",
    )


def compute_hourly_totals(scored: DataFrame) -> DataFrame:
    """Aggregate ``with_request_probability`` output by hour: volume, rejections by reason and accepted risk totals."""
    error = F.col("error")
    return scored.groupBy(hour_start(F.col("received_at")).alias("hour_start")).agg(
        F.count("*").alias("requests"),
        F.count_if(error.isNull()).alias("accepted"),
        *(
            F.count_if(error == error_code).alias(error_code)
            for error_code in ERROR_CODES
        ),
        F.count_if(exceeds_risk_threshold(F.col(PROBABILITY_COL))).alias("high"),
        F.sum(PROBABILITY_COL).alias("probabilities"),
    )


def build_hourly_summary(totals: DataFrame) -> DataFrame:
    """Convert the ``compute_hourly_totals`` probability sum to a mean over accepted requests, or null if none."""
    return totals.withColumn(
        "mean_probability", F.try_divide("probabilities", "accepted")
    ).drop("probabilities")
