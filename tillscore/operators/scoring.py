"""Score customers from a stored feature table with a loaded model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscore.functions.names import column_sql, feature_names, with_sanitised_names
from tillscore.functions.scores import score_columns
from tillscore.models.base import Classifier
from tillscore.models.registry import ModelVersion
from tillscore.operators.joins import fits_broadcast, join_dimensions
from tillscore.schema import CUSTOMER_ID_COL, PROBABILITY_COL


def compute_customer_scores(
    features: DataFrame, model_version: ModelVersion, with_inputs: bool = False
) -> DataFrame:
    """Compute each customer's probability, 0-100 score and category as a projection, with no shuffle.

    ``with_inputs`` adds ``inputs``, a map of the customer's feature values at scoring time, for auditing.
    """
    version = F.lit(model_version.version).cast("long").alias("model_version")
    columns = [CUSTOMER_ID_COL, version, *score_columns(F.col(PROBABILITY_COL))]
    if with_inputs:
        names = feature_names(features)
        values = F.expr(
            f"CAST(array({', '.join(map(column_sql, names))}) AS ARRAY<DOUBLE>)"
        )
        columns.append(F.map_from_arrays(F.lit(names), values).alias("inputs"))
    return with_sanitised_names(model_version.model.predict(features)).select(*columns)


def score_customer_lookups(
    lookups: DataFrame, features: DataFrame, model: Classifier
) -> DataFrame:
    """Add ``found`` and the customer's score to every lookup; a null or unknown ID gets null scores.

    A large feature table is filtered to the requested customers before scoring, if their IDs can be broadcast.
    """
    requested_ids = lookups.select(CUSTOMER_ID_COL).distinct()
    if not fits_broadcast(features.select(CUSTOMER_ID_COL)) and fits_broadcast(
        requested_ids
    ):
        features = features.join(
            F.broadcast(requested_ids), CUSTOMER_ID_COL, "left_semi"
        )
    return with_lookup_scores(
        lookups, model.predict(features).select(CUSTOMER_ID_COL, PROBABILITY_COL)
    )


def with_lookup_scores(lookups: DataFrame, probabilities: DataFrame) -> DataFrame:
    """Add the same columns as ``score_customer_lookups``, using precomputed customer probabilities."""
    joined = join_dimensions(lookups, {CUSTOMER_ID_COL: probabilities})
    probability = F.col(PROBABILITY_COL)
    return joined.select(
        *lookups.columns,
        probability.isNotNull().alias("found"),
        *score_columns(probability),
    )
