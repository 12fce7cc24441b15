"""Exact Shapley values for boosted-tree scores (path-dependent TreeSHAP; Lundberg et al., 2020).

When a feature is marginalised out, both branches of its splits are weighted by their fraction of training rows.
A leaf's expected value is then a product with one factor per feature on its path, and the Shapley value of
a product is a polynomial integral (Owen, 1972) that Gauss-Legendre quadrature evaluates exactly with a few nodes.
"""

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillscore.functions.names import with_sanitised_names
from tillscore.models.base import input_sql
from tillscore.models.trees import BOOSTED, LOG_ODDS_PER_MARGIN, TreeModel
from tillscore.operators.reshape import series_name
from tillscore.schema import CUSTOMER_ID_COL, PROBABILITY_COL
from tillscore.sources.scratch import work_folder

# Maps each feature on a path to its exclusive lower bound, inclusive upper bound and cover fraction
# (the fraction of training rows that satisfy its splits).
_LeafPath = Mapping[int, tuple[float, float, float]]


def explain_scores(customers: DataFrame, model: TreeModel) -> DataFrame:
    """Return one row per customer and feature, with the feature's ``contribution`` to the log-odds of high risk.

    A customer's contributions and ``base_log_odds`` (the training average) sum to the log-odds of their
    ``probability``.
    """
    if model.model_type != BOOSTED:
        raise ValueError(f"Only {BOOSTED} add up in log-odds; got {model.model_type}")
    leaves = _read_leaves(customers.sparkSession, model)
    base_log_odds = math.fsum(
        value * math.prod(cover_fraction for _, _, cover_fraction in path.values())
        for value, path in leaves
    )
    inputs = F.expr(f"array({', '.join(input_sql(customers, model.features))})")
    scored_df = with_sanitised_names(model.predict(customers)).select(
        CUSTOMER_ID_COL, PROBABILITY_COL, inputs.alias("inputs")
    )
    explained_df = scored_df.withColumn(
        "shares", _make_shapley_udf(leaves, len(model.features))("inputs")
    )
    return explained_df.select(
        "*", F.posexplode("shares").alias("series", "contribution")
    ).select(
        CUSTOMER_ID_COL,
        series_name(model.features).alias("feature"),
        F.col("inputs")[F.col("series")].alias("value"),
        "contribution",
        F.lit(base_log_odds).alias("base_log_odds"),
        PROBABILITY_COL,
    )


def _read_leaves(
    spark: SparkSession, model: TreeModel
) -> list[tuple[float, _LeafPath]]:
    """Read each leaf's log-odds and decision path from the node table that MLlib saves."""
    model_dir = work_folder(spark, "ensemble")
    model.ensemble.save(model_dir)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{model_dir}/data").collect()
    }

    def iter_leaves(
        tree_id: int, node: Row, path: _LeafPath
    ) -> Iterator[tuple[float, _LeafPath]]:
        if node.leftChild < 0:
            yield node.prediction, path
            return
        feature = node.split.featureIndex
        threshold = node.split.leftCategoriesOrThreshold[0]
        low, high, cover_fraction = path.get(feature, (-math.inf, math.inf, 1.0))
        child_bounds = {
            node.leftChild: (low, min(high, threshold)),
            node.rightChild: (max(low, threshold), high),
        }
        for child_id, bounds in child_bounds.items():
            child = nodes[tree_id, child_id]
            yield from iter_leaves(
                tree_id,
                child,
                {
                    **path,
                    feature: (*bounds, cover_fraction * child.rawCount / node.rawCount),
                },
            )

    return [
        (LOG_ODDS_PER_MARGIN * weight * prediction, path)
        for tree_id, weight in enumerate(model.ensemble.treeWeights)
        for prediction, path in iter_leaves(tree_id, nodes[tree_id, 0], {})
    ]


def _make_shapley_udf(leaves: list[tuple[float, _LeafPath]], num_features: int):
    paths = [
        (value, list(path), *np.array(list(path.values())).T[:, :, None])
        for value, path in leaves
        if path
    ]
    nodes, weights = np.polynomial.legendre.leggauss(
        max(len(path) for _, path in leaves) // 2 + 1
    )

    @F.arrow_udf("array<double>")
    def shapley_values(inputs: pa.Array) -> pa.Array:
        columns = np.ascontiguousarray(
            inputs.flatten().to_numpy().reshape(-1, num_features).T
        )
        contributions = np.zeros_like(columns)
        for value, features, low, high, cover_fractions in paths:
            delta = (
                (columns[features] > low) & (columns[features] <= high)
            ) - cover_fractions
            for node, weight in zip((nodes + 1) / 2, weights / 2):
                factors = cover_fractions + node * delta
                contributions[features] += (
                    delta / factors * (value * weight * factors.prod(axis=0))
                )
        return pa.ListArray.from_arrays(
            np.arange(len(inputs) + 1, dtype=np.int32) * num_features,
            contributions.T.ravel(),
        )

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it in the filter it infers from the explode.
    return shapley_values.asNondeterministic()
