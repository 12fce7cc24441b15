"""Random forests and gradient-boosted trees trained with MLlib."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.functions.barrier import pushdown_barrier
from tillscore.functions.names import column_sql, with_sanitised_names
from tillscore.models.base import TrainingSet, input_sql
from tillscore.models.tree_nodes import build_leaf_score, extract_tree_nodes
from tillscore.schema import LABEL_COL, PROBABILITY_COL, SEED
from tillscore.sources.scratch import get_checkpoint_root

FOREST = "random_forest"
BOOSTED = "boosted_trees"
LEARNING_RATE = 0.3
# MLlib's boosting margin is half the log-odds.
LOG_ODDS_PER_MARGIN = 2.0

# MLlib does not regularise leaf values, so without a minimum leaf size deep trees overfit to individual customers.
# The default minimum is this row count or this fraction of the training set, whichever is smaller.
_MIN_LEAF_ROWS = 20
_MIN_LEAF_FRACTION = 0.05

ENSEMBLE_CLASSES = {
    FOREST: RandomForestClassificationModel,
    BOOSTED: GBTClassificationModel,
}

_INPUTS_COL = "_inputs"
_PROBABILITY_COL = "_chances"
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TreeModel:
    """A fitted MLlib ensemble and its input feature names."""

    model_type: str
    features: list[str]
    ensemble: RandomForestClassificationModel | GBTClassificationModel

    def __post_init__(self):
        self.ensemble.setFeaturesCol(_INPUTS_COL).setProbabilityCol(
            _PROBABILITY_COL
        ).setRawPredictionCol("").setPredictionCol("")

    @cached_property
    def nodes(self) -> pa.Table:
        """The ensemble's nodes, as returned by ``extract_tree_nodes``."""
        return extract_tree_nodes(SparkSession.active(), self.ensemble)

    def predict(self, df: DataFrame, output_col: str = PROBABILITY_COL) -> DataFrame:
        """Add the predicted probability, evaluating the trees in the JVM."""
        assembled_df = with_sanitised_names(df).withColumn(
            _INPUTS_COL, _assemble_vector(input_sql(df, self.features))
        )
        scored_df = self.ensemble.transform(assembled_df).withColumn(
            _PROBABILITY_COL, pushdown_barrier(vector_to_array(_PROBABILITY_COL)[1])
        )
        return scored_df.drop(_INPUTS_COL).toDF(*df.columns, output_col)


@dataclass(frozen=True)
class TruncatedBoostedModel:
    """A boosted model truncated to its first ``trees`` iterations.

    This is identical to training with fewer iterations, so a grid search only needs to fit the largest tree count.
    """

    full: TreeModel
    trees: int

    model_type = BOOSTED

    @property
    def features(self) -> list[str]:
        return self.full.features

    def predict(self, df: DataFrame, output_col: str = PROBABILITY_COL) -> DataFrame:
        """Add the predicted probability, evaluating the trees on batches of rows."""
        nodes = self.full.nodes
        weighted_predictions = (
            np.take(self.full.ensemble.treeWeights, nodes["tree"].to_numpy())
            * nodes["prediction"].to_numpy()
        )
        margin = build_leaf_score(
            nodes,
            weighted_predictions[:, None],
            lambda total: total,
            _input_columns(df, self.features),
            self.trees,
        )
        return _with_probability_column(
            df, 1 / (1 + F.exp(-LOG_ODDS_PER_MARGIN * margin)), output_col
        )


@dataclass(frozen=True)
class BatchedForest:
    """A forest that computes MLlib's probabilities several times faster on large tables, but needs Python workers."""

    full: TreeModel

    model_type = FOREST

    @property
    def features(self) -> list[str]:
        return self.full.features

    def predict(self, df: DataFrame, output_col: str = PROBABILITY_COL) -> DataFrame:
        """Add the predicted probability by averaging the leaf class probabilities across trees (soft voting)."""
        nodes = self.full.nodes
        class_counts = (
            nodes["statistics"].combine_chunks().flatten().to_numpy().reshape(-1, 2)
        )
        node_sizes = class_counts.sum(axis=1, keepdims=True)
        class_probs = np.divide(
            class_counts,
            node_sizes,
            out=np.zeros_like(class_counts),
            where=node_sizes > 0,
        )
        probability = build_leaf_score(
            nodes,
            class_probs,
            lambda neg, pos: pos / (neg + pos),
            _input_columns(df, self.features),
        )
        return _with_probability_column(df, probability, output_col)


def fit_trees(
    training_set: TrainingSet,
    model_type: str,
    trees: int,
    max_depth: int,
    held_out_fold: int | None = None,
    seed: int = SEED,
    min_leaf_rows: int | None = None,
) -> TreeModel:
    """Fit a random forest (bootstrap, Gini) or boosted trees (log loss) with at least ``min_leaf_rows`` per leaf."""
    train_df = (
        training_set.sample
        if held_out_fold is None
        else training_set.sample.filter(F.col("fold") != held_out_fold)
    )
    # MLlib only truncates lineage between iterations if the session has a checkpoint directory.
    get_checkpoint_root(train_df.sparkSession)
    if model_type == FOREST:
        estimator = RandomForestClassifier(
            numTrees=trees, featureSubsetStrategy="sqrt", cacheNodeIds=True
        )
    else:
        estimator = GBTClassifier(maxIter=trees, stepSize=LEARNING_RATE)
        min_leaf_rows = min_leaf_rows or min(
            _MIN_LEAF_ROWS, int(_MIN_LEAF_FRACTION * training_set.sample_size)
        )
    estimator.setMinInstancesPerNode(min_leaf_rows or 1)
    assembled_df = train_df.select(
        F.col(LABEL_COL).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA),
        _assemble_vector([column_sql(name) for name in training_set.features]).alias(
            "features", metadata={"ml_attr": {"num_attrs": len(training_set.features)}}
        ),
    )
    return TreeModel(
        model_type,
        training_set.features,
        estimator.setMaxDepth(max_depth).setSeed(seed).fit(assembled_df),
    )


def _input_columns(df: DataFrame, features: list[str]) -> list[Column]:
    return [F.expr(sql_expr) for sql_expr in input_sql(df, features)]


def _with_probability_column(
    df: DataFrame, probability: Column, output_col: str
) -> DataFrame:
    return (
        with_sanitised_names(df)
        .select("*", probability.alias(_PROBABILITY_COL))
        .toDF(*df.columns, output_col)
    )


def _assemble_vector(values_sql: list[str]) -> Column:
    return array_to_vector(F.expr(f"array({', '.join(values_sql)})"))
