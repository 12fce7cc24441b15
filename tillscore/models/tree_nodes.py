"""Vectorised batch scoring using the nodes of a fitted MLlib ensemble.

MLlib evaluates all trees for one row at a time, which for deep ensembles causes a CPU cache miss at nearly every node.
Here each task evaluates one tree at a time for a whole batch of rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.util import MLWritable
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillscore.sources import files
from tillscore.sources.scratch import work_folder


def extract_tree_nodes(spark: SparkSession, ensemble: MLWritable) -> pa.Table:
    """Return the nodes saved by MLlib, sorted by ``tree`` and ``node``.

    A leaf's ``left`` and ``right`` point to the leaf itself.
    """
    temp_dir = work_folder(spark, "ensemble")
    ensemble.write().session(spark).save(temp_dir)
    nodes_df = spark.read.parquet(f"{temp_dir}/data").select("treeID", "nodeData.*")
    table = nodes_df.selectExpr(
        "treeID AS tree",
        "id AS node",
        "IF(leftChild < 0, id, leftChild) AS left",
        "IF(leftChild < 0, id, rightChild) AS right",
        "IF(leftChild < 0, 0, split.featureIndex) AS feature",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "prediction",
        "impurityStats AS statistics",
    ).toArrow()
    files.delete_owned_path(spark, temp_dir)
    return table.sort_by([("tree", "ascending"), ("node", "ascending")])


def build_leaf_score(
    nodes: pa.Table,
    node_values: np.ndarray,
    combine: Callable[..., np.ndarray],
    input_cols: list[Column],
    num_trees: int | None = None,
) -> Column:
    """Build a score by summing each column of ``node_values`` (one row per node) over the leaves a row reaches.

    ``input_cols`` must be finite. ``combine`` reduces the sums to a single score. Only the first ``num_trees`` trees
    are used (all by default). The UDF is deterministic, which lets Spark send the inputs to Python once for all
    ensembles that score the same rows.
    """
    root_indices = np.flatnonzero(nodes["node"].to_numpy() == 0)
    children = np.column_stack([nodes["left"], nodes["right"]]).astype(np.intp)
    node_arrays = (
        children,
        nodes["feature"].to_numpy().astype(np.intp),
        nodes["threshold"].to_numpy(),
        node_values,
    )
    trees = [
        (_compute_depth(tree[0]), *tree)
        for tree in zip(
            *(np.split(array, root_indices[1:])[:num_trees] for array in node_arrays)
        )
    ]
    values_per_node = node_values.shape[1]

    @F.arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        num_rows = len(columns[0])
        flat_inputs = np.concatenate([column.to_numpy() for column in columns])
        row_indices = np.arange(num_rows)
        leaf_sums = np.zeros((num_rows, values_per_node))
        for depth, child_ids, feature_indices, thresholds, values in trees:
            column_offsets = feature_indices * num_rows
            node_ids = 0
            for _ in range(depth):
                goes_right = flat_inputs.take(
                    column_offsets.take(node_ids) + row_indices
                ) > thresholds.take(node_ids)
                node_ids = child_ids.take(2 * node_ids + goes_right)
            leaf_sums += values.take(node_ids, axis=0)
        return pa.array(combine(*leaf_sums.T))

    return score(*input_cols)


def _compute_depth(children: np.ndarray) -> int:
    depth, level_nodes = 0, np.array([0])
    while len(level_nodes := level_nodes[children[level_nodes, 0] != level_nodes]):
        depth = depth + 1
        level_nodes = children[level_nodes].ravel()
    return depth
