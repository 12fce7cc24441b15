"""Connected components of a graph whose nodes are integer ids."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscore.operators.joins import join_dimensions
from tillscore.sources.scratch import materialize_compacted

EDGE_SCHEMA = "node long, parent long"

# Number of Arrow batches of edges that a task contracts at a time.
_BATCHES_PER_CHUNK = 100


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``parent``: the root of its component, which is the smallest id.

    Alternates between local edge contraction and pointer jumping until only disjoint stars remain. Edges are
    partitioned by their larger endpoint, so the centre of a star does not cause skew.
    """
    edges_df = edges_df.select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    while True:
        edges_df = materialize_compacted(
            edges_df.repartition("node").mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        has_multiple_parents = (F.max("parent") > F.min("parent")).alias("forked")
        parents_df = materialize_compacted(
            edges_df.groupBy("node").agg(
                F.min("parent").alias("parent"), has_multiple_parents
            )
        )
        lookup = {
            "parent": parents_df.select(
                F.col("node").alias("parent"), F.col("parent").alias("grandparent")
            )
        }
        if (
            not join_dimensions(parents_df, lookup)
            .filter(F.col("forked") | F.col("grandparent").isNotNull())
            .count()
        ):
            return parents_df.drop("forked")
        edges_df = join_dimensions(edges_df, lookup).select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest id in each node's component, for an in-memory graph with ids 0 to ``num_nodes`` - 1."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set with the same connectivity, linking each id to the smallest in its component."""
    ids, indices = np.unique(np.concatenate((src, dst)), return_inverse=True)
    parents = ids[
        local_connected_components(len(ids), indices[: len(src)], indices[len(src) :])
    ]
    return pa.record_batch(
        {"node": ids[parents != ids], "parent": parents[parents != ids]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        yield to_star_edges(edges["node"].to_numpy(), edges["parent"].to_numpy())
