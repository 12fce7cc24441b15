"""Multi-start k-means that updates all starts in a single scan per iteration.

MLlib's ``KMeans`` runs one start per fit and does not accept initial centres, so each extra start costs dozens of
scans. Here one aggregation updates the centres of every start and every ``k`` at once. Initialisation samples by a
hash of each point's id, so the result does not depend on how the rows are partitioned. Only centres and per-cluster
aggregates are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscore.functions.numbers import double_sql
from tillscore.schema import SEED

NUM_STARTS = 12
MAX_ITERATIONS = 300

# A start has converged once the sum of its squared centre shifts is at most this value.
_TOLERANCE = 1e-5
# Squared distances below this are floating-point error between a point and the mean of its duplicates.
_ZERO_DISTANCE_TOLERANCE = 1e-24
# Each centre after the first is the best of this many sampled candidates.
_CANDIDATES_PER_CENTRE = 3


@dataclass(frozen=True)
class Clustering:
    """Cluster ``centres``, with the ``sizes``, ``means`` and ``costs`` of the points nearest to each."""

    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    costs: np.ndarray

    @property
    def cost(self) -> float:
        return float(self.costs.sum())

    def occupied(self) -> "Clustering":
        """Return a copy with empty clusters removed."""
        non_empty = self.sizes > 0
        return Clustering(
            self.centres[non_empty],
            self.sizes[non_empty],
            self.means[non_empty],
            self.costs[non_empty],
        )


def fit_best_clusterings(
    points: DataFrame,
    cluster_counts: Sequence[int],
    starts: int = NUM_STARTS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
) -> dict[int, Clustering]:
    """Return, for each ``k``, the clustering with the lowest within-cluster sum of squares across all starts.

    ``points`` has an id followed by a few standardised columns with no missing values, and is scanned once per
    iteration. Every start runs until it converges or reaches ``max_iterations``. A result has fewer than ``k``
    clusters only if there are fewer than ``k`` distinct points.
    """
    initial_centres = init_kmeans_plus_plus(points, max(cluster_counts), starts, seed)
    coordinates_df = points.drop(points.columns[0])
    active_starts = [
        (k, centres[:k]) for k in cluster_counts for centres in initial_centres
    ]
    best_by_k: dict[int, Clustering] = {}
    for iteration in range(1, max_iterations + 1):
        unconverged = {}
        for (k, _), clustering in zip(
            active_starts,
            _assign(coordinates_df, [centres for _, centres in active_starts]),
        ):
            centres = _update_centres(coordinates_df, clustering)
            if iteration < max_iterations and not _has_converged(
                clustering.centres, centres
            ):
                # Deduplicate starts with identical centres, since their remaining iterations would be the same.
                unconverged[k, frozenset(map(tuple, centres))] = k, centres
            elif k not in best_by_k or clustering.cost < best_by_k[k].cost:
                best_by_k[k] = clustering.occupied()
        if not (active_starts := list(unconverged.values())):
            break
    return best_by_k


def init_kmeans_plus_plus(
    points: DataFrame, count: int, starts: int, seed: int
) -> list[np.ndarray]:
    """Choose ``count`` initial centres per start using greedy k-means++ (Arthur and Vassilvitskii, 2007).

    The first ``k`` centres are a valid initialisation for ``k`` clusters. Each centre takes one scan to sample
    candidates and one to select the best.
    """
    id_col, *feature_cols = points.columns
    min_distance = F.array_min("distances")

    def sample_points(
        df: DataFrame, weight: Column, step: int, num_samples: int
    ) -> np.ndarray:
        """Sample points in proportion to ``weight`` by maximising the weight divided by an exponential variate."""
        exploded_df = df.select(
            "start",
            id_col,
            *feature_cols,
            weight.alias("weight"),
            F.explode(F.lit(list(range(num_samples)))),
        )
        uniform = (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), F.lit(step), "start", "col", id_col), 12
            )
            + 0.5
        ) / 2**52
        priorities_df = exploded_df.withColumn(
            "priority", F.col("weight") / -F.log(uniform)
        )
        samples = (
            priorities_df.groupBy("start", "col")
            .agg(*(F.max_by(column, "priority") for column in feature_cols))
            .collect()
        )
        return np.array(sorted(samples))[:, 2:].reshape(
            starts, num_samples, len(feature_cols)
        )

    initial_centres = list(
        sample_points(
            points.withColumn("start", F.explode(F.lit(list(range(starts))))),
            F.lit(1.0),
            0,
            1,
        )
    )
    for step in range(1, count):
        candidates = sample_points(
            _with_distances(points, initial_centres),
            min_distance + _ZERO_DISTANCE_TOLERANCE,
            step,
            _CANDIDATES_PER_CENTRE,
        )
        trial_centres = [
            np.vstack([centres, point])
            for centres, start_candidates in zip(initial_centres, candidates)
            for point in start_candidates
        ]
        costs = np.array(
            sorted(
                _with_distances(points, trial_centres)
                .groupBy("start")
                .agg(F.sum(min_distance))
                .collect()
            )
        )[:, 1]
        initial_centres = [
            trial_centres[start * _CANDIDATES_PER_CENTRE + start_costs.argmin()]
            for start, start_costs in enumerate(
                costs.reshape(starts, _CANDIDATES_PER_CENTRE)
            )
        ]
    return initial_centres


def squared_distance_sql(coordinates: Sequence[str], centre: Sequence[str]) -> str:
    """Return SQL for the squared Euclidean distance between two lists of SQL expressions."""
    return " + ".join(f"({x} - {c}) * ({x} - {c})" for x, c in zip(coordinates, centre))


def squared_distances(
    coordinates: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    """Return an array column of a point's squared distance to each centre."""
    distances = (
        squared_distance_sql(coordinates, [double_sql(c) for c in centre])
        for centre in centres
    )
    return F.expr(f"CAST(array({', '.join(distances)}) AS ARRAY<DOUBLE>)")


def nearest(distances: Column) -> Column:
    """Return the index of the smallest distance. Ties go to the lowest index."""
    return F.array_position(distances, F.array_min(distances)) - 1


def _with_distances(points: DataFrame, starts: list[np.ndarray]) -> DataFrame:
    """Return one row per point and ``start``, with the squared ``distances`` to that start's centres.

    The coordinates must be the last columns of ``points``.
    """
    num_dims = starts[0].shape[1]
    feature_cols = points.columns[-num_dims:]
    centres_sql = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centres.ravel().tolist())})"
        for centres in starts
    )
    distances_sql = ", ".join(
        squared_distance_sql(
            feature_cols,
            [f"get(centres, {cluster * num_dims + dim})" for dim in range(num_dims)],
        )
        for cluster in range(max(map(len, starts)))
    )
    exploded_df = points.selectExpr(
        "*", f"posexplode(array({centres_sql})) AS (start, centres)"
    )
    return exploded_df.selectExpr("*", f"array({distances_sql}) AS distances")


def _assign(points: DataFrame, starts: list[np.ndarray]) -> list[Clustering]:
    """Run one Lloyd step for all starts in a single scan, shuffling only one row per task and centre."""
    feature_cols = points.columns
    cluster_stats_df = (
        _with_distances(points, starts)
        .groupBy("start", nearest(F.col("distances")).alias("cluster"))
        .agg(
            F.count("*"),
            F.expr(" + ".join(f"var_pop({column})" for column in feature_cols)),
            *map(F.avg, feature_cols),
        )
    )
    clusterings = [
        Clustering(c, np.zeros(len(c), np.int64), c.copy(), np.zeros(len(c)))
        for c in starts
    ]
    for start, cluster, size, variance, *mean in cluster_stats_df.collect():
        clusterings[start].sizes[cluster] = size
        clusterings[start].means[cluster] = mean
        clusterings[start].costs[cluster] = size * variance
    return clusterings


def _update_centres(points: DataFrame, clustering: Clustering) -> np.ndarray:
    """Return the cluster means, reinitialising empty clusters at the points farthest from them, if any remain."""
    means = clustering.occupied().means
    num_empty = len(clustering.centres) - len(means)
    if not num_empty:
        return means
    min_distance = F.array_min(squared_distances(points.columns, means))
    farthest_points = (
        points.distinct()
        .filter(min_distance > _ZERO_DISTANCE_TOLERANCE)
        .orderBy(min_distance.desc(), *points.columns)
        .take(num_empty)
    )
    return np.array([*means, *farthest_points])


def _has_converged(before: np.ndarray, after: np.ndarray) -> bool:
    return before.shape == after.shape and np.square(after - before).sum() <= _TOLERANCE
