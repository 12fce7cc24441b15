"""Pearson correlations between all column pairs, using pairwise-complete observations.

MLlib's ``Correlation`` does not handle missing values, and one ``corr`` aggregate per pair is too wide for code
generation. Each task therefore reduces its partition to per-pair moments with a few matrix products, and Spark
merges the partial results. No input rows are shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscore.functions.names import column_sql, with_sanitised_names

_MOMENTS = (
    "n",
    "mean_a",
    "mean_b",
    "spread_a",
    "spread_b",
    "joint",
    "low_a",
    "low_b",
    "high_a",
    "high_b",
)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column pair. The correlation is null with fewer than two rows or a constant column."""
    columns = sorted(columns)
    numeric_df = with_sanitised_names(df).selectExpr(
        *(f"try_cast({column_sql(name)} AS DOUBLE)" for name in columns)
    )
    # An all-null row does not affect the statistics, but ensures every pair is reported even for empty input.
    null_row_df = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        *["double(NULL)"] * len(columns)
    )
    schema = ", ".join(["a int", "b int", *(f"{name} double" for name in _MOMENTS)])
    partition_moments_df = numeric_df.union(null_row_df).mapInArrow(
        _make_partition_moments_fn(len(columns)), schema
    )

    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")
    delta_a, delta_b = (
        F.col(mean_col)
        - F.try_divide(
            F.sum(n * F.col(mean_col)).over(pair_window), F.sum(n).over(pair_window)
        )
        for mean_col in ("mean_a", "mean_b")
    )
    recentred_df = partition_moments_df.withColumns(
        {
            "spread_a": F.col("spread_a") + n * delta_a * delta_a,
            "spread_b": F.col("spread_b") + n * delta_b * delta_b,
            "joint": F.col("joint") + n * delta_a * delta_b,
        }
    )
    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    correlation = F.try_divide(
        F.sum("joint"), F.sqrt(F.sum("spread_a")) * F.sqrt(F.sum("spread_b"))
    )
    clamped = F.when(correlation.between(-1, 1), correlation).otherwise(
        F.signum(correlation)
    )
    col_names = F.lit(columns)
    return (
        recentred_df.groupBy("a", "b")
        .agg(
            F.sum(n).cast("long").alias("pair_rows"),
            F.when(both_vary, clamped).alias("correlation"),
        )
        .select(
            col_names[F.col("a")].alias("column_a"),
            col_names[F.col("b")].alias("column_b"),
            "pair_rows",
            "correlation",
        )
    )


def _make_partition_moments_fn(num_cols: int):
    """Build the ``mapInArrow`` function that computes a partition's pairwise moments.

    In its matrices, entry ``[i, j]`` describes column i over the rows where column j is also finite.
    """

    def compute_batch_moments(values):
        is_finite = np.isfinite(values)
        mask = is_finite.astype(float)
        # Centre on the median to avoid catastrophic cancellation when a column's mean is much larger than its spread.
        medians = np.array(
            [
                np.median(col[finite]) if finite.any() else 0.0
                for col, finite in zip(values, is_finite)
            ]
        )[:, None]
        centred = np.where(is_finite, values - medians, 0.0)
        n, sums = mask @ mask.T, centred @ mask.T
        centred_mean = sums / np.maximum(n, 1)
        mins, maxs = (
            compute_pairwise_extrema(
                np.where(is_finite, values, initial), is_finite, reduce_fn, initial
            )
            for reduce_fn, initial in ((np.min, np.inf), (np.max, -np.inf))
        )
        sum_sq = np.square(centred) @ mask.T - sums * centred_mean
        return (
            n,
            medians + centred_mean,
            sum_sq,
            centred @ centred.T - sums * centred_mean.T,
            mins,
            maxs,
        )

    def compute_pairwise_extrema(values, is_finite, reduce_fn, initial):
        is_complete = is_finite.all(axis=0)
        complete_extrema = reduce_fn(values[:, is_complete], axis=1, initial=initial)
        incomplete_values = values[:, ~is_complete]
        incomplete_masks = is_finite[:, ~is_complete]
        incomplete_extrema = [
            reduce_fn(incomplete_values[:, row_mask], axis=1, initial=initial)
            for row_mask in incomplete_masks
        ]
        return reduce_fn(
            [np.tile(complete_extrema, (num_cols, 1)), incomplete_extrema], axis=0
        ).T

    def merge_moments(left, right):
        (n1, mean1, sum_sq1, comoment1, mins1, maxs1), (
            n2,
            mean2,
            sum_sq2,
            comoment2,
            mins2,
            maxs2,
        ) = (left, right)
        right_weight = n2 / np.maximum(n1 + n2, 1)
        delta = np.where(n1 > 0, mean2 - mean1, 0.0)
        return (
            n1 + n2,
            np.where(n1 > 0, mean1 + delta * right_weight, mean2),
            sum_sq1 + sum_sq2 + delta * delta * n1 * right_weight,
            comoment1 + comoment2 + delta * delta.T * n1 * right_weight,
            np.minimum(mins1, mins2),
            np.maximum(maxs1, maxs2),
        )

    def compute_partition_moments(batches):
        acc = None
        for batch in batches:
            moments = compute_batch_moments(
                np.array(
                    [column.to_numpy(zero_copy_only=False) for column in batch.columns]
                )
            )
            acc = moments if acc is None else merge_moments(acc, moments)
        if acc is not None:
            n, mean, sum_sq, comoment, mins, maxs = acc
            a, b = (index.astype(np.int32) for index in np.triu_indices(num_cols, 1))
            matrices = (
                n,
                mean,
                mean.T,
                sum_sq,
                sum_sq.T,
                comoment,
                mins,
                mins.T,
                maxs,
                maxs.T,
            )
            yield pa.record_batch(
                [a, b, *(matrix[a, b] for matrix in matrices)],
                names=["a", "b", *_MOMENTS],
            )

    return compute_partition_moments
