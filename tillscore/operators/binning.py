"""Quantile binning. A value's bin index is the number of edges strictly below it, so equal values share a bin."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscore.functions.numbers import double_sql
from tillscore.operators.imputation import SKETCH_ACCURACY
from tillscore.operators.quantiles import find_values_at_ranks
from tillscore.operators.reshape import stack_finite

DECILES = 10
# Bin index for null, NaN and infinite values.
MISSING_BIN = -1


@dataclass(frozen=True)
class Bins:
    """Distinct bin edges for each feature, in ascending order."""

    edges: Mapping[str, list[float]]

    @classmethod
    def exact(
        cls,
        df: DataFrame,
        features: Sequence[str],
        num_bins: int = DECILES,
        fill: float | None = None,
    ) -> "Bins":
        """Compute each feature's exact edges at ranks ``ceil(k * n / num_bins)``.

        Missing values are replaced with ``fill`` if it is given.
        """

        def compute_edge_ranks(value_count: Column) -> list[Column]:
            return [F.ceil(value_count * k / num_bins) for k in range(1, num_bins)]

        quantiles_by_series = find_values_at_ranks(
            stack_finite(df, features, fill=fill), compute_edge_ranks
        )
        return cls._of(
            features,
            {series: edges for series, (_, edges) in quantiles_by_series.items()},
        )

    @classmethod
    def approximate(
        cls, df: DataFrame, features: Sequence[str], num_bins: int = DECILES
    ) -> "Bins":
        """Compute approximate edges in a single scan using mergeable quantile sketches."""
        approx_quantiles = F.percentile_approx(
            "value", [k / num_bins for k in range(1, num_bins)], SKETCH_ACCURACY
        )
        return cls._of(
            features,
            dict(
                stack_finite(df, features)
                .groupBy("series")
                .agg(approx_quantiles)
                .collect()
            ),
        )

    @classmethod
    def _of(
        cls, features: Sequence[str], edges: Mapping[int, list[float] | None]
    ) -> "Bins":
        return cls(
            {
                name: sorted(set(edges.get(series) or ()))
                for series, name in enumerate(features)
            }
        )

    @property
    def features(self) -> list[str]:
        return list(self.edges)

    def stack(
        self, df: DataFrame, keep: Sequence[str] = (), fill: float | None = None
    ) -> DataFrame:
        """Unpivot to one row per input row and feature, with the ``keep`` columns, ``series``, ``value`` and ``bin``."""
        above_edge_exprs = [
            f"int(value > get(edges, {edge_index}))"
            for edge_index in range(self._most_edges)
        ]
        bin_index = F.expr(
            f"bigint(IF(value IS NULL, {MISSING_BIN}, {' + '.join(above_edge_exprs)}))"
        )
        stacked_df = stack_finite(df, self.features, keep, fill).withColumn(
            "edges", self._series_edges()
        )
        return stacked_df.withColumn("bin", bin_index).drop("edges")

    def bounds(self) -> list[Column]:
        """Return ``lower_edge`` (exclusive) and ``upper_edge`` (inclusive) for a row's ``series`` and ``bin``.

        An edge is null if the bin is unbounded on that side.
        """
        edges = self._series_edges()
        bin_index = F.col("bin").cast("int")
        return [
            F.get(edges, bin_index - 1).alias("lower_edge"),
            F.nullif(F.get(edges, bin_index), F.lit(math.inf)).alias("upper_edge"),
        ]

    @property
    def _most_edges(self) -> int:
        return max([1, *map(len, self.edges.values())])

    def _series_edges(self) -> Column:
        """Return the edges for a stacked row's feature, padded with infinity to a common length."""
        padded_edges = (
            [*edges, *[math.inf] * (self._most_edges - len(edges))]
            for edges in self.edges.values()
        )
        arrays_sql = ", ".join(
            f"array({', '.join(map(double_sql, edges))})" for edges in padded_edges
        )
        return F.expr(f"get(CAST(array({arrays_sql}) AS ARRAY<ARRAY<DOUBLE>>), series)")
