"""Exact quantiles by iterative histogram refinement, without sorting or collecting the data.

Spark's exact ``percentile`` keeps every distinct value in one task. Here each pass counts values into a
fixed number of ordered buckets, with map-side aggregation, and the next pass refines only the buckets that
contain a target rank. All ranks of all columns usually resolve in two or three scans, and in five at most. Only
one row per target rank is collected to the driver in each pass.
"""

import math
from collections.abc import Callable, Hashable, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillscore.operators.reshape import stack_finite

_BUCKETS_PER_DOUBLING = 32
_CELLS_PER_RANGE = 32_768


class RankSearch(NamedTuple):
    """Search state: the target is the ``rank``-th smallest of the ``size`` values in ``[low, high]``."""

    series: int
    low: float
    high: float
    size: int
    rank: int


def compute_exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute linearly interpolated quantiles of each column's finite values; each is None if there are no values."""

    def get_bounding_ranks(count: Column) -> list[Column]:
        return [
            round_fn((count - 1) * prob) + 1
            for prob in probabilities
            for round_fn in (F.floor, F.ceil)
        ]

    quantiles = {name: [None] * len(probabilities) for name in columns}
    for series, (count, values) in find_values_at_ranks(
        stack_finite(rows, columns), get_bounding_ranks
    ).items():
        for index, (prob, lower, upper) in enumerate(
            zip(probabilities, values[0::2], values[1::2])
        ):
            weight = (count - 1) * prob % 1
            interpolated = (
                lower if lower == upper else lower * (1 - weight) + upper * weight
            )
            quantiles[columns[series]][index] = interpolated
    return quantiles


def find_values_at_ranks(
    values: DataFrame, ranks_fn: Callable[[Column], list[Column]]
) -> dict[int, tuple[int, list[float]]]:
    """Return the value count and the values at the target ranks for each ``series`` of a stacked table.

    ``ranks_fn`` maps the value count to ascending, 1-based ranks. Nulls are ignored.
    """
    value = F.col("value")
    values = values.filter(value.isNotNull())
    log_bucket = (F.log(F.abs(value)) * (_BUCKETS_PER_DOUBLING / math.log(2))).cast(
        "int"
    )
    histogram = _build_histogram(values, ["series"], [value > 0, log_bucket])
    histogram = histogram.withColumn(
        "total", F.sum("cell_size").over(Window.partitionBy("series"))
    )
    buckets = _find_rank_buckets(histogram, F.array(*ranks_fn(F.col("total"))))

    resolved = resolve_ranks(
        values,
        {
            (bucket.series, bucket.slot): _search_from_bucket(bucket)
            for bucket in buckets
        },
    )
    by_series = {bucket.series: (bucket.total, []) for bucket in buckets}
    for series, index in sorted(resolved):
        by_series[series][1].append(resolved[series, index])
    return by_series


def resolve_ranks(
    values: DataFrame, searches: Mapping[Hashable, RankSearch]
) -> dict[Hashable, float]:
    """Narrow every search to a single value. All unresolved searches share each scan of ``(series, value)``."""
    while unresolved := {
        search for search in searches.values() if search.low < search.high
    }:
        narrowed = _narrow_searches(values, unresolved)
        searches = {
            key: narrowed.get(search, search) for key, search in searches.items()
        }
    return {key: search.low for key, search in searches.items()}


def _narrow_searches(
    values: DataFrame, searches: set[RankSearch]
) -> dict[RankSearch, RankSearch]:
    by_range: dict[tuple, list[RankSearch]] = {}
    for search in sorted(searches):
        by_range.setdefault((search.series, search.low, search.high), []).append(search)
    groups = list(by_range.values())
    ranges = pa.Table.from_pylist(
        [{"range": index, **group[0]._asdict()} for index, group in enumerate(groups)]
    )
    ranks_sql = ", ".join(
        f"array({', '.join(f'{search.rank}L' for search in group)})" for group in groups
    )

    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    joined = values.join(
        F.broadcast(values.sparkSession.createDataFrame(ranges)), "series"
    )
    # Halve before subtracting so the range width cannot overflow. Ranges with few values get one bucket per value.
    bucket_id = F.floor(
        F.try_divide(value / 2 - low / 2, high / 2 - low / 2) * _CELLS_PER_RANGE
    )
    exact_value = F.when(
        (F.col("size") <= _CELLS_PER_RANGE) | bucket_id.isNull(), value
    )
    histogram = _build_histogram(
        joined.filter(value.between(low, high)),
        ["series", "range"],
        [bucket_id, exact_value],
    )
    buckets = _find_rank_buckets(
        histogram, F.expr(f"array({ranks_sql})")[F.col("range")]
    )
    if len(buckets) != len(searches):
        raise RuntimeError(
            "The input changed between two passes; store it before asking for exact ranks"
        )
    return {
        groups[bucket.range][bucket.slot]: _search_from_bucket(bucket)
        for bucket in buckets
    }


def _build_histogram(
    values: DataFrame, group_cols: list[str], bucket_exprs: list[Column]
) -> DataFrame:
    histogram = values.groupBy(*group_cols, *bucket_exprs).agg(
        F.min("value").alias("cell_low"),
        F.max("value").alias("cell_high"),
        F.count("*").alias("cell_size"),
    )
    cum_count = F.sum("cell_size").over(
        Window.partitionBy(*group_cols).orderBy("cell_low")
    )
    return histogram.select(
        *group_cols,
        "cell_low",
        "cell_high",
        "cell_size",
        (cum_count - F.col("cell_size")).alias("below"),
    )


def _find_rank_buckets(histogram: DataFrame, ranks: Column) -> list[Row]:
    candidates = histogram.select("*", F.posexplode(ranks).alias("slot", "rank"))
    return candidates.filter("rank > below AND rank <= below + cell_size").collect()


def _search_from_bucket(bucket: Row) -> RankSearch:
    return RankSearch(
        bucket.series,
        bucket.cell_low,
        bucket.cell_high,
        bucket.cell_size,
        bucket.rank - bucket.below,
    )
