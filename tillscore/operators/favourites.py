"""Per-customer mode (most frequent level) of categorical columns.

Spark's ``mode`` keeps an unbounded map of levels per customer and disables whole-stage code generation for the
aggregation, which roughly doubles its cost. At low cardinality, one conditional count per level does the same work
inside the aggregation. At high cardinality, the levels are counted in a separate group-by.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Together with a profile's other aggregates, more counters would exceed Spark's 100-field codegen limit.
MAX_COUNTERS = 64


@dataclass(frozen=True)
class Favourites:
    """Per-key mode aggregator. ``levels`` holds each column's sorted levels, or None if there are too many."""

    key: str
    columns: list[str]
    levels: dict[str, list] | None

    @classmethod
    def of(
        cls, key: str, combinations_df: DataFrame, columns: Sequence[str]
    ) -> "Favourites":
        """Build the aggregator, collecting the columns' levels from a DataFrame of their combinations."""
        if not (columns := list(columns)):
            return cls(key, [], {})
        level_rows = (
            combinations_df.groupingSets([[name] for name in columns], *columns)
            .count()
            .take(MAX_COUNTERS + 1)
        )
        if len(level_rows) > MAX_COUNTERS:
            return cls(key, columns, None)
        return cls(
            key,
            columns,
            {
                name: sorted({row[name] for row in level_rows} - {None})
                for name in columns
            },
        )

    def aggregate(self, rows: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Compute ``extra_aggs`` followed by each column's mode, per key.

        Ties resolve to the smallest level. A column with only nulls gets 0 or ``'0'``.
        """
        if not (self.columns or extra_aggs):
            return rows.select(self.key).distinct()
        if self.levels is None:
            agg_df = (
                rows.groupBy(self.key).agg(*extra_aggs)
                if extra_aggs
                else rows.select(self.key).distinct()
            )
            result_df = agg_df.join(self._by_counting_rows(rows), self.key)
        else:
            result_df = self._by_counters(rows, extra_aggs)
        return (
            result_df.fillna(dict.fromkeys(self.columns, 0))
            if self.columns
            else result_df
        )

    def _by_counters(self, rows: DataFrame, extra_aggs: Sequence[Column]) -> DataFrame:
        position_cols, mode_exprs = {}, []
        for name, levels in self.levels.items():
            # The leading null has a count of 0, so it is selected only when every other count is 0.
            level_array = F.lit([None, *levels]).cast(
                f"array<{dict(rows.dtypes)[name]}>"
            )
            position_cols[f"{name}_place"] = F.array_position(level_array, F.col(name))
            counts_sql = "".join(
                f", count(IF({name}_place = {index + 2}, 1, NULL))"
                for index in range(len(levels))
            )
            counts = F.expr(f"array(0L{counts_sql})")
            mode_exprs.append(
                level_array[F.array_position(counts, F.array_max(counts)) - 1].alias(
                    name
                )
            )
        return (
            rows.withColumns(position_cols)
            .groupBy(self.key)
            .agg(*extra_aggs, *mode_exprs)
        )

    def _by_counting_rows(self, rows: DataFrame) -> DataFrame:
        counts_df = rows.groupingSets(
            [[self.key, name] for name in self.columns], self.key, *self.columns
        ).count()
        sort_keys = {
            name: F.when(F.col(name).isNotNull(), F.struct(-F.col("count"), name))
            for name in self.columns
        }
        return counts_df.groupBy(self.key).agg(
            *(F.min_by(name, sort_keys[name]).alias(name) for name in self.columns)
        )
