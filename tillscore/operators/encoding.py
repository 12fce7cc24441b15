"""One-hot encoding that stores the levels in a DataFrame to support high-cardinality columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscore.functions.names import plain_name
from tillscore.operators.joins import join_dimensions
from tillscore.operators.ordering import with_running_totals
from tillscore.operators.reshape import series_name, stack_categorical
from tillscore.operators.statistics import count_levels, summarise_levels
from tillscore.sources.scratch import materialize

NUMERIC_PREFIX = "num__"
INDICATOR_PREFIX = "cat__"


@dataclass(frozen=True)
class SparseOneHot:
    """Sparse one-hot encoder that drops each column's first level (by code point) and indexes the rest from 1."""

    columns: list[str]
    modes: list[str | None]
    widths: list[int]
    positions: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "SparseOneHot":
        """Fit the encoder by computing the levels and the mode of each column."""
        level_counts = materialize(count_levels(df, columns))
        summary_by_series = {
            row.series: row for row in summarise_levels(level_counts).collect()
        }
        ranked_df = with_running_totals(
            level_counts, ["series"], F.col("level"), {"levels": F.lit(1)}
        )
        positions = ranked_df.select(
            "series", "level", (F.col("levels_so_far") - 1).alias("position")
        )
        summaries = [summary_by_series.get(series) for series in range(len(columns))]
        return cls(
            list(columns),
            [row and row.mode for row in summaries],
            [row.levels - 1 if row else 0 for row in summaries],
            materialize(positions.filter("position > 0")),
        )

    def indicators(self) -> DataFrame:
        """Return one row per indicator: ``series`` (the column index), ``level``, ``position`` and ``feature``."""
        return self.positions.withColumn("feature", self._feature())

    def filled_levels(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Unpivot to one row per input row and column, imputing a null ``level`` with the column's mode."""
        level = F.coalesce(
            "level", F.lit(self.modes).cast("array<string>")[F.col("series")]
        )
        return stack_categorical(df, self.columns, keep).withColumn("level", level)

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one row per input row and column with its active indicator (null for dropped and unseen levels)."""
        levels_df = self.filled_levels(df, keep).select("*", _level_key())
        return join_dimensions(
            levels_df, {"level_key": self.positions.select(_level_key(), "position")}
        ).select(
            *keep,
            series_name(self.columns).alias("column_name"),
            F.lit(self.widths)[F.col("series")].cast("long").alias("width"),
            F.when(F.col("position").isNotNull(), self._feature()).alias("feature"),
            "position",
        )

    def with_position(self, df: DataFrame, series: int) -> DataFrame:
        """Add the ``position`` of one column's active indicator, or null if there is none."""
        level = F.coalesce(
            F.col(plain_name(self.columns[series])), F.lit(self.modes[series])
        )
        lookup_df = self.positions.filter(F.col("series") == series).select(
            F.col("level").alias("_level"), "position"
        )
        return join_dimensions(
            df.withColumn("_level", level), {"_level": lookup_df}
        ).drop("_level")

    def _feature(self) -> Column:
        return F.concat(
            F.lit(INDICATOR_PREFIX), series_name(self.columns), F.lit("_"), "level"
        )


def _level_key() -> Column:
    return F.concat(F.col("series").cast("string"), F.lit(":"), "level").alias(
        "level_key"
    )
