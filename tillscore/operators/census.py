"""Global frequency counts for customer profiles, computed in a single scan of the transactions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscore.operators.imputation import UNKNOWN_LEVEL
from tillscore.operators.joins import join_dimensions
from tillscore.sources.scratch import materialize

FREQ_COL = "freq"


@dataclass(frozen=True)
class Census:
    """Joint counts for low-cardinality columns and marginal counts for individual columns, both in ``FREQ_COL``.

    Each row of ``popularity`` (the marginal counts) has a value in one grouping column and nulls in the rest.
    """

    combinations: DataFrame
    popularity: DataFrame

    @classmethod
    def take(
        cls, rows: DataFrame, joint_cols: Sequence[str], marginal_cols: Sequence[str]
    ) -> "Census":
        """Compute the counts using grouping sets and materialize the result."""
        # A column may be in both lists, so group the marginal columns under aliases.
        alias_to_col = {f"_separate_{name}": name for name in marginal_cols}
        grouped = rows.withColumns(
            {alias: F.col(name) for alias, name in alias_to_col.items()}
        ).groupingSets(
            [list(joint_cols), *([alias] for alias in alias_to_col)][
                0 if joint_cols else 1 :
            ],
            *joint_cols,
            *alias_to_col,
        )
        is_combination = F.grouping(joint_cols[0]) == 0 if joint_cols else F.lit(False)
        counts_df = materialize(
            grouped.agg(
                F.count("*").alias(FREQ_COL), is_combination.alias("_is_combination")
            )
        )
        marginal_df = (
            counts_df.filter("NOT _is_combination")
            .select(*alias_to_col, FREQ_COL)
            .withColumnsRenamed(alias_to_col)
        )
        return cls(
            counts_df.filter("_is_combination").select(*joint_cols, FREQ_COL),
            marginal_df,
        )

    def size_and_mode(self, column: str) -> tuple[int, str]:
        """Return the total row count and the mode of a column in ``combinations``.

        Ties resolve to the smallest value by code point.
        """
        level, row_count = F.col("level"), F.col("rows")
        level_counts_df = self.combinations.groupBy(
            F.col(column).cast("string").alias("level")
        ).agg(F.sum(FREQ_COL).alias("rows"))
        sort_key = F.when(level.isNotNull(), F.struct(-row_count, level))
        total_rows, mode = level_counts_df.agg(
            F.sum(row_count), F.min_by(level, sort_key)
        ).collect()[0]
        return total_rows or 0, UNKNOWN_LEVEL if mode is None else mode


def with_popularity(rows: DataFrame, popularity: DataFrame) -> DataFrame:
    """Frequency-encode each ``Census.popularity`` column as ``<column>_freq``. Null and unseen values map to null."""
    freq_cols = {
        name: f"{name}_{FREQ_COL}" for name in popularity.drop(FREQ_COL).columns
    }
    lookup_dfs = {
        name: popularity.dropna(subset=name).select(
            name, F.col(FREQ_COL).alias(freq_cols[name])
        )
        for name in freq_cols
    }
    return join_dimensions(rows, lookup_dfs, sizes=freq_cols)
