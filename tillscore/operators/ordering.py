"""Range-partitioned window operations for groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscore.sources.scratch import materialize

RANGE_ID_COL = "_range"


def with_range_partitions(
    df: DataFrame, group_cols: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Range-partition the rows and add the partition id, ascending in sort order, as ``RANGE_ID_COL``.

    Spark resamples the boundaries on every evaluation, so materialize the result before reading it twice.
    """
    return df.repartitionByRange(*group_cols, order_by).withColumn(
        RANGE_ID_COL, F.spark_partition_id()
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Column,
    measures: Mapping[str, Column],
    look_ahead: Column | None = None,
) -> DataFrame:
    """Add ``<measure>_so_far`` (including the current row) and ``<measure>_total`` within each group.

    ``order_by`` sorts ascending and must be non-null and unique within a group. With ``look_ahead``, a
    ``following`` column holds that expression's value in the group's next row.

    Each range is summed independently, starting from a seed row with the offsets and totals from the other ranges.
    """
    measure_cols = {f"_{name}": measure for name, measure in measures.items()}
    keyed_df = df.withColumns(
        {
            "_order": order_by,
            "_ahead": F.lit(0) if look_ahead is None else look_ahead,
            **measure_cols,
        }
    )
    partitioned_df = materialize(with_range_partitions(keyed_df, group_cols, "_order"))

    cross_range_window = Window.partitionBy(*group_cols).orderBy(RANGE_ID_COL)
    group_window = cross_range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seed_df = (
        partitioned_df.groupBy(*group_cols, RANGE_ID_COL)
        .agg(
            F.min_by("_ahead", "_order").alias("_ahead"),
            *(F.sum(name).alias(name) for name in measure_cols),
        )
        .select(
            *group_cols,
            RANGE_ID_COL,
            F.lead("_ahead").over(cross_range_window).alias("_next_range_starts"),
            *(
                (F.sum(name).over(cross_range_window) - F.col(name)).alias(name)
                for name in measure_cols
            ),
            *(
                F.sum(f"_{name}").over(group_window).alias(f"_{name}_total")
                for name in measures
            ),
        )
    )

    range_window = Window.partitionBy(RANGE_ID_COL, *group_cols).orderBy(
        F.asc_nulls_first("_order")
    )
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    output_cols = {
        f"{name}_so_far": F.sum(f"_{name}").over(running_window) for name in measures
    }
    if look_ahead is not None:
        output_cols["following"] = F.coalesce(
            F.lead("_ahead").over(range_window),
            F.first("_next_range_starts").over(running_window),
        )
    output_cols |= {
        f"{name}_total": F.first(f"_{name}_total").over(running_window)
        for name in measures
    }
    # Hash partitioning on the range id would assign several ranges to some tasks and none to others.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    combined_df = partitioned_df.unionByName(
        seed_df, allowMissingColumns=True
    ).repartitionById(num_partitions, F.col(RANGE_ID_COL))
    totals_df = combined_df.withColumns(output_cols)
    return totals_df.filter(F.col("_order").isNotNull()).select(
        *df.columns, *output_cols
    )
