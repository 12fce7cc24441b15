"""Incremental updates of each customer's mean popularity from signed changes, without rescanning transactions.

A customer's mean for a column is sum(customer count * global count) / sum(customer count) over the column's levels.
Both sums are integers, and a change affects only the terms for the levels that it contains.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscore.operators.census import FREQ_COL, with_popularity
from tillscore.operators.joins import join_dimensions
from tillscore.operators.reshape import stack_categorical
from tillscore.schema import CUSTOMER_ID_COL
from tillscore.sources.scratch import materialize

# Composite keys: an item is a (column, level) pair, and a purchase is an (item, customer) pair.
ITEM_COL = "item"
PURCHASE = "purchase"

# The product of two row counts overflows 64 bits beyond a few billion rows.
_COUNT = "decimal(18,0)"
_PRODUCTS = "decimal(38,0)"


def count_purchases(
    transactions: DataFrame,
    columns: Sequence[str],
    stored_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the previous (``before``) and updated (``now``) row counts per ``ITEM_COL`` and customer, including guests.

    ``transactions`` must have a ``sign`` column. ``stored_counts`` must cover at least the affected items.
    """
    changes_df = unpivot_items(transactions, columns).select(
        "series", ITEM_COL, CUSTOMER_ID_COL, F.lit(0).alias("before"), "sign"
    )
    if stored_counts is not None:
        changes_df = changes_df.union(
            stored_counts.select("series", ITEM_COL, CUSTOMER_ID_COL, "now", "now")
        )
    counts_df = changes_df.groupBy("series", ITEM_COL, CUSTOMER_ID_COL).agg(
        F.sum("before").alias("before"), F.sum("sign").alias("now")
    )
    return counts_df.withColumn(
        PURCHASE, F.concat_ws(":", F.length(ITEM_COL), ITEM_COL, CUSTOMER_ID_COL)
    )


def unpivot_items(transactions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per signed transaction and non-null level, with the column index in ``series``."""
    levels_df = stack_categorical(
        transactions, columns, [CUSTOMER_ID_COL, "sign"]
    ).filter(F.col("level").isNotNull())
    return levels_df.withColumn(ITEM_COL, F.concat_ws(":", "series", "level"))


def update_popularity_sums(
    purchases: DataFrame, columns: Sequence[str], stored_sums: DataFrame | None = None
) -> DataFrame:
    """Update both sums per customer and column by applying materialized ``count_purchases`` output to ``stored_sums``."""
    total_exprs = [
        F.sum(snapshot).cast(_COUNT).alias(f"all_{snapshot}")
        for snapshot in ("before", "now")
    ]
    item_totals = materialize(
        purchases.groupBy(ITEM_COL).agg(*total_exprs, F.count("*").alias("buyers"))
    )
    joined_df = join_dimensions(
        purchases.dropna(subset=CUSTOMER_ID_COL),
        {ITEM_COL: item_totals},
        sizes={ITEM_COL: "buyers"},
    )
    old_weight, new_weight = (
        F.col(snapshot).cast(_COUNT) * F.col(f"all_{snapshot}")
        for snapshot in ("before", "now")
    )
    deltas = {
        "rows": F.col("now") - F.col("before"),
        "weight": (new_weight - old_weight).cast(_PRODUCTS),
    }
    terms_df = joined_df.select(
        CUSTOMER_ID_COL,
        *(
            F.when(F.col("series") == series, delta)
            .otherwise(0)
            .alias(f"{name}_{suffix}")
            for series, name in enumerate(columns)
            for suffix, delta in deltas.items()
        ),
    )
    terms_df = terms_df if stored_sums is None else terms_df.unionByName(stored_sums)
    return terms_df.groupBy(CUSTOMER_ID_COL).agg(
        *(F.sum(name).alias(name) for name in terms_df.columns[1:])
    )


def recompute_popularity_sums(
    transactions: DataFrame, popularity_df: DataFrame
) -> DataFrame:
    """Recompute the ``update_popularity_sums`` result from all transactions and their frequencies in ``popularity_df``."""
    sum_exprs = []
    for name in popularity_df.drop(FREQ_COL).columns:
        weight = F.coalesce(
            F.sum(F.col(f"{name}_{FREQ_COL}").cast(_COUNT)), F.lit(0)
        ).cast(_PRODUCTS)
        sum_exprs += [
            F.count(name).alias(f"{name}_rows"),
            weight.alias(f"{name}_weight"),
        ]
    return (
        with_popularity(transactions.dropna(subset=CUSTOMER_ID_COL), popularity_df)
        .groupBy(CUSTOMER_ID_COL)
        .agg(*sum_exprs)
    )


def mean_popularity(column: str) -> Column:
    """Compute a profile's ``<column>_mean_freq`` from the output columns of ``update_popularity_sums``."""
    mean = F.try_divide(F.col(f"{column}_weight").cast("double"), f"{column}_rows")
    return F.coalesce(mean, F.lit(0.0)).alias(f"{column}_mean_freq")
