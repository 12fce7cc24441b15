"""Exact, reproducible stratified splits that avoid sorting or shuffling the customer table.

Each customer ID is hashed with the seed to a 64-bit value. Within each class, the lowest hashes form the test
set and the subsequent hash ranges form the folds, so the split is defined by a few boundary hashes, found by
exact rank selection. ``sampleBy`` and ``randomSplit`` do not give exact counts and are not reproducible
when the partitioning changes.
"""

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillscore.operators.quantiles import RankSearch, resolve_ranks
from tillscore.schema import CUSTOMER_ID_COL, LABEL_COL, SEED

TEST_FRACTION = 0.2
NUM_FOLDS = 3

_SAMPLE_SEED = -1


def filter_labeled(df: DataFrame) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return df.filter(F.col(LABEL_COL).isin(0, 1))


def with_split(
    df: DataFrame,
    test_fraction: float | Fraction = TEST_FRACTION,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return the labelled customers with an ``is_test`` flag and, for training rows, a stratified ``fold``."""
    labeled = filter_labeled(df)
    id_hash = F.xxhash64(F.lit(seed), CUSTOMER_ID_COL)
    hashes = labeled.select(
        F.col(LABEL_COL).cast("int").alias("series"), id_hash.alias("value")
    )
    class_stats = (
        hashes.groupBy("series")
        .agg(F.min("value"), F.max("value"), F.count("*").alias("size"))
        .collect()
    )
    sizes = compute_split_sizes(
        {row.series: row.size for row in class_stats}, test_fraction, folds
    )
    upper_bounds = resolve_ranks(
        hashes,
        {
            (row.series, bucket): RankSearch(*row, rank)
            for row in class_stats
            for bucket, rank in enumerate(accumulate(sizes[row.series][:-1]))
            if rank > 0
        },
    )
    # Bucket 0 is the test set and bucket i + 1 is fold i.
    when_clauses = [
        f"WHEN {LABEL_COL} = {label} AND _draw <= {bound}L THEN {bucket}"
        for (label, bucket), bound in sorted(upper_bounds.items())
    ]
    bucket = (
        F.expr(f"CASE {' '.join(when_clauses)} ELSE {folds} END")
        if when_clauses
        else F.lit(folds)
    )
    return (
        labeled.withColumn("_draw", id_hash)
        .withColumns(
            {
                "is_test": bucket == 0,
                "fold": F.when(bucket > 0, bucket - 1).cast("long"),
            }
        )
        .drop("_draw")
    )


def stratified_sample(labeled: DataFrame, fraction: Fraction) -> DataFrame:
    """Sample a fraction of the labelled rows with exact class proportions, independently of any existing split."""
    temp_names = {"is_test": "_is_test", "fold": "_fold"}
    split_df = with_split(
        labeled.withColumnsRenamed(temp_names), fraction, folds=1, seed=_SAMPLE_SEED
    )
    return split_df.filter("is_test").drop(*temp_names).toDF(*labeled.columns)


def compute_split_sizes(
    class_sizes: dict[int, int], test_fraction: float | Fraction, folds: int
) -> dict[int, list[int]]:
    """Return each class's test set size, followed by its fold sizes.

    The total test size is ``test_fraction`` of all rows, rounded up and allocated to classes by the largest
    remainder method. Fold sizes differ by at most one, both within each class and overall.
    """
    total = sum(class_sizes.values())
    test_total = math.ceil(Fraction(str(test_fraction)) * total)
    test_sizes = {
        label: test_total * size // total for label, size in class_sizes.items()
    }
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(test_total * class_sizes[label] % total), label),
    )
    for label in by_remainder[: test_total - sum(test_sizes.values())]:
        test_sizes[label] += 1

    sizes, fold_offset = {}, 0
    for label in sorted(class_sizes):
        base_size, remainder = divmod(class_sizes[label] - test_sizes[label], folds)
        sizes[label] = [
            test_sizes[label],
            *(
                base_size + ((fold - fold_offset) % folds < remainder)
                for fold in range(folds)
            ),
        ]
        fold_offset += remainder
    return sizes
