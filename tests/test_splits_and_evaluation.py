"""Tests for stratified splits and model evaluation metrics."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.compare import assert_same_rows, run_sql
from tillscore.operators.splits import compute_split_sizes, with_split
from tillscore.queries.evaluation import ROC_AUC_SQL, approx_roc_auc
from tillscore.queries.training import stratified_folds, stratified_split


@settings(database=None)
@given(st.integers(1, 10**12), st.integers(1, 10**12))
def test_split_sizes_are_proportional_and_balanced(safe, risky):
    sizes = np.array(list(compute_split_sizes({0: safe, 1: risky}, 0.2, 3).values()))
    test_size = -(-(safe + risky) // 5)
    assert (
        sizes.sum(axis=1).tolist() == [safe, risky] and sizes[:, 0].sum() == test_size
    )
    assert 2 * abs(int(sizes[0, 0]) * (safe + risky) - test_size * safe) <= safe + risky
    assert (
        np.ptp(sizes[:, 1:], axis=1).max() <= 1
        and np.ptp(sizes[:, 1:].sum(axis=0)) <= 1
    )


@pytest.mark.parametrize(
    ("safe", "risky"), [(0, 0), (1, 0), (2, 1), (7, 3), (70_000, 11)]
)
def test_split_row_counts_match_computed_sizes(spark, safe, risky):
    label_sql = f"CASE WHEN id < {safe} THEN 0 WHEN id < {safe + risky} THEN 1 ELSE nullif(id % 2 * 2, 0) END"
    split = with_split(
        spark.range(safe + risky + 4).selectExpr(
            "id AS customer_id", f"{label_sql} AS is_high_risk"
        )
    )
    sizes_by_label = compute_split_sizes(
        {label: size for label, size in enumerate((safe, risky)) if size}, 0.2, 3
    )
    expected = [
        (label, split_index == 0, split_index - 1 if split_index else None, size)
        for label, sizes in sizes_by_label.items()
        for split_index, size in enumerate(sizes)
        if size
    ]
    assert_same_rows(split.groupBy("is_high_risk", "is_test", "fold").count(), expected)


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    df = spark.range(500).selectExpr(
        "concat('C', id) AS customer_id", "int(id < 150) AS is_high_risk"
    )
    assert_same_rows(with_split(df), with_split(df.repartition(13)))
    assert sorted(with_split(df).collect()) != sorted(with_split(df, seed=7).collect())


def test_folds_and_split_agree_and_ignore_id_order(spark, data_dir):
    split = stratified_split(spark, data_dir).toPandas().sort_values("customer_id")
    folds = stratified_folds(spark, data_dir).toPandas().sort_values("customer_id")
    assert split.is_test.tolist() == folds.fold.isna().tolist()
    assert split.is_test.sum() == math.ceil(len(split) / 5)
    assert all(
        0.1 < decile.mean() < 0.3 for decile in np.array_split(split.is_test.values, 10)
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_approx_roc_auc_bounds_contain_exact_value(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = {row[:4]: row[4] for row in run_sql(ROC_AUC_SQL, folder).fetchall()}
    actual = {row[:4]: row[4:] for row in approx_roc_auc(spark, folder).collect()}
    assert actual.keys() == exact.keys()
    for key, (estimate, low, high) in actual.items():
        if exact[key] is None:
            assert (estimate, low, high) == (None, None, None)
        else:
            assert low <= exact[key] <= high <= low + 0.002
            assert estimate == pytest.approx((low + high) / 2)
