"""Tests for the operators that handle large and skewed tables, checked against brute-force references."""

import random
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.samples import INF, NAN, make_df
from tillscore.operators import quantiles
from tillscore.operators.correlation import pairwise_correlations
from tillscore.operators.joins import (
    BROADCAST_BYTES_KEY,
    GROUP_SIZE_COL,
    fits_broadcast,
    join_group_aggregates,
    join_dimensions,
    filter_matching_keys,
)
from tillscore.operators.ordering import with_running_totals
from tillscore.session import session_settings
from tillscore.sources.scratch import materialize

FRACTIONS = (0.0, 0.1, 0.25, 0.5, 0.75, 1.0)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e300, 1e300) | st.sampled_from([0.0, -0.0, 5e-324, 1.0, 1 + 2e-16]),
        min_size=1,
    )
)
def test_quantiles_are_exact_for_any_doubles(spark, values):
    df = make_df(spark, "x double", [(value,) for value in [*values, None, NAN, -INF]])
    actual = quantiles.compute_exact_quantiles(df, ["x"], FRACTIONS)["x"]
    assert actual == pytest.approx(
        np.quantile(values, FRACTIONS).tolist(), rel=1e-9, abs=1e-300
    )


def test_quantiles_handle_dense_and_tied_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_CELLS_PER_RANGE", 8)
    rng = np.random.default_rng(0)
    columns = {
        "crowded": 1e9 + rng.random(3_000),
        "tied": np.where(rng.random(3_000) < 0.4, 100.5, rng.normal(100, 1, 3_000)),
        "empty": np.full(3_000, NAN),
    }
    actual = quantiles.compute_exact_quantiles(
        spark.createDataFrame(pd.DataFrame(columns)), list(columns), FRACTIONS
    )
    assert actual.pop("empty") == [None] * len(FRACTIONS)
    for name, values in actual.items():
        assert values == pytest.approx(
            np.quantile(columns[name], FRACTIONS).tolist(), rel=1e-15
        )


def test_running_totals_carry_across_range_partitions(spark, as_if_large):
    rng = random.Random(0)
    groups = {
        name: [rng.randrange(5) for _ in range(size)]
        for name, size in (("big", 300), (None, 40), ("one", 1))
    }
    rows = [
        (name, position, weight)
        for name, weights in groups.items()
        for position, weight in enumerate(weights)
    ]
    df = make_df(spark, "name string, place long, weight long", rows).repartition(5)
    actual = with_running_totals(
        df,
        ["name"],
        F.col("place"),
        {"weight": F.col("weight")},
        look_ahead=F.col("weight"),
    )
    expected = [
        (
            name,
            position,
            weight,
            running_total,
            [*weights, None][position + 1],
            sum(weights),
        )
        for name, weights in groups.items()
        for position, (weight, running_total) in enumerate(
            zip(weights, accumulate(weights))
        )
    ]
    assert_same_rows(actual, expected)


def make_skewed_facts(spark):
    return spark.range(0, 60_000, 1, 64).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )


def test_large_dimension_join_spreads_hot_and_null_keys(spark, as_if_large):
    joined = join_dimensions(
        make_skewed_facts(spark),
        {"key": spark.range(30_000).selectExpr("id AS key", "-id AS value")},
    )
    partition_sizes = [
        row[1]
        for row in joined.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("value"))
        .collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 15_000
    assert joined.where("value <=> IF(key < 30000, -key, NULL)").count() == 60_000


def test_fits_broadcast_uses_measured_bytes(spark):
    with session_settings(spark, {BROADCAST_BYTES_KEY: "1000"}):
        assert fits_broadcast(spark.range(10))
        assert not fits_broadcast(spark.range(1_000))
        assert not fits_broadcast(
            spark.range(1).select(F.lit("x" * 2_000).alias("text"))
        )


@pytest.mark.parametrize("budget", ["-1", "1000000"])
def test_filter_matching_keys_returns_each_match_once(spark, budget):
    keys = make_df(spark, "key long", [(7,), (4,), (None,), (-1,)])
    with session_settings(spark, {BROADCAST_BYTES_KEY: budget}):
        assert filter_matching_keys(make_skewed_facts(spark), keys).count() == 20_002
        assert (
            filter_matching_keys(
                make_skewed_facts(spark), keys, with_nulls=True
            ).count()
            == 40_002
        )


def test_correlations_are_stable_with_large_offsets_and_many_batches(spark):
    rng = np.random.default_rng(0)
    signal = np.floor(rng.normal(size=2_000) * 64) / 64
    pdf = pd.DataFrame(
        {"plain": signal + rng.normal(size=2_000), "shifted": signal, "gappy": -signal}
    )
    pdf.loc[:1_499, "gappy"] = NAN
    pdf["constant_beside_gappy"] = np.where(
        pdf.gappy.isna(), rng.normal(size=2_000), 0.1
    )
    expected = pdf.corr()
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}
    ):
        df = spark.createDataFrame(pdf.assign(shifted=signal + 1e9))
        actual = {
            (a, b): (n, r)
            for a, b, n, r in pairwise_correlations(df, df.columns).collect()
        }
    assert actual.pop(("constant_beside_gappy", "gappy")) == (500, None)
    for (a, b), (count, correlation) in actual.items():
        assert count == len(pdf[[a, b]].dropna())
        assert correlation == pytest.approx(expected[a][b], abs=1e-7)


def test_joins_with_known_group_sizes_spread_hot_key_and_preserve_rows(
    spark, as_if_large
):
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, -1, id % 10000) AS key")
    groups = materialize(df.groupBy("key").agg(F.count("*").alias(GROUP_SIZE_COL)))
    salted_join = join_group_aggregates(df, groups, ["key"], ["id"], rows_per_salt=100)
    for joined in (
        salted_join,
        join_dimensions(df, {"key": groups}, sizes={"key": GROUP_SIZE_COL}),
    ):
        partition_sizes = (
            joined.groupBy(F.spark_partition_id())
            .agg(F.count(GROUP_SIZE_COL))
            .collect()
        )
        assert (
            sum(size for _, size in partition_sizes) == 30_000
            and max(size for _, size in partition_sizes) < 6_000
        )


def test_broadcast_size_includes_nested_data(spark):
    def make_nested_df(length):
        return spark.range(10).selectExpr(
            f"array_repeat(struct(id, repeat('x', 100) AS text), {length}) AS nested"
        )

    with session_settings(spark, {BROADCAST_BYTES_KEY: "100000"}):
        assert fits_broadcast(make_nested_df(10)) and not fits_broadcast(
            make_nested_df(100)
        )
