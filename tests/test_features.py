"""Tests for customer profiles, RFM metrics and preprocessing against hand-computed results."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel

from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.samples import INF, NAN, make_df
from tillscore.errors import UnusableDataError
from tillscore.models.logistic import with_sparse_logistic_probability
from tillscore.models.stages import (
    CalendarFeatureExtractor,
    CustomerProfiler,
    FeatureEncoder,
    VarianceFilter,
)
from tillscore.operators import favourites
from tillscore.operators.encoding import SparseOneHot
from tillscore.operators.imputation import compute_medians, modes
from tillscore.operators.preprocessing import Preprocessor
from tillscore.operators.profiles import (
    build_customer_profiles,
    drop_unused_columns,
    with_calendar_features,
)
from tillscore.operators.quality import estimate_cardinality, validate_timestamps
from tillscore.operators.rfm import compute_customer_rfm
from tillscore.operators.selection import (
    compute_feature_variances,
    keep_selected_features,
)
from tillscore.operators.sparse_preprocessing import SparsePreprocessor
from tillscore.queries.evidence import approx_woe_bins
from tillscore.queries.exploration import approx_level_counts
from tillscore.queries.features import (
    CUSTOMER_MODES_SQL,
    PROFILES_SQL,
    customer_modes,
    customer_profile,
)
from tillscore.queries.preprocessing import approx_median_impute, variance_select
from tillscore.sources.scratch import materialize


@pytest.fixture(scope="module")
def transactions(spark):
    schema = """customer_id long, transaction_start_time string, amount double, txn_value double, fraud_result long,
                 product_category string, channel_id string, country_code long, pricing_strategy long,
                 product_id string, provider_id string"""
    rows = [
        (2, "2023-01-01 23:00:00", 100.0, 100.0, 0, "tv", "web", 256, 2, "P1", "V1"),
        (
            2,
            "2023-01-03 01:00:00",
            -50.0,
            50.0,
            1,
            "airtime",
            "app",
            256,
            10,
            "P1",
            "V2",
        ),
        (1, "2023-01-01 23:00:00", 10.0, 10.0, 0, None, "web", 256, 2, "P2", "V1"),
        (3, "2022-12-31 12:00:00", 0.0, 0.0, 0, "airtime", None, 256, 4, "P1", "V1"),
        (3, None, None, None, 0, "tv", None, 256, 4, "P3", None),
        (None, "2023-01-02 08:00:00", 5.0, 5.0, 0, None, "web", 256, 2, "P1", "V2"),
    ]
    return make_df(spark, schema, rows)


def test_calendar_features_replace_timestamp_column(spark):
    calendar_df = with_calendar_features(
        make_df(spark, "transaction_start_time string", [("2023-01-01 12:00:00",)])
    )
    assert calendar_df.columns == [
        "transaction_hour",
        "transaction_day",
        "transaction_month",
        "transaction_year",
    ]
    assert tuple(calendar_df.first()) == (12, 1, 1, 2023)


def test_profiles_aggregate_available_columns(spark):
    schema = (
        "customer_id long, amount long, transaction_start_time string, batch_id long"
    )
    df = drop_unused_columns(
        make_df(spark, schema, [(1, 10, "2023-01-01", 5), (1, 20, "2023-01-02", 5)])
    )
    profile = build_customer_profiles(df).first()
    assert "batch_id" not in df.columns
    assert (profile.customer_id, profile.amount_sum, profile.amount_mean) == (1, 30, 15)
    assert profile.transaction_hour_mean == 0


def test_profiles_handle_refunds_ties_nulls_and_missing_customer_ids(transactions):
    profiles = (
        build_customer_profiles(transactions)
        .orderBy("customer_id")
        .toPandas()
        .to_dict("list")
    )
    assert profiles["customer_id"] == [1, 2, 3]
    assert profiles["amount_sum"] == [10, 50, 0]
    assert profiles["amount_std"] == pytest.approx([0, 106.066017, 0])
    assert profiles["amount_count"] == [1, 2, 1]
    assert profiles["log_amount_sum"] == pytest.approx([2.397895, 8.546946, 0])
    assert profiles["transaction_hour_mean"] == [23, 12, 12]
    assert profiles["product_id_mean_freq"] == [1, 4, 2.5]
    assert profiles["provider_id_mean_freq"] == [3, 2.5, 3]
    assert profiles["channel_id"] == ["web", "app", "0"]
    assert profiles["pricing_strategy"] == [2, 2, 4]


def test_modes_match_sql_when_cardinality_exceeds_max_counters(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(favourites, "MAX_COUNTERS", 3)
    assert_matches_sql(customer_profile(spark, awkward_dir), PROFILES_SQL, awkward_dir)
    assert_matches_sql(
        customer_modes(spark, awkward_dir), CUSTOMER_MODES_SQL, awkward_dir
    )


def test_recency_counts_elapsed_days_not_calendar_days(transactions):
    rfm_df = compute_customer_rfm(transactions).select(
        "customer_id", "recency", "frequency", "monetary", "snapshot"
    )
    snapshot = datetime(2023, 1, 4, 1)
    expected = [(1, 2, 1, math.log(11)), (2, 1, 2, math.log(151)), (3, 3, 1, 0.0)]
    assert_same_rows(rfm_df, [(*row, snapshot) for row in expected])
    assert_same_rows(
        compute_customer_rfm(transactions, datetime(2023, 1, 3)).select("recency"),
        [(1,), (-1,), (2,)],
    )


def test_timestamp_validation_reports_invalid_value(spark, transactions):
    validate_timestamps(transactions)
    with pytest.raises(UnusableDataError, match="'2025-02-30'"):
        validate_timestamps(
            make_df(
                spark,
                "transaction_start_time string",
                [("2025-02-28",), ("2025-02-30",)],
            )
        )


def test_median_and_mode_fill_values(spark):
    rows = [
        (1.0, "b"),
        (2.0, "a"),
        (3.0, "b"),
        (10.0, "a"),
        (None, None),
        (NAN, None),
        (INF, None),
    ]
    df = make_df(
        spark, "x double, level string, no_number double, no_level string", rows
    )
    assert compute_medians(df, ["x", "no_number"]) == {"x": 2.5, "no_number": None}
    assert modes(df, ["level", "no_level"]) == {"level": "a", "no_level": "unknown"}


def test_preprocessor_transforms_columns_by_type(spark, tmp_path):
    schema = "customer_id string, code long, flat double, empty double, level string, flag boolean"
    train_rows = [
        ("x", 1, 0.1, None, "a", True),
        ("y", 2, 0.1, None, "b", True),
        ("z", 3, 0.1, None, "B", False),
    ]
    Preprocessor.fit(make_df(spark, schema, train_rows)).save(
        spark, str(tmp_path / "fitted.json")
    )

    test_df = make_df(
        spark,
        schema,
        [("n", 3, 0.1, 1.0, "b", None), ("m", None, 2.1, 1.0, "unseen", True)],
    )
    features_df = Preprocessor.load(spark, str(tmp_path / "fitted.json")).transform(
        test_df
    )
    assert (
        features_df.columns
        == "num__code num__flat cat__level_a cat__level_b remainder__flag customer_id".split()
    )
    assert_same_rows(
        features_df,
        [(math.sqrt(1.5), 0.0, 0.0, 1.0, None, "n"), (0.0, 2.0, 0.0, 0.0, True, "m")],
    )


def test_rare_categories_are_not_collected_to_driver(spark):
    df = spark.range(3_000).selectExpr(
        "id AS customer_id", "IF(id < 1000, 'common', string(id)) AS level"
    )
    assert Preprocessor.fit(df, min_variance=0.02).features == ["cat__level_common"]
    encoded_df = SparseOneHot.fit(df, ["level"]).transform(df, ["customer_id"])
    expected_position_sql = (
        "nullif(IF(customer_id < 1000, 2000, customer_id - 1000), 0)"
    )
    assert (
        encoded_df.where(
            f"width = 2000 AND position <=> {expected_position_sql}"
        ).count()
        == 3_000
    )


def test_sparse_preprocessor_handles_high_cardinality(spark, tmp_path):
    df = spark.range(20_000).selectExpr(
        "id AS customer_id", "id % 2 AS odd", "format_string('%05d', id) AS level"
    )
    SparsePreprocessor.fit(df).save(str(tmp_path))
    preprocessor = SparsePreprocessor.load(spark, str(tmp_path))
    sample_df = df.where("customer_id IN (0, 1, 19999)")

    long_df = preprocessor.as_rows(sample_df)
    expected = [(0, "num__odd", -1.0), (1, "num__odd", 1.0), (19_999, "num__odd", 1.0)]
    expected += [(1, "cat__level_00001", 1.0), (19_999, "cat__level_19999", 1.0)]
    assert long_df.count() == 3 * 20_000
    assert_same_rows(long_df.where("value <> 0"), expected)

    selected_df = preprocessor.for_features(
        ["cat__level_19999", "cat__level_00000", "retired"]
    ).transform(sample_df)
    assert selected_df.columns == ["cat__level_19999", "customer_id"]
    assert_same_rows(selected_df, [(0.0, 0), (0.0, 1), (1.0, 19_999)])

    vectors_df = materialize(
        preprocessor.as_vectors(df, ["customer_id", "odd"]).withColumnRenamed(
            "odd", "is_high_risk"
        )
    )
    vector = vectors_df.where("customer_id = 19999").first().features
    assert (vector.size, list(vector.indices), list(vector.values)) == (
        20_000,
        [0, 19_999],
        pytest.approx([1, 1]),
    )
    scored_df = with_sparse_logistic_probability(
        vectors_df, vectors_df.where("customer_id < 15000")
    )
    assert scored_df.where("(probability > 0.5) <> (is_high_risk = 1)").count() == 0


@pytest.mark.parametrize(
    ("threshold", "kept"), [(0.9, ["x", "customer_id"]), (1.0, ["customer_id"])]
)
def test_variance_threshold_is_exclusive(spark, threshold, kept):
    df = make_df(spark, "customer_id long, x double", [(7, 1.0), (8, 2.0), (9, 3.0)])
    assert (
        keep_selected_features(
            df, compute_feature_variances(df, ["x"], threshold)
        ).columns
        == kept
    )


def test_reloaded_pipeline_matches_fitted_pipeline(transactions, tmp_path):
    stages = [
        CalendarFeatureExtractor(),
        CustomerProfiler(),
        FeatureEncoder(),
        VarianceFilter(),
    ]
    pipeline_model = Pipeline(stages=stages).fit(transactions)
    pipeline_model.save(str(tmp_path / "stages"))
    df = PipelineModel.load(str(tmp_path / "stages")).transform(transactions)
    assert df.columns[0] == "num__amount_sum" and df.columns[-2:] == [
        "cat__channel_id_web",
        "customer_id",
    ]
    assert "num__country_code" not in df.columns
    assert_same_rows(df, pipeline_model.transform(transactions))


def test_variance_selection_writes_selected_columns(spark, awkward_dir, tmp_path):
    variance_select(spark, awkward_dir, str(tmp_path))
    output = pd.read_parquet(tmp_path)
    assert list(output) == [
        "num__amount_sum",
        "cat__channel_id_web",
        "monetary",
        "frequency",
        "recency",
        "customer_id",
    ]
    assert len(output) == 90


def test_approx_medians_are_observed_values_within_rank_tolerance(
    spark, data_dir, tmp_path
):
    report = approx_median_impute(spark, data_dir, str(tmp_path)).collect()
    expected = pd.read_parquet(f"{data_dir}/raw_transactions.parquet")
    actual = pd.read_parquet(tmp_path)
    for column, finite_count, imputed_count, fill_value in report:
        finite_values = expected[column][np.isfinite(expected[column])]
        assert (finite_count, imputed_count) == (
            len(finite_values),
            len(expected) - len(finite_values),
        )
        assert fill_value in finite_values.values
        assert (
            min(
                (finite_values <= fill_value).mean(),
                (finite_values >= fill_value).mean(),
            )
            >= 0.499
        )
        expected[column] = expected[column].where(
            np.isfinite(expected[column]), fill_value
        )
    assert_same_rows(
        actual.itertuples(index=False), expected.itertuples(index=False), tolerance=0
    )


def test_approx_woe_bins_have_edges_near_deciles_and_exact_counts(spark, data_dir):
    labeled = pd.read_parquet(f"{data_dir}/labeled_features.parquet").dropna(
        subset="is_high_risk"
    )
    for feature, bins in approx_woe_bins(spark, data_dir).toPandas().groupby("feature"):
        values = labeled[feature].dropna()
        edges = np.sort(pd.concat([bins.lower_edge, bins.upper_edge]).dropna().unique())
        for quantile in np.arange(1, 10) / 10:
            assert any(
                (values < edge).mean() - 0.001
                <= quantile
                <= (values <= edge).mean() + 0.001
                for edge in edges
            )
        bin_indices = np.where(
            labeled[feature].isna(), -1, np.searchsorted(edges, labeled[feature])
        )
        assert np.array_equal(
            bins.sort_values("bin")[["good", "bad"]],
            pd.crosstab(bin_indices, labeled.is_high_risk),
        )


def test_cardinality_estimates_are_within_tolerance(spark, data_dir):
    for column, non_null_count, approx_distinct in approx_level_counts(
        spark, data_dir
    ).collect():
        counts = run_sql(
            f"SELECT count({column}), count(DISTINCT {column}) FROM raw_transactions",
            data_dir,
        )
        expected_count, exact_distinct = counts.fetchall()[0]
        assert non_null_count == expected_count and approx_distinct == pytest.approx(
            exact_distinct, rel=0.02
        )
    df = make_df(
        spark, "text string, nothing long", [("",), ("a",), ("A",), ("a",), (None,)]
    )
    assert_same_rows(
        estimate_cardinality(df, df.columns), [("text", 4, 3), ("nothing", 0, 0)]
    )
