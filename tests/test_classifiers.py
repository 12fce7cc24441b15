"""Test fitted models against exact reference solutions, brute-force Shapley values and held-out baselines."""

import logging
import math
import re
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.compare import assert_same_rows, run_sql
from tests.samples import make_df
from tillscore.errors import UnusableDataError
from tillscore.models.base import build_training_set
from tillscore.models.explanations import explain_scores
from tillscore.models.logistic import (
    LogisticModel,
    fit_logistic,
    with_sparse_logistic_probability,
)
from tillscore.models.trees import (
    BOOSTED,
    FOREST,
    BatchedForest,
    TruncatedBoostedModel,
    fit_trees,
)
from tillscore.operators.preprocessing import Preprocessor
from tillscore.operators.sparse_preprocessing import SparsePreprocessor
from tillscore.operators.splits import with_split
from tillscore.queries import training
from tillscore.queries.labels import rfm_sql
from tillscore.queries.shared import with_timestamp_sql
from tillscore.sources.tables import load_table


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_features(data_dir, result) -> pd.DataFrame:
    df = pd.read_parquet(f"{data_dir}/labeled_features.parquet").set_index(
        "customer_id"
    )
    return (
        df.loc[result.customer_id].drop(columns="is_high_risk").reset_index(drop=True)
    )


def reference_probabilities(features, result) -> np.ndarray:
    weights = brute_force.fit_logistic_regression(
        features[~result.is_test], result.is_high_risk[~result.is_test]
    )
    return brute_force.sigmoid(brute_force.with_intercept(features) @ weights)


def test_logistic_model_matches_reference_fit_on_training_rows(spark, folder):
    result = training.logistic_regression(spark, folder).toPandas()
    features = load_features(folder, result)
    assert result.probability.values == pytest.approx(
        reference_probabilities(features, result), abs=1e-5
    )
    assert (result.prediction == (result.probability > 0.5)).all()


def test_coefficients_match_reference_at_each_regularisation_strength(spark, folder):
    df = pd.read_parquet(f"{folder}/labeled_features.parquet").query(
        "is_high_risk in (0, 1)"
    )
    features = df.drop(columns=["customer_id", "is_high_risk"])
    result = (
        training.logistic_coefficients(spark, folder)
        .toPandas()
        .set_index(["c", "term"])
    )
    assert result.odds_ratio.values == pytest.approx(np.exp(result.coefficient.values))
    for c in (0.1, 1.0, 10.0):
        coefficients = result.loc[c].coefficient[["intercept", *features]].values
        assert coefficients == pytest.approx(
            brute_force.fit_logistic_regression(features, df.is_high_risk, c), abs=1e-4
        )


def test_reduced_model_excludes_leaking_features(spark, folder, caplog):
    with caplog.at_level(logging.INFO, "tillscore"):
        result = training.leak_free_training(spark, folder).toPandas()
    features = load_features(folder, result)
    reduced_features = features.drop(
        columns=list(training.LEAKING_FEATURES), errors="ignore"
    )
    assert result.probability_all.values == pytest.approx(
        reference_probabilities(features, result), abs=1e-5
    )
    assert result.probability_reduced.values == pytest.approx(
        reference_probabilities(reduced_features, result), abs=1e-5
    )
    logged_auc = float(re.search(r"reduced inputs: (\S+)", caplog.text)[1])
    test_df = result[result.is_test]
    assert logged_auc == pytest.approx(
        brute_force.pairwise_auc(test_df.is_high_risk, test_df.probability_reduced)
    )


def test_woe_scorecard_matches_reference(spark, folder, tmp_path):
    result = training.woe_logistic_model(spark, folder, str(tmp_path)).toPandas()
    train_mask, woe_features = ~result.is_test, {}
    for name, values in load_features(folder, result).items():
        finite_values = np.sort(values[train_mask & np.isfinite(values)])
        edges = np.unique(
            [
                finite_values[math.ceil(k * len(finite_values) / 10) - 1]
                for k in range(1, 10)
                if len(finite_values)
            ]
        )
        bin_ids = pd.Series(
            np.where(np.isfinite(values), np.searchsorted(edges, values), -1)
        )
        counts = pd.crosstab(bin_ids[train_mask], result.is_high_risk[train_mask]) + 0.5
        good_dist = counts[0] / counts[0].sum()
        bad_dist = counts[1] / counts[1].sum()
        if ((good_dist - bad_dist) * np.log(good_dist / bad_dist)).sum() > 0.02:
            woe_features[name] = bin_ids.map(np.log(good_dist / bad_dist)).fillna(0)
    assert set(result.features_used) == {len(woe_features)}
    assert result.probability.values == pytest.approx(
        reference_probabilities(pd.DataFrame(woe_features), result), abs=1e-5
    )
    assert set(pd.read_parquet(tmp_path).feature) == {"intercept", *woe_features}


def test_logistic_fit_converges_on_separable_and_poorly_scaled_data(spark):
    rows = [
        (n, int(n >= 50), float(n), 1e9 if n == 0 else n % 3, 1e6 + n % 7)
        for n in range(100)
    ]
    df = make_df(
        spark, "customer_id long, is_high_risk long, a double, b double, c double", rows
    )
    training_set = build_training_set(df, ["a", "b", "c"])
    model = fit_logistic(training_set, c=10)
    design_matrix = brute_force.with_intercept([row[2:] for row in rows])
    weights = [0.0, *model.weights.values()]
    residuals = brute_force.sigmoid(model.intercept + design_matrix @ weights) - [
        row[1] for row in rows
    ]
    assert (10 * design_matrix.T @ residuals + weights) / np.abs(design_matrix).max(
        axis=0
    ) == pytest.approx(0, abs=1e-6)


def test_sparse_logistic_model_matches_dense_reference(spark):
    columns = ["id AS customer_id", "hash(id) % 9 AS x", "string(id % 7) AS level"]
    df = spark.range(0, 200, 1, 1).selectExpr(
        *columns, "int(id % 7 > id % 5) AS is_high_risk"
    )
    features = df.drop("is_high_risk")
    dense_features = (
        Preprocessor.fit(features, impute=False)
        .transform(features)
        .toPandas()
        .drop(columns="customer_id")
    )
    vectors = SparsePreprocessor.fit(features, impute=False).as_vectors(
        df, ["customer_id", "is_high_risk"]
    )
    result = (
        with_sparse_logistic_probability(vectors, vectors)
        .drop("features")
        .orderBy("customer_id")
        .toPandas()
    )
    assert result.probability.values == pytest.approx(
        reference_probabilities(dense_features, result.assign(is_test=False)), abs=1e-3
    )


def test_overflowing_features_raise_unusable_data_error(spark):
    df = make_df(
        spark,
        "customer_id long, is_high_risk long, a double",
        [(1, 0, 1e300), (2, 1, 0.0)],
    )
    training_set = build_training_set(df, ["a"])
    with pytest.raises(UnusableDataError, match="too large"):
        fit_logistic(training_set)


def test_probability_saturates_for_extreme_inputs(spark):
    df = make_df(
        spark, "a double, b double", [(1e308, 1e308), (-1e308, -1e308), (0.0, None)]
    )
    scored_df = LogisticModel(0.0, {"a": 30.0, "b": -20.0}).predict(df)
    assert [row.probability for row in scored_df.collect()] == [1.0, 0.0, 0.5]


@pytest.mark.parametrize(
    ("query", "slack"), [(training.random_forest, 0.02), (training.boosted_trees, 0.05)]
)
def test_tree_models_generalise_to_held_out_customers(spark, data_dir, query, slack):
    result = query(spark, data_dir).toPandas()
    result["recency"] = load_features(data_dir, result).recency
    test_df = result[result.is_test]
    train_df = result[~result.is_test]
    baseline_auc = brute_force.pairwise_auc(test_df.is_high_risk, test_df.recency)
    assert (
        brute_force.pairwise_auc(test_df.is_high_risk, test_df.probability)
        >= baseline_auc - 0.02
    )
    assert train_df.probability.mean() == pytest.approx(
        train_df.is_high_risk.mean(), abs=slack
    )


def test_truncated_boosted_model_matches_model_with_fewer_trees(spark, awkward_dir):
    df = load_table(spark, awkward_dir, "labeled_features")
    training_set = build_training_set(
        with_split(df), ["recency", "monetary", "num__absent"]
    )
    larger_model, smaller_model = (
        fit_trees(training_set, BOOSTED, num_trees, 3) for num_trees in (5, 3)
    )
    assert_same_rows(
        TruncatedBoostedModel(larger_model, 3).predict(df),
        smaller_model.predict(df),
        tolerance=1e-15,
    )


@pytest.mark.parametrize("depth", [0, 6])
def test_batched_forest_predictions_match_unbatched_exactly(spark, awkward_dir, depth):
    df = load_table(spark, awkward_dir, "labeled_features")
    model = fit_trees(
        build_training_set(with_split(df), ["recency", "monetary", "num__amount_sum"]),
        FOREST,
        7,
        depth,
    )
    # Adding 0.5 to recency puts values exactly on the split thresholds.
    input_df = df.union(df.withColumn("recency", df.recency + 0.5)).drop("monetary")
    assert_same_rows(
        BatchedForest(model).predict(input_df), model.predict(input_df), tolerance=0
    )


@pytest.mark.parametrize(("min_leaf_rows", "nodes"), [(None, 3), (6, 1)])
def test_boosted_trees_split_small_dataset_unless_limited_by_min_leaf_rows(
    spark, min_leaf_rows, nodes
):
    df = spark.range(10).selectExpr(
        "id AS customer_id", "id AS x", "int(id > 4) AS is_high_risk"
    )
    model = fit_trees(
        build_training_set(df, ["x"]), BOOSTED, 1, 1, min_leaf_rows=min_leaf_rows
    )
    assert model.ensemble.totalNumNodes == nodes


def test_contributions_are_shapley_values(spark):
    # Features are independent on a full grid, so averaging over it equals weighting tree branches by sample count.
    grid = pd.DataFrame(
        np.indices((6, 6, 6)).reshape(3, -1).T.astype(float), columns=["a", "b", "c"]
    )
    grid = grid.assign(
        customer_id=grid.index,
        is_high_risk=(grid.a * grid.b + 2 * grid.c > 11).astype(int),
    )
    df = spark.createDataFrame(grid)
    training_set = build_training_set(df, ["a", "b", "c"])
    model = fit_trees(training_set, BOOSTED, 4, 3)
    probability = (
        model.predict(df).toPandas().set_index("customer_id").probability.sort_index()
    )
    log_odds = np.log(probability / (1 - probability))

    def coalition_value(coalition):
        return (
            log_odds.groupby([grid[name] for name in coalition]).transform("mean")
            if coalition
            else log_odds.mean()
        )

    explanations = (
        explain_scores(df, model)
        .toPandas()
        .set_index(["feature", "customer_id"])
        .sort_index()
    )
    assert explanations.base_log_odds.values == pytest.approx(log_odds.mean())
    for name in "abc":
        coalitions = [order[: order.index(name)] for order in permutations("abc")]
        marginal_contributions = [
            coalition_value([*coalition, name]) - coalition_value(coalition)
            for coalition in coalitions
        ]
        assert explanations.contribution[name].values == pytest.approx(
            np.mean(marginal_contributions, axis=0), abs=1e-9
        )


def test_contributions_reconstruct_each_customer_score(spark, awkward_dir):
    by_customer = (
        training.tree_score_explanations(spark, awkward_dir)
        .toPandas()
        .groupby("customer_id")
    )
    assert by_customer.size().tolist() == [8] * 90
    reconstructed = brute_force.sigmoid(
        by_customer.contribution.sum() + by_customer.base_log_odds.first()
    )
    assert reconstructed.values == pytest.approx(
        by_customer.probability.first().values, abs=1e-9
    )


def test_out_of_time_features_use_only_data_before_cutoff(spark, folder):
    result = (
        training.out_of_time_training(spark, folder)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    cutoff_sql = f"(SELECT max(ts) - INTERVAL 89 DAY FROM ({with_timestamp_sql('raw_transactions')}))"
    pre_cutoff_sql = f"(SELECT * EXCLUDE (ts) FROM ({with_timestamp_sql('raw_transactions')}) WHERE ts < {cutoff_sql})"
    expected = (
        run_sql(rfm_sql(pre_cutoff_sql, cutoff_sql), folder)
        .df()
        .set_index("customer_id")
        .sort_index()
    )
    expected = expected[
        expected.index.isin(
            run_sql(rfm_sql("raw_transactions"), folder).df().dropna().customer_id
        )
    ]
    assert result.index.tolist() == expected.index.tolist()
    assert result.cutoff_recency.tolist() == expected.recency.tolist()
    assert result.cutoff_frequency.tolist() == expected.frequency.tolist()
    assert result.is_test.sum() == math.ceil(len(result) / 5)
    if len(result) >= 500:
        test_df = result[result.is_test]
        baseline_auc = brute_force.pairwise_auc(
            test_df.is_high_risk, test_df.cutoff_recency
        )
        assert (
            brute_force.pairwise_auc(test_df.is_high_risk, test_df.probability)
            >= baseline_auc - 0.03
        )


def test_grid_search_cross_validates_on_shared_folds(spark, data_dir):
    trials = (
        training.grid_search(spark, data_dir)
        .toPandas()
        .set_index("candidate")
        .sort_index()
    )
    folds = training.stratified_folds(spark, data_dir).toPandas()
    features = load_features(data_dir, folds)
    assert trials.model_type.tolist() == ["logistic"] * 3 + [FOREST] * 4 + [BOOSTED] * 4
    assert trials.cv_score.values == pytest.approx(
        trials.filter(like="auc_fold").mean(axis=1).values
    )
    assert trials.index[trials.is_best].tolist() == sorted(
        trials.groupby("model_type").cv_score.idxmax()
    )
    assert (
        trials.cv_score.min()
        >= brute_force.pairwise_auc(folds.is_high_risk, features.recency) - 0.03
    )

    train_mask = folds.fold.isin([0, 2])
    validation_mask = folds.fold == 1
    weights = brute_force.fit_logistic_regression(
        features[train_mask], folds.is_high_risk[train_mask], c=0.1
    )
    margins = brute_force.with_intercept(features[validation_mask]) @ weights
    assert trials.auc_fold_1[1] == pytest.approx(
        brute_force.pairwise_auc(folds.is_high_risk[validation_mask], margins), abs=1e-4
    )
