"""Tests that physical plans include or avoid specific operators so that queries scale to large tables."""

import re

import pytest

from tillscore.operators.requests import build_responses
from tillscore.operators.scoring import compute_customer_scores
from tillscore.queries import (
    evaluation,
    evidence,
    exploration,
    features,
    ingestion,
    labels,
    monitoring,
    training,
)
from tillscore.queries.preprocessing import standard_scale
from tillscore.queries.scoring import parse_request_features, validate_requests
from tillscore.queries.shared import open_registry
from tillscore.sources.tables import load_table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query",
    [
        features.temporal_features,
        ingestion.quarantine_csv_lines,
        standard_scale,
        training.stratified_folds,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, small_dir, plan_of, query
):
    assert not re.search("Exchange|Python|Arrow", plan_of(query(spark, small_dir)))


def test_table_scoring_is_a_projection(spark, small_dir, plan_of):
    version = open_registry(spark, small_dir).load_serving()
    df = compute_customer_scores(
        load_table(spark, small_dir, "labeled_features"), version
    ).filter("credit_score > 50")
    plan = plan_of(df)
    assert not re.search("Exchange|Python|Arrow", plan) and plan.count("EXP(") == 1


@pytest.mark.parametrize("query", [features.customer_profile, labels.rfm_at_snapshot])
def test_transactions_are_partially_aggregated_before_single_shuffle(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert (
        plan.count("hashpartitioning") == 1
        and "partial_sum" in plan
        and "Window" not in plan
    )
    assert "IsNotNull(customer_id)" in plan and "batch_id" not in plan


def test_requests_are_decoded_once_without_python_udfs(spark, small_dir, plan_of):
    model = open_registry(spark, small_dir).load_serving().model
    scored_df = build_responses(
        load_table(spark, small_dir, "prediction_requests"), model
    ).filter("credit_score > 50")
    for df in (
        scored_df,
        validate_requests(spark, small_dir),
        parse_request_features(spark, small_dir),
    ):
        plan = plan_of(df)
        assert (
            not re.search("Exchange|Python|Arrow", plan)
            and plan.count("transform_values(") == 1
        )


@pytest.mark.parametrize(
    "query",
    [
        features.frequency_encode,
        exploration.value_counts,
        labels.rfm,
        labels.rfm_monthly_history,
        evidence.woe_encode,
        evaluation.roc_curve,
        monitoring.registry_backtest,
        monitoring.score_cutoff_table,
    ],
)
def test_plans_avoid_cartesian_and_nested_loop_joins(
    spark, small_dir, as_if_large, plan_of, query
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", plan_of(query(spark, small_dir))
    )
