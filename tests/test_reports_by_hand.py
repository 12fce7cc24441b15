"""Tests for reports on a small dataset against hand-computed values. The request bodies are synthetic.

The production model predicts probabilities of 0.125, 0.375, 0.625, 0.875 and 0.5 for the five customers. The staging
model predicts their complements (1 - p).
"""

import math
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows
from tests.samples import DST_GAP_TIME, REGISTRY_COLUMNS, make_arrow_table
from tillscore.queries import exploration, labels, monitoring, scoring
from tillscore.schema import REQUESTS_SCHEMA, TRANSACTIONS_SCHEMA

LOG_7, LOG_5_3 = math.log(7), math.log(5 / 3)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    def make_transaction(customer_id, time, value, channel):
        return {
            "customer_id": customer_id,
            "transaction_start_time": time,
            "txn_value": value,
            "channel_id": channel,
        }

    bodies = [
        '{"features": {"x": 9}}',
        '{"features": {"x": "7"}}',
        '{"features": {"y": 1, "b": "inf"}}',
    ]
    bodies += ['{"features": {"x": 1, "z": 2}}', '{"features": {"x": -1e999}}', "{"]
    tables = {
        "labeled_features": (
            StructType.fromDDL(
                "customer_id long, x double, cat__web double, is_high_risk long"
            ),
            [
                (1, -LOG_7, 1, 0),
                (2, -LOG_5_3, 1, 1),
                (3, LOG_5_3, 1, 0),
                (4, LOG_7, 0, 1),
                (5, None, 1, None),
            ],
        ),
        "model_versions": (
            StructType.fromDDL(REGISTRY_COLUMNS),
            [
                (1, "Production", DST_GAP_TIME, 0.0, [("x", 1.0)]),
                (2, "Staging", DST_GAP_TIME, 0.0, [("x", -1.0)]),
            ],
        ),
        "prediction_requests": (
            REQUESTS_SCHEMA,
            [(i, DST_GAP_TIME, body) for i, body in enumerate(bodies)],
        ),
        "raw_transactions": (
            TRANSACTIONS_SCHEMA,
            [
                make_transaction(1, "2025-01-30 12:00:00", 1.0, "web"),
                make_transaction(1, "2025-03-31", 2.0, "web"),
                make_transaction(2, "2025-01-01", 4.0, "app"),
                make_transaction(3, "never", 8.0, None),
                make_transaction(None, "2025-02-10", 16.0, "web"),
            ],
        ),
    }
    path = tmp_path_factory.mktemp("by_hand")
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), path / f"{name}.parquet")
    return str(path)


def test_registry_backtest(spark, folder):
    metrics = (0.5,) * 5
    expected = [(1, "Production", 4, *metrics, 0.75), (2, "Staging", 4, *metrics, 0.25)]
    assert_same_rows(monitoring.registry_backtest(spark, folder), expected)


def test_score_cutoff_table(spark, folder):
    steps = {
        0: (0, 0, 0.0, None),
        12: (1, 0, 0.25, 0.0),
        37: (2, 1, 0.5, 0.5),
        62: (3, 1, 0.75, 1 / 3),
    }
    steps[87] = (4, 2, 1.0, 0.5)
    expected = [
        (cutoff, *steps[max(step for step in steps if step <= cutoff)])
        for cutoff in range(101)
    ]
    assert_same_rows(monitoring.score_cutoff_table(spark, folder), expected)


def test_score_calibration(spark, folder):
    expected = [
        (10, 1, 0.125, 0.0, 1 / 64),
        (30, 1, 0.375, 1.0, 25 / 64),
        (60, 1, 0.625, 0.0, 25 / 64),
    ]
    assert_same_rows(
        monitoring.score_calibration(spark, folder),
        [*expected, (80, 1, 0.875, 1.0, 1 / 64)],
    )


def test_champion_challenger(spark, folder):
    expected = [
        ("Low", "High", 2, 1, 1, 0.25, 0.75),
        ("High", "Low", 2, 1, 1, 0.75, 0.25),
    ]
    assert_same_rows(
        monitoring.champion_challenger(spark, folder),
        [*expected, ("Low", "Low", 1, 0, 0, 0.5, 0.5)],
    )


def test_segment_audit(spark, folder):
    expected = [("all", 4, 0.5, 1.0, 0.5, 0.5), ("cat__web", 3, 2 / 3, 4 / 3, 0.0, 0.5)]
    assert_same_rows(monitoring.segment_audit(spark, folder), expected)


def test_score_reasons(spark, folder):
    assert_same_rows(
        monitoring.score_reasons(spark, folder),
        [(3, 1, "x", LOG_5_3), (4, 1, "x", LOG_7)],
    )


def test_request_drift(spark, folder):
    # Five bins have one training value each and a sixth has both accepted requests. Counts are smoothed by adding 0.5.
    proportions = [(0.5 / 5, 1.5 / 8)] * 5 + [(2.5 / 5, 0.5 / 8)]
    psi = sum(
        (live - baseline) * math.log(live / baseline) for live, baseline in proportions
    )
    assert_same_rows(monitoring.request_drift(spark, folder), [("x", 0.0, 8.0, psi)])


def test_validate_requests(spark, folder):
    expected = [
        (2, "missing", "x", "b,y", "b"),
        (3, "unknown", None, "z", None),
        (4, "not_finite", None, None, "x"),
    ]
    assert_same_rows(
        scoring.validate_requests(spark, folder),
        [*expected, (5, "malformed", None, None, None)],
    )


def test_rfm_monthly_history(spark, folder):
    february = datetime(2025, 2, 1)
    april = datetime(2025, 4, 1)
    customer_1_rows = [(february, 1, 1, math.log(2), 1), (april, 1, 2, math.log(4), 1)]
    customer_2_rows = [
        (february, 2, 1, math.log(5), 31),
        (april, 2, 1, math.log(5), 90),
    ]
    assert_same_rows(
        labels.rfm_monthly_history(spark, folder), customer_1_rows + customer_2_rows
    )


def test_value_counts(spark, folder):
    expected = [("channel_id", "web", 3, 0.75), ("channel_id", "app", 1, 0.25)]
    assert_same_rows(exploration.value_counts(spark, folder), expected)


def test_volume_check(spark, folder):
    assert_same_rows(exploration.volume_check(spark, folder), [(5, 16, 3, 1, True)])
