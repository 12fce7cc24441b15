"""Test observed default labels and the validation of proxy labels and scores against them."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.samples import NAN, REPAYMENT_COLUMNS, make_df
from tillscore.cli import main
from tillscore.operators.defaults import (
    backtest_by_loan_month,
    compare_proxy_to_defaults,
)
from tillscore.operators.portfolio import compute_roll_rates, compute_vintage_curves
from tillscore.plans.defaults import run_default_label_job
from tillscore.queries.defaults import (
    DEFAULT_LABELS_SQL,
    REPORTING_TIME,
    proxy_default_validation,
)
from tillscore.queries.labels import label_job


def before_reporting_time(days: int | None, seconds: int = 0):
    return None if days is None else REPORTING_TIME - timedelta(days, seconds)


def test_default_labels_at_90_days_past_due_boundary(spark, tmp_path):
    instalments = [
        (1, before_reporting_time(100), 5.0, before_reporting_time(10)),
        (2, before_reporting_time(100), 5.0, before_reporting_time(10, 1)),
        (3, before_reporting_time(90), 7.0, None),
        (4, before_reporting_time(90, -1), -2.0, before_reporting_time(0)),
        (5, before_reporting_time(90), 5.0, before_reporting_time(95)),
        (5, before_reporting_time(3), NAN, before_reporting_time(-1)),
        (6, before_reporting_time(0), 5.0, None),
        (7, None, 5.0, None),
        (None, before_reporting_time(200), 5.0, None),
    ]
    rows = [
        (instalment_id, 1, customer_id, None, *rest)
        for instalment_id, (customer_id, *rest) in enumerate(instalments)
    ]
    make_df(spark, REPAYMENT_COLUMNS, rows + rows[2:]).write.parquet(
        repayments_path := str(tmp_path / "ledger")
    )
    result = run_default_label_job(
        spark, repayments_path, str(tmp_path / "labels"), REPORTING_TIME
    )
    expected = [
        (1, 1, 90, 0.0, 1),
        (2, 1, 89, 0.0, 0),
        (3, 1, 90, 7.0, 1),
        (4, 1, 89, -2.0, None),
        (5, 2, 3, 0.0, 0),
    ]
    assert_same_rows(result.table, expected)
    assert (result.default_rate, result.incomplete_instalments) == (0.5, 2)

    backdated_args = [
        "--reporting-time",
        str(before_reporting_time(99)),
        "--output",
        str(tmp_path / "labels"),
    ]
    assert main(["defaults", "--repayments", repayments_path, *backdated_args]) == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "labels")),
        [(1, 1, 1, 5.0, None), (2, 1, 1, 5.0, None)],
    )


def test_proxy_report_uses_label_job_output(spark, data_dir):
    proxy_labels = dict(
        label_job(spark, data_dir).select("customer_id", "is_high_risk").collect()
    )
    customer_counts = Counter()
    default_counts = Counter()
    for customer_id, *_, is_default in run_sql(DEFAULT_LABELS_SQL, data_dir).fetchall():
        group = {1: "high", 0: "low", None: "unlabelled"}[proxy_labels.get(customer_id)]
        customer_counts[group] += is_default is not None
        default_counts[group] += is_default == 1
    default_rates = {
        name: default_counts[name] / customer_counts[name] for name in customer_counts
    }
    overall_rate = default_counts.total() / customer_counts.total()
    expected = [
        (
            name,
            customer_counts[name],
            default_counts[name],
            rate,
            default_counts[name] / default_counts.total(),
            rate / overall_rate,
        )
        for name, rate in default_rates.items()
    ]
    assert_same_rows(proxy_default_validation(spark, data_dir), expected)


@pytest.mark.parametrize("borrowers", [[], [(1, 0)]])
def test_proxy_report_always_has_three_rows(spark, borrowers):
    labels = make_df(spark, "customer_id long, is_high_risk long", [(1, 1), (2, 0)])
    report = compare_proxy_to_defaults(
        make_df(spark, "customer_id long, is_default long", borrowers), labels
    )
    high_risk_row = ("high", len(borrowers), 0, 0.0 if borrowers else None, None, None)
    assert_same_rows(
        report,
        [
            high_risk_row,
            *((name, 0, 0, None, None, None) for name in ("low", "unlabelled")),
        ],
    )


def test_backtest_computes_borrower_outcomes_per_loan_month(spark):
    january = REPORTING_TIME.replace(month=1)
    march = REPORTING_TIME.replace(month=3)
    loans = [(1, january, None), (2, january, 100), (3, january, 100)]
    loans += [(1, march, 100), (9, march, None), (2, None, None)]
    rows = [
        (
            n,
            n,
            customer_id,
            opened_at,
            before_reporting_time(100),
            1.0,
            before_reporting_time(paid_days_ago),
        )
        for n, (customer_id, opened_at, paid_days_ago) in enumerate(loans)
    ]
    scores_schema = "customer_id long, risk_probability double, credit_score long, risk_category string"
    scores = make_df(
        spark,
        scores_schema,
        [(1, 0.401, 40, "Low"), (2, 0.409, 40, "Low"), (3, 0.69, 69, "High")],
    )
    expected = [(january, 3, 1, 2, 1, 0.5, 0.25), (march, 1, 0, 1, 0, 0.401, None)]
    assert_same_rows(
        backtest_by_loan_month(
            make_df(spark, REPAYMENT_COLUMNS, rows), scores, REPORTING_TIME
        ),
        expected,
    )


def test_vintage_curves_and_roll_rates_for_three_loans(spark):
    def make_date(month, day=1):
        return datetime(2026, month, day)

    # One loan is never paid, one is paid a month and a half late, and one is paid on time.
    rows = [
        (n, n, 7, make_date(1, 5), make_date(1, 20), 1.0, paid_at)
        for n, paid_at in enumerate([None, make_date(3, 5), make_date(1, 20)])
    ]
    repayments_df = make_df(spark, REPAYMENT_COLUMNS, rows + rows[:1])
    expected_curve = [
        (make_date(1), month, 3, month // 3, month // 3 / 3) for month in range(4)
    ]
    assert_same_rows(
        compute_vintage_curves(repayments_df, make_date(5, 15)), expected_curve
    )
    expected_transitions = [
        (make_date(2), 0, 30, 2, 1.0),
        (make_date(3), 30, 60, 1, 0.5),
        (make_date(3), 30, None, 1, 0.5),
        (make_date(4), 60, 90, 1, 1.0),
    ]
    assert_same_rows(
        compute_roll_rates(repayments_df, make_date(5, 15)), expected_transitions
    )
