"""Queries for observed defaults on pay-later loans, and validation of the proxy label and scores against them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillscore.models.segments import Segmentation
from tillscore.operators import defaults, portfolio
from tillscore.operators.rfm import materialise_rfm
from tillscore.plans.defaults import run_default_label_job
from tillscore.queries.evaluation import roc_auc_sql
from tillscore.queries.scoring import TRANSACTION_SCORES_SQL, score_transactions
from tillscore.sources.scratch import work_folder
from tillscore.sources.tables import load_table

REPORTING_TIME = datetime(2026, 9, 1)


def default_label_job(
    spark: SparkSession, data_dir: str, reporting_time: datetime = REPORTING_TIME
) -> DataFrame:
    """Write each borrower's observed default label (90 or more days past due) and return the output table."""
    repayments_df = load_table(spark, data_dir, "repayments")
    return run_default_label_job(
        spark, repayments_df, work_folder(spark, "defaults"), reporting_time
    ).table


def proxy_default_validation(
    spark: SparkSession, data_dir: str, reporting_time: datetime = REPORTING_TIME
) -> DataFrame:
    """Count the proxy label's true and false positives against observed defaults."""
    rfm_df = materialise_rfm(load_table(spark, data_dir, "raw_transactions"))
    instalments_df = defaults.deduplicate_instalments(
        load_table(spark, data_dir, "repayments")
    )
    default_labels_df = defaults.compute_default_labels(instalments_df, reporting_time)
    return defaults.compare_proxy_to_defaults(
        default_labels_df, Segmentation.fit(rfm_df).assign(rfm_df)
    )


def score_default_backtest(
    spark: SparkSession, data_dir: str, reporting_time: datetime = REPORTING_TIME
) -> DataFrame:
    """Backtest how well production scores rank borrowers by observed default, per origination month."""
    repayments_df = load_table(spark, data_dir, "repayments")
    return defaults.backtest_by_loan_month(
        repayments_df, score_transactions(spark, data_dir), reporting_time
    )


def vintage_default_curves(
    spark: SparkSession, data_dir: str, reporting_time: datetime = REPORTING_TIME
) -> DataFrame:
    """Compute cumulative default rates per monthly vintage, to detect deterioration in newer loans early."""
    return portfolio.compute_vintage_curves(
        load_table(spark, data_dir, "repayments"), reporting_time
    )


def arrears_roll_rates(
    spark: SparkSession, data_dir: str, reporting_time: datetime = REPORTING_TIME
) -> DataFrame:
    """Compute the monthly rates at which delinquent loans cure or roll between arrears stages."""
    return portfolio.compute_roll_rates(
        load_table(spark, data_dir, "repayments"), reporting_time
    )


def _default_labels_sql(group_by: str) -> str:
    return f"""
        SELECT {group_by}, count(*) AS instalments, max(days_past_due) AS max_days_past_due,
               coalesce(sum(amount_due) FILTER (is_open AND isfinite(amount_due)), 0) AS overdue_amount,
               CAST(CASE WHEN max(days_past_due) >= 90 THEN 1
                         WHEN bool_or(due_at + INTERVAL 90 DAY <= reported_at) THEN 0 END AS BIGINT) AS is_default
        FROM (SELECT DISTINCT *, date_trunc('month', opened_at) AS loan_month,
                     TIMESTAMP '{REPORTING_TIME}' AS reported_at, paid_at IS NULL OR paid_at >= reported_at AS is_open,
                     greatest(date_sub('day', due_at, if(is_open, reported_at, paid_at)), 0) AS days_past_due
              FROM repayments)
        WHERE customer_id IS NOT NULL AND due_at < reported_at GROUP BY {group_by}"""


DEFAULT_LABELS_SQL = _default_labels_sql("customer_id")

MONTHLY_DEFAULTS_SQL = f"""
WITH outcomes AS (
    SELECT *, credit_score AS probability, is_default AS is_high_risk
    FROM ({_default_labels_sql("loan_month, customer_id")}) JOIN ({TRANSACTION_SCORES_SQL}) USING (customer_id)
    WHERE loan_month IS NOT NULL AND is_default IS NOT NULL
)
SELECT counted.*, roc_auc
FROM (SELECT loan_month, count(*) AS customers, count(*) FILTER (is_default = 1) AS defaults,
             count(*) FILTER (risk_category = 'Low') AS approved,
             count(*) FILTER (risk_category = 'Low' AND is_default = 1) AS approved_defaults,
             avg(risk_probability) AS mean_probability
      FROM outcomes GROUP BY loan_month) counted
JOIN ({roc_auc_sql("outcomes", "loan_month")}) USING (loan_month)"""

VINTAGES_SQL = f"""
WITH loans AS (
    SELECT date_trunc('month', min(opened_at)) AS loan_month,
           min(due_at) FILTER (paid_at IS NULL OR paid_at >= due_at + INTERVAL 90 DAY) + INTERVAL 90 DAY AS defaulted_at
    FROM repayments GROUP BY loan_id
)
SELECT loan_month, date_diff('month', loan_month, month_end) - 1 AS months_on_book, count(*) AS loans,
       count(*) FILTER (defaulted_at < month_end) AS defaulted, defaulted / count(*) AS default_rate
FROM (SELECT *, unnest(generate_series(loan_month + INTERVAL 1 MONTH, TIMESTAMP '{REPORTING_TIME}', INTERVAL 1 MONTH))
                    AS month_end
      FROM loans)
GROUP BY loan_month, month_end"""

ROLL_RATES_SQL = f"""
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(due_at)), TIMESTAMP '{REPORTING_TIME}', INTERVAL 1 MONTH))
               AS month
    FROM repayments
), stages AS (
    SELECT loan_id, month, least(max(date_sub('day', due_at, month)) // 30 * 30, 90) AS stage
    FROM repayments JOIN months ON due_at < month AND (paid_at IS NULL OR paid_at >= month) GROUP BY loan_id, month
)
SELECT early.month, early.stage AS from_stage, late.stage AS to_stage, count(*) AS loans,
       count(*) / sum(count(*)) OVER (PARTITION BY early.month, early.stage) AS share
FROM stages early LEFT JOIN stages late ON early.loan_id = late.loan_id AND late.month = early.month + INTERVAL 1 MONTH
WHERE early.month < TIMESTAMP '{REPORTING_TIME}' GROUP BY 1, 2, 3"""
