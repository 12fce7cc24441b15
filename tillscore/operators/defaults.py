"""Observed default labels from the repayment ledger, and backtests of proxy labels and scores against them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscore.functions.numbers import fill_non_finite
from tillscore.functions.times import (
    elapsed_days,
    month_number,
    month_start,
    time_literal,
)
from tillscore.operators.evaluation import area_from_counts
from tillscore.schema import CUSTOMER_ID_COL, LABEL_COL
from tillscore.session import create_local_dataframe

DEFAULT_FLAG_COL = "is_default"
DEFAULT_THRESHOLD_DAYS = 90
REQUIRED_COLUMNS = ("instalment_id", CUSTOMER_ID_COL, "due_at", "amount_due", "paid_at")

_PROXY_GROUPS = ("high", "low", "unlabelled")


def deduplicate_instalments(repayments_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Deduplicate the ledger by instalment ID. This key avoids skew even when one borrower has many loans."""
    return repayments_df.select(*REQUIRED_COLUMNS, *extra_cols).dropDuplicates(
        ["instalment_id"]
    )


def compute_default_labels(
    instalments_df: DataFrame, reporting_time: datetime, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute delinquency metrics and a default label per borrower and ``group_cols``, as of ``reporting_time``.

    Expects deduplicated instalments. Only instalments due and payments made before the reporting time count.
    ``DEFAULT_FLAG_COL`` is 1 if any instalment reached ``DEFAULT_THRESHOLD_DAYS`` past due, 0 if none did and at least
    one fell due that long ago, and null while the outcome is not yet known.
    """
    as_of = time_literal(reporting_time)
    due_at = F.col("due_at")
    is_unpaid = ~(F.col("paid_at") < as_of).eqNullSafe(True)
    days_past_due = F.greatest(
        elapsed_days(due_at, F.least("paid_at", as_of)), F.lit(0)
    )
    is_observable = elapsed_days(F.min(due_at), as_of) >= DEFAULT_THRESHOLD_DAYS
    return (
        instalments_df.filter(F.col(CUSTOMER_ID_COL).isNotNull() & (due_at < as_of))
        .groupBy(*group_cols, CUSTOMER_ID_COL)
        .agg(
            F.count("*").alias("instalments"),
            F.max(days_past_due).alias("max_days_past_due"),
            F.sum(
                F.when(is_unpaid, fill_non_finite("amount_due", 0.0)).otherwise(0.0)
            ).alias("overdue_amount"),
            F.when(F.max(days_past_due) >= DEFAULT_THRESHOLD_DAYS, 1)
            .when(is_observable, 0)
            .cast("long")
            .alias(DEFAULT_FLAG_COL),
        )
    )


def compare_proxy_to_defaults(
    defaults_df: DataFrame, proxy_labels_df: DataFrame
) -> DataFrame:
    """Compute the default count, rate, share and lift for high-risk, low-risk and unlabelled borrowers.

    Only borrowers with a known outcome are included. All three groups are always returned, and a zero denominator
    gives null.
    """
    high, low, unlabelled = _PROXY_GROUPS
    proxy_group = (
        F.when(F.col(LABEL_COL) == 1, high)
        .when(F.col(LABEL_COL) == 0, low)
        .otherwise(unlabelled)
    )
    outcomes_df = defaults_df.dropna(subset=DEFAULT_FLAG_COL).join(
        proxy_labels_df.select(CUSTOMER_ID_COL, LABEL_COL), CUSTOMER_ID_COL, "left"
    )
    all_groups_df = create_local_dataframe(
        defaults_df.sparkSession,
        [{"proxy_label": name} for name in _PROXY_GROUPS],
        f"proxy_label string, {DEFAULT_FLAG_COL} long",
    )
    counts_df = (
        all_groups_df.union(outcomes_df.select(proxy_group, DEFAULT_FLAG_COL))
        .groupBy("proxy_label")
        .agg(
            F.count(DEFAULT_FLAG_COL).alias("customers"),
            F.count_if(F.col(DEFAULT_FLAG_COL) == 1).alias("defaults"),
        )
    )
    total_customers, total_defaults = (
        F.sum(name).over(Window.partitionBy()) for name in ("customers", "defaults")
    )
    default_rate = F.try_divide("defaults", "customers")
    return counts_df.withColumns(
        {
            "default_rate": default_rate,
            "default_share": F.try_divide("defaults", total_defaults),
            "lift": F.try_divide(
                default_rate, F.try_divide(total_defaults, total_customers)
            ),
        }
    )


def backtest_by_loan_month(
    repayments_df: DataFrame, scores_df: DataFrame, reporting_time: datetime
) -> DataFrame:
    """Compute default counts, approval counts and credit score ROC AUC per loan origination month.

    A scored borrower counts once in each month whose loans have a known outcome. Scores are integers up to 100, so
    each month is pre-aggregated to one row per score before ranking.
    """
    loan_month = month_start(month_number(F.col("opened_at"))).alias("loan_month")
    instalments_df = deduplicate_instalments(
        repayments_df.dropna(subset="opened_at"), loan_month
    )
    outcomes_df = (
        compute_default_labels(instalments_df, reporting_time, ["loan_month"])
        .dropna(subset=DEFAULT_FLAG_COL)
        .join(scores_df, CUSTOMER_ID_COL)
    )
    is_default = F.col(DEFAULT_FLAG_COL) == 1
    is_approved = F.col("risk_category") == "Low"
    agg_exprs = {
        "approved": F.count_if(is_approved),
        "approved_defaults": F.count_if(is_approved & is_default),
        "probabilities": F.sum("risk_probability"),
    }
    score_counts_df = outcomes_df.groupBy("loan_month", "credit_score").agg(
        F.count_if(is_default).alias("tp"),
        F.count_if(~is_default).alias("fp"),
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )
    customer_count = F.col("positives") + F.col("negatives")
    return area_from_counts(
        score_counts_df, ["loan_month"], F.desc("credit_score"), list(agg_exprs)
    ).select(
        "loan_month",
        customer_count.alias("customers"),
        F.col("positives").alias("defaults"),
        "approved",
        "approved_defaults",
        (F.col("probabilities") / customer_count).alias("mean_probability"),
        "roc_auc",
    )
