"""Pay-later loan portfolio analytics: vintage default curves and delinquency roll rates.

Both aggregate the ledger to the earliest dates per loan, so instalments do not need to be deduplicated first.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillscore.functions.times import (
    days_interval,
    elapsed_days,
    month_number,
    month_start,
    time_literal,
)
from tillscore.operators.defaults import DEFAULT_THRESHOLD_DAYS

DELINQUENCY_BUCKET_DAYS = 30


def compute_vintage_curves(
    repayments: DataFrame, reporting_time: datetime
) -> DataFrame:
    """Compute the cumulative default rate of each origination month at the end of every completed month.

    A loan defaults when one of its instalments becomes ``DEFAULT_THRESHOLD_DAYS`` past due. The origination month is
    month 0 on book. Loans without an opening time are excluded.
    """
    as_of = time_literal(reporting_time)
    deadline = F.col("due_at") + days_interval(DEFAULT_THRESHOLD_DAYS)
    defaulted_at = F.when(F.least("paid_at", as_of) >= deadline, deadline)
    loans = repayments.groupBy("loan_id").agg(
        month_number(F.min("opened_at")).alias("opened"),
        month_number(F.min(defaulted_at)).alias("defaulted_in"),
    )
    cohorts = (
        loans.filter(F.col("opened") < month_number(as_of))
        .groupBy("opened", "defaulted_in")
        .count()
    )
    default_count = F.sum(
        F.when(F.col("defaulted_in") <= F.col("month"), F.col("count")).otherwise(0)
    )
    return (
        cohorts.withColumn(
            "month", F.explode(F.sequence("opened", month_number(as_of) - 1))
        )
        .groupBy(
            month_start(F.col("opened")).alias("loan_month"),
            F.expr("bigint(month - opened) AS months_on_book"),
        )
        .agg(
            F.sum("count").alias("loans"),
            default_count.alias("defaulted"),
            (default_count / F.sum("count")).alias("default_rate"),
        )
    )


def compute_roll_rates(repayments: DataFrame, reporting_time: datetime) -> DataFrame:
    """Compute stage transitions of delinquent loans from the start of each completed month to the start of the next.

    A stage is the days past due of a loan's oldest open instalment, rounded down to 0, 30, 60 or 90. ``to_stage`` is
    null for a cured loan, and ``share`` is relative to all loans with the same month and ``from_stage``.
    """
    reporting_month = month_number(time_literal(reporting_time))
    month = F.col("month")
    start = month_number(F.col("due_at")) + 1
    end = F.least(month_number(F.col("paid_at")), reporting_month)
    overdue = repayments.filter(start <= end).withColumn(
        "month", F.explode(F.sequence(start, end))
    )
    days_past_due = F.least(
        elapsed_days(F.min("due_at"), month_start(month)), F.lit(DEFAULT_THRESHOLD_DAYS)
    )
    stages = overdue.groupBy("loan_id", month).agg(
        (days_past_due - days_past_due % DELINQUENCY_BUCKET_DAYS).alias("from_stage")
    )

    loan_window = Window.partitionBy("loan_id").orderBy(month)
    to_stage = F.when(
        F.lead(month).over(loan_window) == month + 1,
        F.lead("from_stage").over(loan_window),
    )
    transitions = stages.withColumn("to_stage", to_stage).filter(
        month < reporting_month
    )
    counts = transitions.groupBy(
        month_start(month).alias("month"), "from_stage", "to_stage"
    ).agg(F.count("*").alias("loans"))
    return counts.withColumn(
        "share",
        F.col("loans") / F.sum("loans").over(Window.partitionBy("month", "from_stage")),
    )
