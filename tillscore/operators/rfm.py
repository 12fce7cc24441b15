"""Recency, frequency and monetary value (RFM) metrics per customer."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscore.functions.numbers import fill_non_finite
from tillscore.functions.times import (
    days_interval,
    elapsed_days,
    month_number,
    month_start,
    parse_time,
    time_literal,
)
from tillscore.schema import CUSTOMER_ID_COL, LABEL_COL, TRANSACTION_TIME_COL
from tillscore.sources.scratch import materialize

REQUIRED_COLUMNS = (CUSTOMER_ID_COL, TRANSACTION_TIME_COL, "txn_value")
RFM_COLUMNS = ("frequency", "monetary", "recency")

# Maximum ratio of turnover (summed absolute values) to net total before cancellation error makes the total unreliable.
_MAX_CANCELLATION = 1_000


def aggregate_customer_activity(transactions: DataFrame) -> DataFrame:
    """Compute the snapshot-independent per-customer aggregates that the RFM metrics are derived from.

    Guest transactions form one row with a null customer ID, since their latest timestamp also affects the snapshot.
    """
    return (
        _compute_activity_deltas(transactions, F.lit(1))
        .groupBy(CUSTOMER_ID_COL)
        .agg(*_activity_agg_exprs())
    )


def update_customer_activity(activity: DataFrame, changes: DataFrame) -> DataFrame:
    """Return updated activity for the customers in ``changes``, where ``sign`` is 1 for inserts and -1 for deletes.

    Sums are updated incrementally, without reading the customer's other transactions. ``stale`` flags the few rows
    that need a full recompute: the latest transaction was deleted, or the remaining total has lost precision.
    """
    changed_ids = changes.select(F.col(CUSTOMER_ID_COL).alias("changed")).distinct()
    previous_activity = activity.join(
        changed_ids, F.col(CUSTOMER_ID_COL).eqNullSafe(F.col("changed")), "left_semi"
    )
    combined = _compute_activity_deltas(changes, F.col("sign")).unionByName(
        previous_activity.withColumn("sign", F.lit(0))
    )

    latest_inserted, latest_deleted = (
        F.max(F.when(F.col("sign") == sign, F.col("last_time"))) for sign in (1, -1)
    )
    is_last_time_stale = (
        latest_deleted == F.max("last_time")
    ) & ~latest_deleted.eqNullSafe(latest_inserted)
    total = F.sum("value_sum")
    turnover = F.sum("turnover")
    is_precise = (turnover < math.inf) & (
        turnover <= _MAX_CANCELLATION * F.least(F.abs(total), F.abs(1 + total))
    )
    is_stale = (
        (F.min("sign") < 0)
        & (F.sum("transactions") > 0)
        & (is_last_time_stale | ~is_precise)
    )
    return combined.groupBy(CUSTOMER_ID_COL).agg(
        *_activity_agg_exprs(), is_stale.eqNullSafe(True).alias("stale")
    )


def snapshot_time(snapshot: datetime | None = None) -> Column:
    """Return ``snapshot`` as a literal, defaulting to 24 hours after the latest transaction.

    The default is an aggregate expression over the output of ``aggregate_customer_activity``.
    """
    return (
        F.max("last_time") + days_interval(1)
        if snapshot is None
        else time_literal(snapshot)
    )


def rfm_from_activity(
    activity: DataFrame, snapshot: datetime | None = None
) -> DataFrame:
    """Compute RFM metrics from customer activity as of ``snapshot_time``.

    Recency counts whole 24-hour periods and is null without a parseable timestamp. Monetary is ``ln(1 + total)``
    and is null if refunds reduce the total to -1 or below.
    """
    as_of = (
        activity.agg(snapshot_time()).scalar()
        if snapshot is None
        else snapshot_time(snapshot)
    )
    return (
        activity.filter(F.col(CUSTOMER_ID_COL).isNotNull())
        .withColumn("snapshot", as_of)
        .select(CUSTOMER_ID_COL, "last_time", *_rfm_exprs(), "snapshot")
    )


def compute_customer_rfm(
    transactions: DataFrame, snapshot: datetime | None = None
) -> DataFrame:
    """Compute RFM metrics in one scan of the transactions, including any dated after ``snapshot``."""
    activity = aggregate_customer_activity(transactions).select(
        CUSTOMER_ID_COL, "last_time", "frequency", "value_sum"
    )
    return rfm_from_activity(
        materialize(activity) if snapshot is None else activity, snapshot
    )


def materialise_rfm(transactions: DataFrame) -> DataFrame:
    """Materialise the RFM metrics as a narrow table so that repeated scans during clustering are cheap."""
    return materialize(
        compute_customer_rfm(transactions).select(CUSTOMER_ID_COL, *RFM_COLUMNS)
    )


def compute_monthly_rfm(transactions: DataFrame) -> DataFrame:
    """Compute each customer's RFM metrics at the end of every month with sales, from their first purchase onwards.

    Transactions are aggregated to one row per customer and month before the running sums. Each row is then
    forward-filled across the snapshots until the customer's next active month.
    """
    monthly = materialize(
        transactions.filter(F.col(CUSTOMER_ID_COL).isNotNull())
        .withColumn("time", parse_time(F.col(TRANSACTION_TIME_COL)))
        .groupBy(CUSTOMER_ID_COL, month_number(F.col("time")).alias("month"))
        .agg(
            F.max("time").alias("last_time"),
            F.count("time").alias("frequency"),
            F.sum(fill_non_finite("txn_value", 0.0)).alias("value_sum"),
        )
        .filter("frequency > 0")
    )
    sales_months = monthly.agg(F.sort_array(F.collect_set("month"))).scalar()
    customer_window = Window.partitionBy(CUSTOMER_ID_COL).orderBy("month")
    running_totals = monthly.withColumns(
        {
            "frequency": F.sum("frequency").over(customer_window),
            "value_sum": F.sum("value_sum").over(customer_window),
            "next_month": F.lead("month").over(customer_window),
        }
    ).withColumn("calendar", sales_months)
    start = F.array_position("calendar", F.col("month"))
    end = F.coalesce(
        F.array_position("calendar", F.col("next_month")), F.array_size("calendar") + 1
    )
    return (
        running_totals.withColumn(
            "closed",
            F.explode(
                F.slice("calendar", start.cast("int"), (end - start).cast("int"))
            ),
        )
        .withColumn("snapshot", month_start(F.col("closed") + 1))
        .select("snapshot", CUSTOMER_ID_COL, *_rfm_exprs())
    )


def summarise_rfm_by_label(labeled: DataFrame) -> DataFrame:
    """Compute the customer count, customer share and mean RFM metrics for each risk label."""
    metrics = ("recency", "frequency", "monetary")
    label_stats = (
        labeled.filter(F.col(LABEL_COL).isNotNull())
        .groupBy(LABEL_COL)
        .agg(
            F.count("*").alias("customers"),
            *(F.avg(fill_non_finite(name)).alias(f"mean_{name}") for name in metrics),
        )
    )
    total_count = labeled.agg(F.count(LABEL_COL)).scalar()
    return label_stats.select(
        LABEL_COL,
        "customers",
        (F.col("customers") / total_count).alias("share"),
        *(f"mean_{name}" for name in metrics),
    )


def count_label_transitions(labeled_history: DataFrame) -> DataFrame:
    """Count customers per snapshot by previous and current label; null means no label."""
    previous_label = F.lag(LABEL_COL).over(
        Window.partitionBy(CUSTOMER_ID_COL).orderBy("snapshot")
    )
    transitions = labeled_history.withColumn("was_high_risk", previous_label)
    return transitions.groupBy("snapshot", "was_high_risk", LABEL_COL).agg(
        F.count("*").alias("customers")
    )


def _compute_activity_deltas(transactions: DataFrame, sign: Column) -> DataFrame:
    """Compute each transaction's signed contribution to its customer's activity aggregates."""
    has_valid_time = F.col("last_time").isNotNull()
    value = fill_non_finite("txn_value", 0.0)
    return transactions.withColumn(
        "last_time", parse_time(F.col(TRANSACTION_TIME_COL))
    ).select(
        CUSTOMER_ID_COL,
        sign.alias("sign"),
        "last_time",
        sign.alias("transactions"),
        (sign * has_valid_time.cast("int")).alias("frequency"),
        (
            sign
            * (F.col(TRANSACTION_TIME_COL).isNotNull() & ~has_valid_time).cast("int")
        ).alias("unreadable_times"),
        (sign * value).alias("value_sum"),
        F.abs(value).alias("turnover"),
    )


def _activity_agg_exprs() -> list[Column]:
    sum_cols = (
        "transactions",
        "frequency",
        "unreadable_times",
        "value_sum",
        "turnover",
    )
    return [
        F.max("last_time").alias("last_time"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]


def _rfm_exprs() -> list[Column]:
    return [
        F.col("frequency"),
        F.log1p("value_sum").alias("monetary"),
        elapsed_days(F.col("last_time"), F.col("snapshot")).alias("recency"),
    ]
