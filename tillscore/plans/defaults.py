"""Build the table of observed default labels from the repayment ledger."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.functions.times import as_timestamp_ntz
from tillscore.operators.defaults import (
    DEFAULT_FLAG_COL,
    REQUIRED_COLUMNS,
    compute_default_labels,
    deduplicate_instalments,
)
from tillscore.schema import CUSTOMER_ID_COL
from tillscore.session import run_concurrently
from tillscore.sources.tables import Source, read_table, write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DefaultResult:
    """The output label table, the default rate over non-null labels, and the count of incomplete instalments."""

    table: DataFrame
    default_rate: float | None
    incomplete_instalments: int


def run_default_label_job(
    spark: SparkSession, repayments: Source, output: str, reporting_time: datetime
) -> DefaultResult:
    """Write a label per borrower indicating whether they had been 90 or more days past due by ``reporting_time``."""
    ledger = read_table(spark, repayments, "the repayments", REQUIRED_COLUMNS)
    ledger = ledger.withColumns(
        {name: as_timestamp_ntz(ledger, name) for name in ("due_at", "paid_at")}
    )
    labels, incomplete_count = run_concurrently(
        spark,
        lambda: write_table(
            compute_default_labels(deduplicate_instalments(ledger), reporting_time),
            output,
        ),
        deduplicate_instalments(
            ledger.filter(F.col(CUSTOMER_ID_COL).isNull() | F.col("due_at").isNull())
        ).count,
    )
    (default_rate,) = labels.agg(F.avg(DEFAULT_FLAG_COL)).collect()[0]
    logger.info(
        "Default rate %s; %d instalments lack a customer or a due time",
        default_rate,
        incomplete_count,
    )
    return DefaultResult(labels, default_rate, incomplete_count)
