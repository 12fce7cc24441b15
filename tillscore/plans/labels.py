"""Assign a proxy risk label to each customer and write it with their features."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillscore.functions.names import select_case_sensitive
from tillscore.functions.time_layouts import in_standard_layout
from tillscore.models.segments import SEGMENT_COUNT, Segmentation
from tillscore.operators.quality import validate_timestamps
from tillscore.operators.rfm import (
    REQUIRED_COLUMNS,
    RFM_COLUMNS,
    aggregate_customer_activity,
    summarise_rfm_by_label,
    rfm_from_activity,
    snapshot_time,
)
from tillscore.plans.features import FeatureRecipe
from tillscore.schema import CUSTOMER_ID_COL, LABEL_COL, SEED, TRANSACTION_TIME_COL
from tillscore.session import run_concurrently
from tillscore.sources import commits
from tillscore.sources.csv_files import read_csv, write_csv
from tillscore.sources.outputs import require_replaceable
from tillscore.sources.scratch import materialize, temporary_tables
from tillscore.sources.tables import Source, read_table, read_transactions

SEGMENTS_FILE = "_segments.json"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LabelResult:
    """The labelled output table and metadata on how the labels were derived."""

    table: DataFrame
    snapshot: str | None
    unreadable_times: int
    segmentation: Segmentation
    label_summary: list[Row]


def join_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join the unscaled RFM metrics and the label onto the features. Unmatched customers get nulls."""
    added_cols = [*RFM_COLUMNS, LABEL_COL]
    return select_case_sensitive(
        features.join(
            labels.select(CUSTOMER_ID_COL, *added_cols), CUSTOMER_ID_COL, "left"
        ),
        features.columns + added_cols,
    )


def run_label_job(
    spark: SparkSession,
    transactions: Source,
    features: Source,
    output: str,
    snapshot: datetime | None = None,
    segments: int = SEGMENT_COUNT,
    strict_times: bool = False,
    seed: int = SEED,
    fitted_on: str | None = None,
    time_layouts: Sequence[str] = (),
) -> LabelResult:
    """Label the features and write them as CSV with a header, along with the fitted segmentation and feature recipe.

    ``time_layouts`` lists additional accepted timestamp formats; recency is computed in UTC. Unparseable timestamps
    are reported and treated as missing, or fail the job if ``strict_times`` is set. ``fitted_on`` is the path to a
    previous output of this job, whose segmentation is reused instead of refitted.
    """
    require_replaceable(spark, output)
    with temporary_tables(spark):
        transactions = read_transactions(spark, transactions, REQUIRED_COLUMNS)
        transactions = in_standard_layout(
            transactions, TRANSACTION_TIME_COL, time_layouts, utc=True
        )
        recipe = FeatureRecipe.stored_with(spark, features)
        features = read_table(spark, features, "the feature table", [CUSTOMER_ID_COL])

        activity = materialize(aggregate_customer_activity(transactions))
        unparseable_count_expr = F.coalesce(F.sum("unreadable_times"), F.lit(0))
        as_of, unparseable_count = activity.agg(
            snapshot_time(snapshot).cast("string"), unparseable_count_expr
        ).collect()[0]
        if unparseable_count:
            logger.warning("%d transactions have an unreadable time", unparseable_count)
            if strict_times:
                validate_timestamps(transactions)

        rfm = materialize(
            rfm_from_activity(activity, snapshot).select(CUSTOMER_ID_COL, *RFM_COLUMNS)
        )
        if fitted_on is None:
            segmentation = Segmentation.fit(rfm, segments, seed=seed)
        else:
            segmentation = Segmentation.load(
                spark, f"{commits.resolve_data_path(spark, fitted_on)}/{SEGMENTS_FILE}"
            )
        labels = segmentation.assign(rfm)

        def save_artifacts(path: str) -> None:
            segmentation.save(spark, f"{path}/{SEGMENTS_FILE}")
            if recipe:
                recipe.save(path)

        write_output = partial(
            write_csv, join_labels(features, labels), output, save_artifacts
        )
        _, summary = run_concurrently(
            spark,
            write_output,
            lambda: sorted(summarise_rfm_by_label(labels).collect()),
        )
    logger.info(
        "Snapshot %s; cluster %s is high risk among %s",
        as_of,
        segmentation.high_risk,
        segmentation.segments,
    )
    logger.info("Labels: %s", summary)
    return LabelResult(
        read_csv(spark, output), as_of, unparseable_count, segmentation, summary
    )
