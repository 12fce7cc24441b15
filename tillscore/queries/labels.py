"""Queries for recency, frequency and monetary value (RFM), customer segmentation and the proxy risk label."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.models.segments import Segmentation
from tillscore.operators.history import apply_deliveries
from tillscore.operators.rfm import (
    RFM_COLUMNS,
    compute_customer_rfm,
    count_label_transitions,
    summarise_rfm_by_label,
    compute_monthly_rfm,
    materialise_rfm,
)
from tillscore.plans.features import run_feature_job
from tillscore.plans.labels import run_label_job
from tillscore.queries.shared import with_timestamp_sql
from tillscore.schema import CUSTOMER_ID_COL, LABEL_COL
from tillscore.session import run_concurrently, create_local_dataframe
from tillscore.sources.scratch import work_folder
from tillscore.sources.tables import load_table

REPORTING_DATE = datetime(2025, 7, 1)
SWEEP_CLUSTER_COUNTS = range(2, 7)

_SEGMENT_SCHEMA = "cluster bigint, customers bigint, recency double, frequency double, monetary double"


def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's RFM metrics as of the day after the latest transaction in the table."""
    return compute_customer_rfm(load_table(spark, data_dir, "raw_transactions")).drop(
        "last_time"
    )


def rfm_at_snapshot(
    spark: SparkSession, data_dir: str, snapshot: datetime = REPORTING_DATE
) -> DataFrame:
    """Compute RFM metrics relative to ``snapshot``; a later transaction gives a negative recency."""
    return compute_customer_rfm(
        load_table(spark, data_dir, "raw_transactions"), snapshot
    ).select(CUSTOMER_ID_COL, *RFM_COLUMNS)


def rfm_monthly_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time RFM metrics at each month end, for backtesting."""
    return compute_monthly_rfm(load_table(spark, data_dir, "raw_transactions"))


def rfm_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster and distance to its centroid for each customer with complete RFM metrics."""
    rfm_df = materialise_rfm(load_table(spark, data_dir, "raw_transactions"))
    return Segmentation.fit(rfm_df).assign(rfm_df.dropna()).drop(LABEL_COL)


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three unscaled centroids, with the least engaged cluster flagged as high risk."""
    segmentation = Segmentation.fit(
        materialise_rfm(load_table(spark, data_dir, "raw_transactions"))
    )
    return create_local_dataframe(
        spark,
        segmentation.describe(),
        f"{_SEGMENT_SCHEMA}, {LABEL_COL} boolean, criteria_agree boolean",
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return centroids and within-cluster sums of squares for k from 2 to 6, to validate the choice of k=3."""
    segmentations_by_k = Segmentation.fit_each(
        materialise_rfm(load_table(spark, data_dir, "raw_transactions")),
        SWEEP_CLUSTER_COUNTS,
    )
    segments = [
        {"k": k, **segment}
        for k, segmentation in segmentations_by_k.items()
        for segment in segmentation.describe()
    ]
    return create_local_dataframe(
        spark, segments, f"k bigint, {_SEGMENT_SCHEMA}, cost double"
    )


def relabel_with_saved_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a segmentation fitted on the history, reapply it after the upsert and return old and new clusters."""
    transactions_df = load_table(spark, data_dir, "raw_transactions")
    merged_df = apply_deliveries(
        transactions_df, load_table(spark, data_dir, "incoming_transactions")
    )
    old_rfm_df, new_rfm_df = run_concurrently(
        spark,
        lambda: materialise_rfm(transactions_df),
        lambda: compute_customer_rfm(merged_df),
    )
    model_path = f"{work_folder(spark, 'segments')}/segments.json"
    Segmentation.fit(old_rfm_df).save(spark, model_path)

    segmentation = Segmentation.load(spark, model_path)
    old_clusters_df = segmentation.assign(old_rfm_df).select(
        CUSTOMER_ID_COL, F.col("cluster").alias("old_cluster")
    )
    relabeled_df = segmentation.assign(new_rfm_df).join(
        old_clusters_df, CUSTOMER_ID_COL, "left"
    )
    return relabeled_df.select(
        CUSTOMER_ID_COL, *RFM_COLUMNS, "old_cluster", "cluster", LABEL_COL
    )


def label_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly transitions into and out of the current high-risk segment, to measure proxy label stability."""
    transactions_df = load_table(spark, data_dir, "raw_transactions")
    segmentation, monthly_rfm_df = run_concurrently(
        spark,
        lambda: Segmentation.fit(materialise_rfm(transactions_df)),
        lambda: compute_monthly_rfm(transactions_df),
    )
    return count_label_transitions(segmentation.assign(monthly_rfm_df))


def label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature and label jobs and return the RFM metrics and labels from the output table."""
    transactions_df = load_table(spark, data_dir, "raw_transactions")
    output_dir = work_folder(spark, "labels")
    run_feature_job(spark, transactions_df, f"{output_dir}/features")
    result = run_label_job(
        spark, transactions_df, f"{output_dir}/features", f"{output_dir}/labeled"
    )
    return result.table.select(CUSTOMER_ID_COL, *RFM_COLUMNS, LABEL_COL)


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution and mean RFM metrics per label."""
    return summarise_rfm_by_label(load_table(spark, data_dir, "labeled_features"))


_RFM_EXPRS_SQL = """
    count(ts) AS frequency,
    ln(nullif(greatest(1 + coalesce(sum(txn_value) FILTER (isfinite(txn_value)), 0), 0), 0)) AS monetary,
    date_diff('day', max(ts)::DATE, snapshot::DATE) - CAST(snapshot::TIME < max(ts)::TIME AS BIGINT) AS recency"""


def rfm_sql(relation: str, snapshot: str = "max(ts) OVER () + INTERVAL 1 DAY") -> str:
    """Build DuckDB SQL for each customer's RFM metrics, latest transaction time and snapshot time."""
    return f"""
        SELECT customer_id, max(ts) AS last_time, {_RFM_EXPRS_SQL}, snapshot
        FROM (SELECT *, {snapshot} AS snapshot FROM ({with_timestamp_sql(relation)}))
        WHERE customer_id IS NOT NULL GROUP BY customer_id, snapshot"""


RFM_SQL = f"SELECT * EXCLUDE (last_time) FROM ({rfm_sql('raw_transactions')})"

RFM_AT_REPORTING_DATE_SQL = f"""
SELECT * EXCLUDE (last_time, snapshot) FROM ({rfm_sql("raw_transactions", f"TIMESTAMP '{REPORTING_DATE}'")})"""

MONTHLY_RFM_SQL = f"""
WITH dated AS (FROM ({with_timestamp_sql("raw_transactions")}) WHERE customer_id IS NOT NULL AND ts IS NOT NULL)
SELECT snapshot, customer_id, {_RFM_EXPRS_SQL}
FROM dated JOIN (SELECT DISTINCT date_trunc('month', ts) + INTERVAL 1 MONTH AS snapshot FROM dated) ON ts < snapshot
GROUP BY snapshot, customer_id"""

LABEL_SUMMARY_SQL = """
SELECT is_high_risk, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share, avg(recency) AS mean_recency,
       avg(frequency) AS mean_frequency, avg(monetary) FILTER (isfinite(monetary)) AS mean_monetary
FROM labeled_features WHERE is_high_risk IS NOT NULL GROUP BY is_high_risk"""
