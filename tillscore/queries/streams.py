"""Queries that backfill each streaming job from its stored input, restarting the job between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillscore.queries.ingestion import VALIDATED_LINES_SQL, MERGED_TRANSACTIONS_SQL
from tillscore.queries.labels import rfm_sql
from tillscore.queries.preprocessing import REFRESHED_FEATURES_SQL
from tillscore.queries.scoring import (
    VALIDATED_REQUESTS_SQL,
    SERVING_MODEL_SQL,
    TABLE_SCORES_SQL,
    customer_scores_sql,
    with_rfm_sql,
)
from tillscore.queries.shared import open_registry
from tillscore.sources.scratch import work_folder
from tillscore.sources.tables import load_table
from tillscore.streaming.customers import Rescorer, RfmTracker, StatisticsTracker
from tillscore.streaming.ingest import ExportLoader
from tillscore.streaming.replay import replay_in_batches
from tillscore.streaming.serving import LookupResponder, RequestMonitor, RequestScorer


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export lines as a stream and return a per-file ingestion summary."""
    job_factory = partial(ExportLoader, spark, work_folder(spark, "exports"))
    return replay_in_batches(job_factory, load_table(spark, data_dir, "export_lines"))


def stream_customer_aggs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's spend, fraud and timing statistics and return the final values."""
    job_factory = partial(StatisticsTracker, spark, work_folder(spark, "statistics"))
    return replay_in_batches(
        job_factory, load_table(spark, data_dir, "raw_transactions")
    )


def stream_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update RFM metrics from new, late and corrected transactions and return the final values."""
    job_factory = partial(
        RfmTracker,
        spark,
        work_folder(spark, "rfm"),
        load_table(spark, data_dir, "raw_transactions"),
    )
    return replay_in_batches(
        job_factory, load_table(spark, data_dir, "incoming_transactions")
    )


def stream_rescore_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore customers as transactions arrive and return the final scores."""
    history = load_table(spark, data_dir, "raw_transactions")
    serving = open_registry(spark, data_dir).load_serving()
    job_factory = partial(
        Rescorer, spark, work_folder(spark, "rescoring"), history, serving
    )
    return replay_in_batches(
        job_factory, load_table(spark, data_dir, "incoming_transactions")
    ).drop("model_version")


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each scoring request exactly once as it arrives and return the response table."""
    job_factory = partial(
        RequestScorer,
        spark,
        work_folder(spark, "responses"),
        open_registry(spark, data_dir).load_serving(),
    )
    return replay_in_batches(
        job_factory, load_table(spark, data_dir, "prediction_requests")
    )


def stream_request_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track request volume, rejections and the risk of accepted requests, and return the final hourly metrics."""
    job_factory = partial(
        RequestMonitor,
        spark,
        work_folder(spark, "monitor"),
        open_registry(spark, data_dir).load_serving(),
    )
    return replay_in_batches(
        job_factory, load_table(spark, data_dir, "prediction_requests")
    )


def stream_lookup_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process lookups as they arrive and return the latest response for each customer."""
    features = load_table(spark, data_dir, "labeled_features")
    serving = open_registry(spark, data_dir).load_serving()
    job_factory = partial(
        LookupResponder, spark, work_folder(spark, "lookups"), features, serving
    )
    return replay_in_batches(
        job_factory, load_table(spark, data_dir, "customer_lookups")
    )


FILE_SUMMARY_SQL = f"""{VALIDATED_LINES_SQL}
SELECT export_lines.file_name, count(*) AS lines, count(*) - count(checked.line_id) AS skipped,
       count(texts) FILTER (offender IS NULL) AS accepted, lines - skipped - accepted AS quarantined,
       coalesce(sum(try_cast(texts[12] AS DOUBLE)) FILTER (offender IS NULL), 0) AS amount_sum
FROM export_lines LEFT JOIN checked ON export_lines.line_id = checked.line_id GROUP BY 1"""

MERGED_RFM_SQL = (
    f"SELECT * EXCLUDE (snapshot) FROM ({rfm_sql(f'({MERGED_TRANSACTIONS_SQL})')})"
)

REFRESHED_SCORES_SQL = f"""
SELECT * EXCLUDE (model_version)
FROM ({customer_scores_sql(with_rfm_sql(REFRESHED_FEATURES_SQL, MERGED_RFM_SQL))})"""

TIMESTAMPED_RESPONSES_SQL = f"""{VALIDATED_REQUESTS_SQL}
SELECT request_id, received_at, (SELECT model_version FROM {SERVING_MODEL_SQL}) AS model_version,
       risk_probability, credit_score, risk_category, error
FROM prediction_requests JOIN answered USING (request_id)"""

HOURLY_REQUESTS_SQL = f"""{VALIDATED_REQUESTS_SQL}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS requests, count(*) - count(error) AS accepted,
       count(*) FILTER (error = 'malformed') AS malformed, count(*) FILTER (error = 'missing') AS missing,
       count(*) FILTER (error = 'unknown') AS unknown, count(*) FILTER (error = 'not_finite') AS not_finite,
       count(*) FILTER (risk_category = 'High') AS high, avg(probability) AS mean_probability
FROM (SELECT DISTINCT request_id, received_at FROM prediction_requests) JOIN answered USING (request_id) GROUP BY 1"""

LATEST_LOOKUP_SCORES_SQL = f"""
SELECT customer_id, lookups, last_lookup_id, last_requested_at, model_version IS NOT NULL AS found,
       risk_probability, credit_score, risk_category
FROM (SELECT customer_id, count(DISTINCT lookup_id) AS lookups,
             last(lookup_id ORDER BY requested_at, lookup_id) AS last_lookup_id, max(requested_at) AS last_requested_at
      FROM customer_lookups WHERE customer_id IS NOT NULL GROUP BY customer_id)
LEFT JOIN ({TABLE_SCORES_SQL}) USING (customer_id)"""
