"""Streaming jobs that serve scoring requests and customer lookups and track hourly service metrics.

None of these jobs sets a watermark, so rows are never dropped for arriving late.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillscore.models.registry import ModelVersion
from tillscore.operators.joins import KeySet
from tillscore.operators.requests import (
    build_hourly_summary,
    compute_hourly_totals,
    build_responses,
    with_request_probability,
)
from tillscore.operators.scoring import with_lookup_scores
from tillscore.schema import (
    CUSTOMER_ID_COL,
    LOOKUPS_SCHEMA,
    PROBABILITY_COL,
    REQUESTS_SCHEMA,
)
from tillscore.sources.scratch import materialize, temporary_tables
from tillscore.sources.versioned import VersionedTable
from tillscore.streaming.base import (
    ServingJob,
    add_to_totals,
    deduplicate_stream,
    is_committed,
)


class RequestScorer(ServingJob):
    """Appends one response per request row. Spark's file sink guarantees exactly-once output across restarts."""

    schema = REQUESTS_SCHEMA

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.output}/responses")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        requests_df = stream_df.withColumn(
            "model_version", F.lit(self.serving.version).cast("long")
        )
        responses_df = build_responses(requests_df, self.serving.model)
        return responses_df.writeStream.format("parquet").option(
            "path", f"{self.output}/responses"
        )


class RequestMonitor(ServingJob):
    """Incrementally updates the hourly summary, deduplicating requests by request ID."""

    schema = REQUESTS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model_version: ModelVersion,
        switch_model: bool = False,
    ):
        super().__init__(spark, output, model_version, switch_model)
        self._hours = VersionedTable(spark, f"{output}/hours", "hour_start")

    def result(self) -> DataFrame:
        return build_hourly_summary(self._hours.read())

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Score before deduplicating so the shuffle and state store hold a few bytes per request instead of its body.
        scored_df = deduplicate_stream(
            with_request_probability(stream_df, self.serving.model), "request_id"
        )
        return scored_df.writeStream.outputMode("update").foreachBatch(self._count)

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        add_to_totals(self._hours, compute_hourly_totals(batch_df), batch_id)


class LookupResponder(ServingJob):
    """Maintains the distinct lookup count, latest lookup and its response for each requested customer.

    ``features`` is scored once per model, and each micro-batch looks up its customers in the stored probabilities.
    """

    schema = LOOKUPS_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        features: DataFrame,
        model_version: ModelVersion,
        switch_model: bool = False,
    ):
        super().__init__(spark, output, model_version, switch_model)
        self._answers = VersionedTable(spark, f"{output}/answers", CUSTOMER_ID_COL)
        self._probabilities = VersionedTable(
            spark, f"{output}/probabilities", CUSTOMER_ID_COL
        )
        if self._probabilities.version() != self.model_number:
            scored_df = self.serving.model.predict(features).select(
                CUSTOMER_ID_COL, PROBABILITY_COL
            )
            self._probabilities.replace(scored_df, self.model_number)

    def result(self) -> DataFrame:
        return self._answers.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        lookups_df = deduplicate_stream(
            stream_df.filter(F.col(CUSTOMER_ID_COL).isNotNull()), "lookup_id"
        )
        return lookups_df.writeStream.outputMode("update").foreachBatch(self._answer)

    def _answer(self, batch_df: DataFrame, batch_id: int) -> None:
        lookups_df = batch_df.selectExpr(
            CUSTOMER_ID_COL,
            "1L AS lookups",
            "lookup_id AS last_lookup_id",
            "requested_at AS last_requested_at",
        )
        with temporary_tables(self.spark):
            # Materialize the batch, even on a retry, so its state is written once regardless of how often it is read.
            summary_df = materialize(_aggregate_lookups(lookups_df))
            if is_committed(self._answers, batch_id):
                return
            customer_keys = KeySet.of(summary_df, CUSTOMER_ID_COL)
            if self._answers.version() is not None:
                summary_df = _aggregate_lookups(
                    summary_df.union(
                        self._answers.read(among=customer_keys).select(
                            *summary_df.columns
                        )
                    )
                )
            self._answers.upsert(
                with_lookup_scores(
                    summary_df, self._probabilities.read(among=customer_keys)
                ),
                batch_id,
            )


def _aggregate_lookups(lookups_df: DataFrame) -> DataFrame:
    latest_lookup = F.max(F.struct("last_requested_at", "last_lookup_id"))
    latest_cols = [
        latest_lookup[name].alias(name)
        for name in ("last_lookup_id", "last_requested_at")
    ]
    return lookups_df.groupBy(CUSTOMER_ID_COL).agg(
        F.sum("lookups").alias("lookups"), *latest_cols
    )
