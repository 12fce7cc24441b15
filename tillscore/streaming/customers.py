"""Update per-customer statistics, RFM metrics and scores as transactions arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillscore.models.registry import ModelVersion
from tillscore.operators.profiles import compute_customer_statistics
from tillscore.operators.rfm import RFM_COLUMNS
from tillscore.operators.scoring import compute_customer_scores
from tillscore.operators.sparse_preprocessing import SparsePreprocessor
from tillscore.plans.refresh import CustomerStore
from tillscore.schema import CUSTOMER_ID_COL, DELIVERIES_SCHEMA, TRANSACTIONS_SCHEMA
from tillscore.sources import commits
from tillscore.sources.scratch import materialize, temporary_tables
from tillscore.sources.versioned import VersionedTable
from tillscore.streaming.base import ServingJob, StreamJob, upsert_batch


class StatisticsTracker(StreamJob):
    """Tracks spend, fraud and timing statistics from an append-only stream, with one small state row per customer."""

    schema = TRANSACTIONS_SCHEMA

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._statistics = VersionedTable(
            spark, f"{output}/statistics", CUSTOMER_ID_COL
        )

    def result(self) -> DataFrame:
        return self._statistics.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = compute_customer_statistics(
            stream_df, favourites=()
        ).writeStream.outputMode("update")
        return writer.foreachBatch(
            lambda batch_df, batch_id: upsert_batch(
                self._statistics, batch_df, batch_id
            )
        )


class RfmTracker(StreamJob):
    """Tracks recency, frequency and monetary value from a stream of new and corrected transactions.

    A correction must retract the contribution of the transaction's previous version, however old, which a streaming
    aggregation cannot do. Instead, each batch looks up the superseded rows in the transaction history and adjusts
    the stored totals of the affected customers.
    """

    schema = DELIVERIES_SCHEMA

    def __init__(self, spark: SparkSession, output: str, transactions: DataFrame):
        """Bootstrap the history from ``transactions``, which predate the stream and are read only on first start."""
        super().__init__(spark, output)
        self._store = CustomerStore(spark, output, profiles=False)
        self._store.history.start(transactions)
        self._store.refresh()

    def result(self) -> DataFrame:
        return self._store.rfm().drop("snapshot")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._apply)

    def _apply(self, deliveries: DataFrame, _batch_id: int) -> None:
        self._store.history.merge(deliveries)
        self._store.refresh()


class Rescorer(ServingJob):
    """Rescores customers from a stream of new and corrected transactions, with preprocessing frozen on first start.

    Every batch changes the snapshot time and the popularity counts, which affect every customer's score, so the
    score table is fully overwritten. Choose the trigger interval with that cost in mind.
    """

    schema = DELIVERIES_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        transactions: DataFrame,
        serving: ModelVersion,
        switch_model: bool = False,
    ):
        """Bootstrap the history from ``transactions``, which predate the stream and are read only on first start."""
        super().__init__(spark, output, serving, switch_model)
        self._scores = VersionedTable(
            spark, f"{output}/scores/model-{self.model_number}", CUSTOMER_ID_COL
        )
        self._store = CustomerStore(spark, output)
        self._store.history.start(transactions)
        preprocessor_path = f"{output}/preprocessor"
        if commits.get_latest_commit(spark, preprocessor_path) is None:
            self._store.refresh()
            with temporary_tables(spark):
                profiles = materialize(self._store.profiles())
                commits.add(
                    spark,
                    preprocessor_path,
                    SparsePreprocessor.fit(profiles, impute=False).save,
                )
        preprocessor = SparsePreprocessor.load(
            spark, commits.resolve_data_path(spark, preprocessor_path)
        )
        self._preprocessor = preprocessor.for_features(self.serving.model.features)
        self._rescore()

    def result(self) -> DataFrame:
        return self._scores.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._apply)

    def _apply(self, deliveries: DataFrame, _batch_id: int) -> None:
        self._store.history.merge(deliveries)
        self._rescore()

    def _rescore(self) -> None:
        version = self._store.history.version()
        if self._scores.version() != version:
            self._store.refresh()
            features = self._preprocessor.transform(self._store.profiles())
            model_inputs = features.join(
                self._store.rfm().select(CUSTOMER_ID_COL, *RFM_COLUMNS), CUSTOMER_ID_COL
            )
            self._scores.replace(
                compute_customer_scores(model_inputs, self.serving), version
            )
