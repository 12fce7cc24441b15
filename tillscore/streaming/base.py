"""Base classes and helpers for streaming jobs that read a landing directory and write tables and a checkpoint."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillscore.models.registry import ModelVersion, load_local_copy, save_local_copy
from tillscore.session import default_session_settings
from tillscore.sources import commits
from tillscore.sources.scratch import materialize, temporary_tables
from tillscore.sources.versioned import VersionedTable

# Prevents a backlog from being processed as one oversized micro-batch.
MAX_FILES_PER_BATCH = 1_000

# Streaming state grows with the customers and ids seen, so store it off-heap unless the session overrides this.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``output`` and resumes from them on restart."""

    schema: ClassVar[StructType]

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def read_feed(self, landing_dir: str) -> DataFrame:
        """Stream Parquet files from a landing directory using the job's schema."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", MAX_FILES_PER_BATCH
        )
        return reader.parquet(landing_dir, recursiveFileLookup=True)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` (e.g. ``"1 minute"``), or process available data and stop."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        with default_session_settings(self.spark, _STATE_STORE_CONF):
            return (
                writer.trigger(processingTime=interval)
                if interval
                else writer.trigger(availableNow=True)
            ).start()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the last completed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


class ServingJob(StreamJob):
    """A streaming job that scores with a pinned model: ``serving`` is saved next to the checkpoint on first start.

    Restarts reuse the pinned copy regardless of later promotions, unless ``switch_model`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        serving: ModelVersion,
        switch_model: bool = False,
    ):
        super().__init__(spark, output)
        model_path = f"{output}/model"
        if switch_model or commits.get_latest_commit(spark, model_path) is None:
            save_local_copy(spark, serving.model, serving.version, model_path)
        self.serving = load_local_copy(spark, model_path)
        # Increases with every model switch, so tables derived from the model can be detected as stale.
        self.model_number = commits.get_latest_commit(spark, model_path).number


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key in update mode, emitting each key only in its first batch, however late duplicates arrive.

    Uses an aggregation because ``dropDuplicates`` has no map-side combine, so a client repeatedly retrying one request
    would skew the load onto a single task. A key is new if all its rows have the same batch timestamp.
    """
    first_values = [
        F.first(name).alias(name) for name in stream_df.columns if name != key
    ]
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    aggregated_df = (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(key)
        .agg(*first_values, is_new)
    )
    return aggregated_df.filter("_is_new").drop("_is_new")


def is_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch is already committed to the table, since Spark may replay it after a restart."""
    version = table.version()
    return version is not None and version >= batch_id


def upsert_batch(table: VersionedTable, updates: DataFrame, batch_id: int) -> None:
    """Upsert a batch from an update-mode aggregation exactly once, using the batch id as the table version."""
    if is_committed(table, batch_id):
        # A replayed batch must still be evaluated so that Spark writes its aggregation state.
        updates.write.format("noop").mode("append").save()
    else:
        table.upsert(updates, batch_id)


def add_to_totals(table: VersionedTable, counts: DataFrame, batch_id: int) -> None:
    """Add a batch's per-key counts to the running totals exactly once, using the batch id as the table version."""
    with temporary_tables(table.spark):
        # Materialize even replayed batches, so any streaming state is written once however often the batch is read.
        counts = materialize(counts)
        if is_committed(table, batch_id):
            return
        if table.version() is not None:
            counts = counts.unionByName(
                table.read().join(counts, table.key, "left_semi")
            )
        totals = (
            F.sum(name).alias(name) for name in counts.columns if name != table.key
        )
        table.upsert(counts.groupBy(table.key).agg(*totals), batch_id)
