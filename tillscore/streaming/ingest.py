"""Ingest CSV exports as they arrive in a landing directory."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillscore.operators.ingest import (
    get_accepted_records,
    validate_lines,
    summarise_files,
    get_quarantined_lines,
)
from tillscore.schema import EXPORT_LINES_SCHEMA
from tillscore.session import cached, run_concurrently
from tillscore.sources import files
from tillscore.sources.csv_files import with_file_position
from tillscore.sources.versioned import VersionedTable
from tillscore.streaming.base import (
    MAX_FILES_PER_BATCH,
    StreamJob,
    add_to_totals,
    is_committed,
)


class ExportLoader(StreamJob):
    """Appends accepted records and quarantined lines to separate tables and maintains a per-file ingestion ledger.

    Both tables are plain Parquet with one partition per batch, which is staged and then renamed into place. The
    ledger is committed last, so a batch replayed after a restart performs only its unfinished writes.
    """

    schema = EXPORT_LINES_SCHEMA

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self._ledger = VersionedTable(spark, f"{output}/ledger", "file_name")

    def read_csv_feed(self, landing_dir: str) -> DataFrame:
        """Stream raw lines from the CSV files in a landing directory."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", MAX_FILES_PER_BATCH)
        return with_file_position(reader.text(landing_dir, recursiveFileLookup=True))

    def result(self) -> DataFrame:
        """Return the per-file ingestion ledger."""
        return self._ledger.read()

    def transactions(self) -> DataFrame:
        """Return the accepted records."""
        return self._committed("transactions")

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their rejection reasons."""
        return self._committed("quarantine")

    def _committed(self, table_name: str) -> DataFrame:
        files.require_path(
            self.spark, f"{self.output}/{table_name}", f"any loaded {table_name}"
        )
        return self.spark.read.parquet(f"{self.output}/{table_name}").drop(
            "stream_batch"
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._load)

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        if is_committed(self._ledger, batch_id):
            return
        with cached(validate_lines(lines)) as validated_df:
            tables = {
                "transactions": get_accepted_records(validated_df),
                "quarantine": get_quarantined_lines(validated_df),
            }
            run_concurrently(
                self.spark,
                *(partial(self._append, *table, batch_id) for table in tables.items()),
            )
            add_to_totals(self._ledger, summarise_files(validated_df), batch_id)

    def _append(self, table_name: str, df: DataFrame, batch_id: int) -> None:
        partition_dir = f"{self.output}/{table_name}/stream_batch={batch_id}"
        staging_dir = f"{self.output}/drafts/{uuid.uuid4().hex}"
        if not files.exists(self.spark, partition_dir):
            df.write.parquet(staging_dir)
            files.move(self.spark, staging_dir, partition_dir)
