"""Ingest CSV exports into a typed transaction table and quarantine invalid lines."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillscore.operators.ingest import (
    get_accepted_records,
    validate_lines,
    get_quarantined_lines,
)
from tillscore.schema import EXPORT_LINES_SCHEMA
from tillscore.session import cached, run_concurrently
from tillscore.sources.csv_files import with_file_position
from tillscore.sources.tables import Source, is_parquet, read_table, write_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The output tables and the number of input lines per validation outcome."""

    transactions: DataFrame
    quarantine: DataFrame
    outcomes: dict[str, int]


def read_export_lines(spark: SparkSession, exports: Source) -> DataFrame:
    """Read raw lines from a CSV file or directory, or from a table of already numbered lines."""
    description = "the CSV exports"
    if not isinstance(exports, DataFrame) and not is_parquet(
        spark, exports, description
    ):
        return with_file_position(spark.read.text(exports, recursiveFileLookup=True))
    return read_table(spark, exports, description, EXPORT_LINES_SCHEMA.names)


def run_ingest_job(spark: SparkSession, exports: Source, output: str) -> IngestResult:
    """Load CSV exports into the ``transactions`` and ``quarantine`` tables under ``output``."""
    with cached(validate_lines(read_export_lines(spark, exports))) as validated:
        outcome_counts = dict(validated.groupBy("outcome").count().collect())
        transactions, quarantine = run_concurrently(
            spark,
            lambda: write_table(
                get_accepted_records(validated), f"{output}/transactions"
            ),
            lambda: write_table(
                get_quarantined_lines(validated), f"{output}/quarantine"
            ),
        )
    logger.info("Lines by outcome: %s", outcome_counts)
    return IngestResult(transactions, quarantine, outcome_counts)
