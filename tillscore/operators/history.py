"""Versioned transaction history with upserts for new, late-arriving and corrected transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillscore.operators.joins import KeySet, exclude_matching_keys
from tillscore.schema import CUSTOMER_ID_COL, TRANSACTION_ID_COL
from tillscore.sources.scratch import materialize, temporary_tables
from tillscore.sources.versioned import TOMBSTONE_COLUMN, VersionedTable

# Versions of a transaction are ordered by time received, then by position in the feed's log.
_VERSION_COLUMN_TYPES = {"received_at": "timestamp_ntz", "delivery_id": "long"}


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each transaction, using an aggregation to avoid skew on frequently updated ids."""
    latest = F.max_by(
        F.struct(*deliveries.drop(TRANSACTION_ID_COL).columns),
        F.struct(*_VERSION_COLUMN_TYPES),
    )
    return (
        deliveries.groupBy(TRANSACTION_ID_COL)
        .agg(latest.alias("delivery"))
        .select(TRANSACTION_ID_COL, "delivery.*")
    )


def apply_deliveries(transactions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the rows a ``TransactionHistory`` would hold after a merge, without copying the transactions."""
    latest_df = materialize(
        get_latest_deliveries(deliveries).select(*transactions.columns)
    )
    return exclude_matching_keys(
        transactions, latest_df.select(TRANSACTION_ID_COL)
    ).union(latest_df)


class TransactionHistory:
    """A versioned table of transactions, each stored with its delivery metadata.

    A delivery is applied only if it is newer than the stored row, so merges are idempotent and the result is
    independent of batching and order. A merge writes only the rows it changes.

    Files are sorted by transaction id, so looking up the rows that a delivery replaces skips most files.
    ``by_customer`` maintains a second copy, sorted by customer, for data skipping on customer lookups.
    """

    def __init__(self, spark: SparkSession, path: str, by_customer: bool = False):
        lookup_columns = (
            [TRANSACTION_ID_COL, CUSTOMER_ID_COL]
            if by_customer
            else [TRANSACTION_ID_COL]
        )
        self._table = VersionedTable(
            spark,
            path,
            TRANSACTION_ID_COL,
            repeated_keys=True,
            lookup_columns=lookup_columns,
            keep_history=True,
        )

    def start(self, transactions: DataFrame) -> None:
        """Load the transactions that predate the feed, including duplicates, unless the table is already initialised."""
        if self._table.version() is None:
            null_version_cols = {
                name: F.lit(None).cast(sql_type)
                for name, sql_type in _VERSION_COLUMN_TYPES.items()
            }
            self._table.replace(transactions.withColumns(null_version_cols))

    def version(self) -> int | None:
        """Return the table version, which increases with every merge."""
        return self._table.version()

    def schema(self) -> StructType:
        """Return the transaction schema, without the version columns."""
        return StructType(
            [
                field
                for field in self._table.schema()
                if field.name not in _VERSION_COLUMN_TYPES
            ]
        )

    def read(
        self,
        version: int | None = None,
        among: KeySet | None = None,
        by: str | None = None,
    ) -> DataFrame:
        """Read the transactions as of a version (the latest by default), optionally filtered by id or customer.

        If ``by`` is the customer column, reads from the copy sorted by customer, if there is one.
        """
        return self._table.read(version, among, by).drop(*_VERSION_COLUMN_TYPES)

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert each transaction's latest delivery, replacing all its rows. Stale deliveries are ignored."""
        latest_df = get_latest_deliveries(deliveries)
        row_version = F.struct(*_VERSION_COLUMN_TYPES)
        with temporary_tables(deliveries.sparkSession):
            if self.version() != 0:
                latest_df = materialize(latest_df)
                stored_df = self._table.read(
                    among=KeySet.of(latest_df, TRANSACTION_ID_COL)
                ).filter("delivery_id IS NOT NULL")
                applied_df = stored_df.select(
                    F.col(TRANSACTION_ID_COL).alias("applied_id"),
                    row_version.alias("applied_version"),
                )
                is_stale = (F.col(TRANSACTION_ID_COL) == F.col("applied_id")) & (
                    row_version <= F.col("applied_version")
                )
                latest_df = latest_df.join(applied_df, is_stale, "left_anti")
            self._table.upsert(latest_df)

    def changes(self, from_version: int, to_version: int) -> DataFrame:
        """Return the changes between two versions: added rows with ``sign`` 1 and replaced rows with -1."""
        added_df = self._table.changed_rows(from_version, to_version).drop(
            TOMBSTONE_COLUMN
        )
        replaced_df = self._table.read(
            from_version, KeySet.of(added_df, TRANSACTION_ID_COL)
        )
        return (
            added_df.withColumn("sign", F.lit(1))
            .union(replaced_df.withColumn("sign", F.lit(-1)))
            .drop(*_VERSION_COLUMN_TYPES)
        )
