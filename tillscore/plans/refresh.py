"""Incrementally refresh per-customer tables as new and corrected transactions are merged into the history."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.operators.census import FREQ_COL, Census
from tillscore.operators.history import TransactionHistory
from tillscore.operators.joins import KeySet, fits_broadcast
from tillscore.operators.popularity import (
    ITEM_COL,
    PURCHASE,
    unpivot_items,
    mean_popularity,
    update_popularity_sums,
    count_purchases,
    recompute_popularity_sums,
)
from tillscore.operators.profiles import (
    MODE_COLUMNS,
    POPULARITY_COLUMNS,
    ProfileSpec,
    compute_customer_statistics,
    with_transaction_features,
)
from tillscore.operators.rfm import (
    REQUIRED_COLUMNS,
    aggregate_customer_activity,
    rfm_from_activity,
    update_customer_activity,
)
from tillscore.schema import CUSTOMER_ID_COL, TRANSACTION_ID_COL
from tillscore.session import run_concurrently
from tillscore.sources.scratch import materialize, temporary_tables
from tillscore.sources.tables import Source, read_table, read_transactions
from tillscore.sources.versioned import TOMBSTONE_COLUMN, VersionedTable

# Updates a derived table from one history version to a later one: (changes, from_version, to_version).
_UpdateFn = Callable[[DataFrame, int, int], None]

# Updating a stored purchase count costs several times more than counting a transaction. Popularity is therefore fully
# recomputed when the changes, or the counts they affect, exceed both this row limit and their fraction of all counts.
_RECOUNT_ROWS = 20_000
_CHANGED_FRACTION_THRESHOLD = 0.01
_AFFECTED_FRACTION_THRESHOLD = 0.25


class CustomerStore:
    """A directory containing the transaction ``history`` and the per-customer tables derived from it.

    Each derived table is committed under the history version it reflects. A refresh applies the changes since that
    version, so an interrupted refresh can always be resumed by rerunning it. It reads only the replaced transactions,
    the transactions of affected customers, and the stored counts of affected products and providers.
    If a delivery affects a large fraction of those counts, popularity is fully recomputed from the history instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        profiles: bool = True,
        measures: bool = True,
    ):
        self.spark = spark
        self.history = TransactionHistory(spark, f"{path}/history", by_customer=True)
        self._activity = VersionedTable(spark, f"{path}/activity", CUSTOMER_ID_COL)
        self._statistics = VersionedTable(spark, f"{path}/statistics", CUSTOMER_ID_COL)
        self._combinations = VersionedTable(spark, f"{path}/combinations", FREQ_COL)
        self._popularity = VersionedTable(spark, f"{path}/popularity", CUSTOMER_ID_COL)
        self._purchases = VersionedTable(
            spark, f"{path}/purchases", PURCHASE, lookup_columns=[ITEM_COL]
        )
        self._derived: dict[VersionedTable, tuple[Callable[[int], None], _UpdateFn]] = (
            {}
        )
        if measures:
            self._derived[self._activity] = self._build_activity, self._update_activity
        if profiles:
            self._derived[self._statistics] = (
                self._build_statistics,
                self._update_statistics,
            )
            self._derived[self._popularity] = (
                self._build_popularity,
                self._update_popularity,
            )

    def rfm(self) -> DataFrame:
        """Return the current RFM metrics. Recency is computed on read, as each new sale changes it for all customers."""
        return rfm_from_activity(self._activity.read())

    def profiles(self) -> DataFrame:
        """Return the current profiles: per-customer statistics joined with popularity, which changes with every sale."""
        spec = ProfileSpec.standard(self._no_transactions())
        profiles = self._statistics.read()
        if spec.popularity:
            means = map(mean_popularity, spec.popularity)
            profiles = profiles.join(
                self._popularity.read(), CUSTOMER_ID_COL, "left"
            ).select("*", *means)
        return profiles.select(*spec.columns)

    def refresh(self) -> None:
        """Build the derived tables, or incrementally update them to the latest history version."""
        version = self.history.version()
        tables = [
            table
            for table in self._derived
            if table is not self._popularity or self._popularity_columns()
        ]
        table_versions = {table: table.version() for table in tables}
        for from_version in set(table_versions.values()) - {version}:
            handlers = [
                self._derived[table]
                for table in tables
                if table_versions[table] == from_version
            ]
            with temporary_tables(self.spark):
                if from_version is None:
                    run_concurrently(
                        self.spark, *(partial(build, version) for build, _ in handlers)
                    )
                else:
                    changes = self._stored_changes(from_version, version)
                    run_concurrently(
                        self.spark,
                        *(
                            partial(update, changes, from_version, version)
                            for _, update in handlers
                        ),
                    )

    def _no_transactions(self) -> DataFrame:
        return self.spark.createDataFrame([], self.history.schema())

    def _popularity_columns(self) -> list[str]:
        return [
            name for name in POPULARITY_COLUMNS if name in self.history.schema().names
        ]

    def _stored_changes(self, after: int, until: int) -> DataFrame:
        changes = self.history.changes(after, until)
        required_cols = (*REQUIRED_COLUMNS, *POPULARITY_COLUMNS, *MODE_COLUMNS, "sign")
        return materialize(
            changes.select(*(name for name in changes.columns if name in required_cols))
        )

    def _build_activity(self, version: int) -> None:
        self._activity.replace(
            aggregate_customer_activity(self.history.read(version, by=CUSTOMER_ID_COL)),
            version,
        )

    def _update_activity(
        self, changes: DataFrame, from_version: int, version: int
    ) -> None:
        """Upsert the affected customers and delete those with no remaining transactions.

        The history is re-read only for customers whose aggregates cannot be updated incrementally.
        """
        updated = materialize(
            update_customer_activity(
                self._activity.read(from_version, KeySet.of(changes, CUSTOMER_ID_COL)),
                changes,
            )
        )
        upserts = updated.filter("NOT stale").drop("stale")
        stale = updated.filter("stale")
        if not stale.isEmpty():
            upserts = upserts.union(
                aggregate_customer_activity(
                    self.history.read(version, KeySet.of(stale, CUSTOMER_ID_COL))
                )
            )
        self._activity.upsert(
            upserts.withColumn(TOMBSTONE_COLUMN, F.col("transactions") == 0), version
        )

    def _build_statistics(self, version: int, census: Census | None = None) -> None:
        transactions = self.history.read(version, by=CUSTOMER_ID_COL)
        self._statistics.replace(
            compute_customer_statistics(
                transactions, census=census or self._census(version)
            ),
            version,
        )

    def _update_statistics(
        self, changes: DataFrame, from_version: int, version: int
    ) -> None:
        """Recompute statistics for the affected customers and delete those with no remaining transactions."""
        affected_keys = KeySet.of(
            changes.dropna(subset=CUSTOMER_ID_COL), CUSTOMER_ID_COL
        )
        census = self._census(version, changes, from_version)
        if (
            not fits_broadcast(affected_keys.values)
            and affected_keys.values.count() > _RECOUNT_ROWS
        ):
            # Filtering to these customers would shuffle the history, which costs more than a full rebuild.
            self._build_statistics(version, census)
            return
        recomputed = compute_customer_statistics(
            self.history.read(version, affected_keys), census=census
        )
        upserts = affected_keys.values.join(
            recomputed.withColumn(TOMBSTONE_COLUMN, F.lit(False)),
            CUSTOMER_ID_COL,
            "left",
        )
        self._statistics.upsert(upserts.fillna({TOMBSTONE_COLUMN: True}), version)

    def _census(
        self,
        version: int,
        changes: DataFrame | None = None,
        from_version: int | None = None,
    ) -> Census | None:
        """Update and return the level combination counts used for modes, persisted to avoid a scan on each refresh."""
        if not (
            columns := [
                name for name in MODE_COLUMNS if name in self.history.schema().names
            ]
        ):
            return None
        if (stored_version := self._combinations.version()) != version:
            if from_version is not None and stored_version == from_version:
                partial_counts = self._combinations.read().union(
                    with_transaction_features(changes).select(*columns, "sign")
                )
            else:
                partial_counts = with_transaction_features(
                    self.history.read(version)
                ).withColumn(FREQ_COL, F.lit(1))
            counts = partial_counts.groupBy(*columns).agg(
                F.sum(FREQ_COL).alias(FREQ_COL)
            )
            self._combinations.replace(counts.filter(F.col(FREQ_COL) > 0), version)
        combinations = self._combinations.read()
        return Census(combinations, combinations.select(FREQ_COL).limit(0))

    def _build_popularity(self, version: int) -> None:
        columns = self._popularity_columns()
        transactions = self.history.read(version, by=CUSTOMER_ID_COL)
        purchases = materialize(
            count_purchases(transactions.withColumn("sign", F.lit(1)), columns)
        )
        if self._purchases.version() != version:
            self._purchases.replace(purchases.drop("before"), version)
        self._popularity.replace(update_popularity_sums(purchases, columns), version)

    def _update_popularity(
        self, changes: DataFrame, from_version: int, version: int
    ) -> None:
        """Update the purchase counts of the affected items, then the popularity sums of the customers who bought them.

        A full recompute neither uses nor updates the purchase counts; the next small delivery rebuilds them.
        """
        columns = self._popularity_columns()
        if (items := self._items_worth_adjusting(changes, columns)) is None:
            transactions = self.history.read(version, by=CUSTOMER_ID_COL)
            popularity = Census.take(transactions, [], columns).popularity
            self._popularity.replace(
                recompute_popularity_sums(transactions, popularity), version
            )
            return
        if self._purchases.version() not in (from_version, version):
            self._build_popularity(version)
            return
        purchases = materialize(
            count_purchases(changes, columns, self._purchases.read(from_version, items))
        )
        if self._purchases.version() != version:
            self._purchases.upsert(
                purchases.filter("now <> before").withColumn(
                    TOMBSTONE_COLUMN, F.col("now") == 0
                ),
                version,
            )
        self._popularity.replace(
            update_popularity_sums(
                purchases, columns, self._popularity.read(from_version)
            ),
            version,
        )

    def _items_worth_adjusting(
        self, changes: DataFrame, columns: list[str]
    ) -> KeySet | None:
        """Return the items affected by the changes, or None if a full recompute is cheaper than an incremental update."""

        def exceeds_threshold(row_count: int, fraction: float) -> bool:
            return (
                row_count > _RECOUNT_ROWS
                and row_count > fraction * self._purchases.read().count()
            )

        if exceeds_threshold(changes.count(), _CHANGED_FRACTION_THRESHOLD):
            return None
        items = KeySet.of(unpivot_items(changes, columns), ITEM_COL)
        return (
            None
            if exceeds_threshold(
                self._purchases.read(among=items).count(), _AFFECTED_FRACTION_THRESHOLD
            )
            else items
        )


def run_refresh_job(
    spark: SparkSession,
    deliveries: Source,
    output: str,
    transactions: Source | None = None,
) -> DataFrame:
    """Merge deliveries into the history under ``output`` and refresh the customer profiles.

    The first run requires ``transactions`` for the initial load of the history; later runs ignore it.
    """
    deliveries = read_table(
        spark,
        deliveries,
        "the deliveries",
        [TRANSACTION_ID_COL, "delivery_id", "received_at"],
    )
    store = CustomerStore(spark, output, measures=False)
    if transactions is not None and store.history.version() is None:
        store.history.start(
            read_transactions(
                spark, transactions, [TRANSACTION_ID_COL, CUSTOMER_ID_COL]
            )
        )
    store.refresh()
    store.history.merge(deliveries)
    store.refresh()
    return store.profiles()
