"""A keyed, merge-on-read Parquet table that supports upserts without a full rewrite.

Each upsert commits a delta containing only the inserted, updated and deleted rows. Reads merge the deltas with the
latest base snapshot, which is not shuffled as long as the set of changed keys is small enough to broadcast.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from tillscore.errors import MissingInputError
from tillscore.operators.joins import KeySet, fits_broadcast, exclude_matching_keys
from tillscore.session import run_concurrently
from tillscore.sources import commits, files
from tillscore.sources.commits import Commit

TOMBSTONE_COLUMN = "_removed"

_UPSERT = "upsert"
# Compaction rewrites the base snapshot only once the deltas reach this fraction of its size.
_REWRITE_SHARE = 0.25
# Parquet skips data at page granularity, so a lookup reads at least this many rows from a file.
_PAGE_ROW_LIMIT = 2_000


class VersionedTable:
    """A versioned table at ``path`` whose deltas are compacted after every ``compact_after`` upserts.

    Set ``repeated_keys`` if a base snapshot may contain multiple rows per key; keys must then be non-null. One sorted
    copy of the base snapshot is stored for each of the ``lookup_columns``, to enable data skipping on that column.
    With ``keep_history`` all versions stay readable; otherwise a long-running writer deletes its own obsolete versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        compact_after: int = 16,
        repeated_keys: bool = False,
        lookup_columns: Sequence[str] = (),
        keep_history: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.compact_after = compact_after
        self.repeated_keys = repeated_keys
        self.lookup_columns = list(lookup_columns) or [key]
        self.keep_history = keep_history
        self._known_schema: StructType | None = None
        self._own_folders: list[str] = []
        self._key_spans: dict[str, Column] = {}

    def version(self) -> int | None:
        """Return the latest committed version, or None before the first commit."""
        commit = commits.get_latest_commit(self.spark, self.path)
        return commit and commit.version

    def schema(self) -> StructType:
        """Return the table schema. Requires at least one commit."""
        if self._known_schema is None:
            self._known_schema = self.spark.read.parquet(
                self._full_copy(self._commit_at(None), self.key)
            ).schema
        return self._known_schema

    def read(
        self,
        version: int | None = None,
        among: KeySet | None = None,
        by: str | None = None,
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest), optionally filtered to the values in ``among``.

        ``by`` selects which lookup column's sorted copy to read, reducing the shuffle when grouping by that column.
        """
        commit = self._commit_at(version)
        apply_filter = among.select if among else lambda rows: rows
        reader = self.spark.read.schema(self.schema())
        base_df = reader.parquet(
            self._full_copy(commit, by or (among.column if among else self.key))
        )
        if among and among.column == self.key and self.repeated_keys:
            base_df = replace(
                among, values=self._possibly_stored(among.values, commit)
            ).select(base_df)
        else:
            base_df = apply_filter(base_df)
        if not (delta_dirs := commit.folders[1:]):
            return base_df
        changes = self._read_changes(delta_dirs)
        if among and among.column == self.key:
            changes = changes.filter(among.bounds)
        changed_keys = changes.select(self.key)
        if self.repeated_keys:
            unchanged_df = exclude_matching_keys(
                base_df, self._possibly_stored(changed_keys, commit)
            )
        else:
            unchanged_df = base_df.join(
                changed_keys,
                base_df[self.key].eqNullSafe(changed_keys[self.key]),
                "left_anti",
            )
        return unchanged_df.union(
            apply_filter(
                self._latest(changes, len(delta_dirs))
                .filter(~F.col(TOMBSTONE_COLUMN))
                .drop(TOMBSTONE_COLUMN)
            )
        )

    def changed_rows(self, after: int, until: int) -> DataFrame:
        """Return the latest upserted row for each key in the version range ``(after, until]``."""
        newer_commits = takewhile(
            lambda commit: commit.version > after,
            commits.iter_commits_newest_first(self.spark, self.path),
        )
        delta_dirs = [
            commit.folder
            for commit in newer_commits
            if commit.version <= until and commit.note == _UPSERT
        ]
        return self._latest(self._read_changes(delta_dirs[::-1]), len(delta_dirs))

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Commit a new version that overwrites the table contents with ``rows``."""
        self._commit_full(rows, self._new_version(version))

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert one row per key, replacing all existing rows with that key.

        A row whose optional ``TOMBSTONE_COLUMN`` is true deletes its key instead.
        """
        if TOMBSTONE_COLUMN not in rows.columns:
            rows = rows.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        if (previous := commits.get_latest_commit(self.spark, self.path)) is None:
            self.replace(
                rows.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN), version
            )
            return
        changes = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema()),
            TOMBSTONE_COLUMN,
        )
        commit = self._commit_changes(
            changes, self._new_version(version), previous.names, _UPSERT
        )
        if len(commit.names) > self.compact_after:
            self._compact(commit)

    def _compact(self, commit: Commit) -> None:
        delta_dirs = commit.folders[1:]
        delta_bytes = sum(files.size(self.spark, folder) for folder in delta_dirs)
        if delta_bytes >= _REWRITE_SHARE * files.size(
            self.spark, self._full_copy(commit, self.key)
        ):
            self._commit_full(self.read(), commit.version)
        else:
            compacted_changes = self._latest(
                self._read_changes(delta_dirs), len(delta_dirs)
            )
            self._commit_changes(compacted_changes, commit.version, commit.names[:1])

    def _commit_changes(
        self,
        changes: DataFrame,
        version: int,
        parent_names: list[str],
        note: str | None = None,
    ) -> Commit:
        write = partial(_write_sorted, changes, self.lookup_columns[0])
        commit = commits.add(self.spark, self.path, write, version, parent_names, note)
        self._own_folders.append(commit.folder)
        return commit

    def _commit_full(self, rows: DataFrame, version: int) -> None:
        def write_sorted_copy(folder: str, column: str) -> None:
            # Keys arrive mostly in order, so sorting within partitions is enough for them and avoids a shuffle.
            partitioned_df = (
                rows
                if column == self.key
                else rows.repartitionByRange(column, self.key)
            )
            _write_sorted(partitioned_df, column, f"{folder}/by_{column}")

        def write_snapshot(folder: str) -> None:
            run_concurrently(
                self.spark,
                *(
                    partial(write_sorted_copy, folder, column)
                    for column in self.lookup_columns
                ),
            )

        previous = commits.get_latest_commit(self.spark, self.path)
        self._own_folders.append(
            commits.add(self.spark, self.path, write_snapshot, version).folder
        )
        self._known_schema = rows.schema
        # Retain the previous base snapshot and its deltas for reads that are still in progress.
        while (
            previous
            and not self.keep_history
            and self._own_folders[0] < previous.folders[0]
        ):
            files.delete_owned_path(self.spark, self._own_folders.pop(0))

    def _new_version(self, requested: int | None) -> int:
        current = self.version()
        next_version = 0 if current is None else current + 1
        if requested is not None and requested < next_version:
            raise ValueError(
                f"{self.path} is already at version {current}; cannot commit version {requested}"
            )
        return next_version if requested is None else requested

    def _commit_at(self, version: int | None) -> Commit:
        for commit in commits.iter_commits_newest_first(self.spark, self.path):
            if version is None or commit.version <= version:
                return commit
        raise MissingInputError(f"Cannot find a committed table at {self.path}")

    def _full_copy(self, commit: Commit, column: str) -> str:
        """Return the path of the base snapshot copy sorted by ``column``, falling back to the first available copy."""
        copy_names = files.list_names(self.spark, commit.folders[0])
        return f"{commit.folders[0]}/{f'by_{column}' if f'by_{column}' in copy_names else copy_names[0]}"

    def _possibly_stored(self, keys: DataFrame, commit: Commit) -> DataFrame:
        """Prune join keys to the base snapshot's min/max key range if there are too many to broadcast.

        Keys outside that range cannot match. If the remaining keys are still too large to broadcast, the join shuffles.
        """
        if fits_broadcast(keys):
            return keys
        if (base_path := self._full_copy(commit, self.key)) not in self._key_spans:
            key = F.col(self.key)
            min_key, max_key = (
                self.spark.read.schema(self.schema())
                .parquet(base_path)
                .agg(F.min(key), F.max(key))
                .collect()[0]
            )
            self._key_spans[base_path] = key.between(min_key, max_key)
        return keys.filter(self._key_spans[base_path])

    def _read_changes(self, delta_dirs: list[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self.schema(), StructField(TOMBSTONE_COLUMN, BooleanType())])
        )
        deltas = (
            reader.parquet(folder).withColumn("_layer", F.lit(index))
            for index, folder in enumerate(delta_dirs)
        )
        return reduce(DataFrame.union, deltas)

    def _latest(self, changes: DataFrame, num_deltas: int) -> DataFrame:
        if num_deltas > 1:
            key_window = Window.partitionBy(self.key).orderBy(F.desc("_layer"))
            changes = changes.withColumn(
                "_age", F.row_number().over(key_window)
            ).filter("_age = 1")
        return changes.drop("_layer", "_age")


def _write_sorted(rows: DataFrame, column: str, folder: str) -> None:
    rows.sortWithinPartitions(column).write.option(
        "parquet.page.row.count.limit", _PAGE_ROW_LIMIT
    ).parquet(folder)
