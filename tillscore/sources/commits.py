"""Commit log for resumable job state: stage results, pinned models and tables that support upserts.

Each write goes to a new subdirectory and becomes visible once the next numbered file in ``_commits`` references it.
Readers use the highest-numbered commit, so they never see a partial write. That commit is found by exponential
search, which avoids listing the entire log. Concurrent writers are not supported.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillscore.errors import MissingInputError
from tillscore.sources import files
from tillscore.sources.outputs import require_complete_output

_COMMIT_LOG_DIR = "_commits"


class Commit(NamedTuple):
    """A committed write under ``path``. ``names`` lists the active subdirectories, ending with the one it added."""

    path: str
    number: int
    version: int
    names: list[str]
    note: str | None

    @property
    def folders(self) -> list[str]:
        return [f"{self.path}/{name}" for name in self.names]

    @property
    def folder(self) -> str:
        return self.folders[-1]


def iter_commits_newest_first(spark: SparkSession, path: str) -> Iterator[Commit]:
    """Lazily read the commits under ``path``, newest first."""

    def is_commit_missing(number: int) -> bool:
        return not files.exists(spark, f"{path}/{_COMMIT_LOG_DIR}/{number}")

    upper_bound = 1
    while not is_commit_missing(upper_bound - 1):
        upper_bound *= 2
    for number in reversed(
        range(
            bisect_left(
                range(upper_bound - 1), True, upper_bound // 2, key=is_commit_missing
            )
        )
    ):
        yield Commit(
            path,
            number,
            **files.read_json(spark, f"{path}/{_COMMIT_LOG_DIR}/{number}", "a commit"),
        )


def get_latest_commit(spark: SparkSession, path: str) -> Commit | None:
    """Return the latest commit, or None if there are no commits."""
    return next(iter_commits_newest_first(spark, path), None)


def resolve_data_path(spark: SparkSession, path: str) -> str:
    """Return the latest commit's data directory, or ``path`` itself if the table has no commit log."""
    if not files.exists(spark, f"{path}/{_COMMIT_LOG_DIR}"):
        require_complete_output(spark, path)
        return path
    if (commit := get_latest_commit(spark, path)) is None:
        raise MissingInputError(f"No write to {path} has finished")
    return commit.folder


def add(
    spark: SparkSession,
    path: str,
    write_fn: Callable[[str], object],
    version: int | None = None,
    base_subdirs: Sequence[str] = (),
    note: str | None = None,
) -> Commit:
    """Write a new subdirectory with ``write_fn``, then commit it along with any existing ``base_subdirs``."""
    previous = get_latest_commit(spark, path)
    number = previous.number + 1 if previous else 0
    subdir = f"{number:010d}-{uuid.uuid4().hex[:12]}"
    entry = {
        "version": number if version is None else version,
        "names": [*base_subdirs, subdir],
        "note": note,
    }
    files.make_folder(spark, f"{path}/{_COMMIT_LOG_DIR}")
    write_fn(f"{path}/{subdir}")
    files.write_json(spark, f"{path}/{_COMMIT_LOG_DIR}/{number}", entry)
    return Commit(path, number, **entry)
