"""Write job output as a plain directory of files that any tool can read directly."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from tillscore.errors import MissingInputError, OutputExistsError
from tillscore.sources import files

_STAGING_PREFIX = "_draft-"
# A completed staging directory has this name while its files are being moved into place.
_SWAP_MARKER = "_swapping"

# Entries written by this process: output directory -> {entry name: modification time}.
_written_here: dict[str, dict[str, int]] = {}


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``OutputExistsError`` unless the directory is missing, empty or contains only this process's output."""
    owned_mtimes = _written_here.get(files.qualify_path(spark, path), {})
    if unowned_names := [
        name
        for name, mtime in _list_output_entries(spark, path).items()
        if owned_mtimes.get(name) != mtime
    ]:
        raise OutputExistsError(
            f"{path} holds {unowned_names[0]}, which this run did not write; remove the folder or choose another output"
        )


def replace_output(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` with a staging directory, then replace the contents of ``path`` with the staged files.

    The library only deletes files it wrote in the same run, so any other content raises an error instead of being
    hidden or merged. Staged files are invisible to readers, and a failed ``write`` leaves the previous output intact.
    """
    require_replaceable(spark, path)
    staging_dir = f"{path}/{_STAGING_PREFIX}{uuid.uuid4().hex}"
    swap_dir = f"{path}/{_SWAP_MARKER}"
    write(staging_dir)
    files.move(spark, staging_dir, swap_dir)
    for name in _written_here.pop(files.qualify_path(spark, path), {}):
        files.delete_owned_path(spark, f"{path}/{name}")
    for name in files.list_names(spark, swap_dir):
        files.move(spark, f"{swap_dir}/{name}", f"{path}/{name}")
    files.delete_owned_path(spark, swap_dir)
    _written_here[files.qualify_path(spark, path)] = _list_output_entries(spark, path)


def require_complete_output(spark: SparkSession, path: str) -> None:
    """Raise ``MissingInputError`` if a writer was interrupted while moving files into place, leaving partial output."""
    if files.exists(spark, f"{path}/{_SWAP_MARKER}"):
        raise MissingInputError(f"The last write to {path} did not finish")


def _list_output_entries(spark: SparkSession, path: str) -> dict[str, int]:
    return {
        name: mtime
        for name, mtime in files.get_modification_times(spark, path).items()
        if not name.startswith(_STAGING_PREFIX)
    }
