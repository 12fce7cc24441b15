"""File utilities for any Hadoop-compatible file system (local, HDFS or an object store)."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from tillscore.errors import MissingInputError, TillscoreError


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``MissingInputError`` if the path does not exist. ``what`` describes the input in the error message."""
    if not exists(spark, path):
        raise MissingInputError(f"Cannot find {what} at {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path: absolute and including its scheme."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the sorted names of a directory's direct children. A file returns its own name; a missing path, ``[]``."""
    return sorted(status.getPath().getName() for status in _list_statuses(spark, path))


def get_modification_times(spark: SparkSession, path: str) -> dict[str, int]:
    """Map each name from ``list_names`` to its modification time."""
    return {
        status.getPath().getName(): status.getModificationTime()
        for status in _list_statuses(spark, path)
    }


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the path of the first data file at or under ``path``, if any, without listing every file."""
    file_system, hadoop_path = locate(spark, path)
    root = file_system.makeQualified(hadoop_path).toString()
    file_iterator = file_system.listFiles(hadoop_path, True)
    while file_iterator.hasNext():
        file = file_iterator.next().getPath().toString()
        if not any(
            hidden_prefix in file.removeprefix(root) for hidden_prefix in ("/_", "/.")
        ):
            return file
    return None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = locate(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating parent directories as needed. The target must not exist."""
    file_system, source_path = locate(spark, source)
    _, target_path = locate(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise TillscoreError(f"Cannot move {source} to {target}")


def delete_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Only use this on paths the caller created in the current run."""
    file_system, hadoop_path = locate(spark, path)
    file_system.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str, what: str) -> str:
    """Read a small text file into a string."""
    require_path(spark, path, what)
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_leading_bytes(spark: SparkSession, path: str, length: int) -> bytes:
    """Read up to ``length`` bytes from the start of a file, for format detection."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically write fitted statistics or other metadata as JSON. Doubles round-trip exactly."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, temp_path, json.dumps(document, indent=2) + "\n")
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str, what: str) -> Any:
    """Read a document written by ``write_json``."""
    return json.loads(read_text(spark, path, what))


def _list_statuses(spark: SparkSession, path: str):
    file_system, hadoop_path = locate(spark, path)
    return (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
