"""Store intermediate tables in the cluster's shared checkpoint directory, so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillscore.errors import MissingInputError
from tillscore.functions.names import with_sanitised_names
from tillscore.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_FILES_PER_CORE = 2
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*])?")
# Paths of the tables written in the innermost ``temporary_tables`` block, or None outside any block.
_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_block", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if root is None:
        if not _LOCAL_MASTER_PATTERN.fullmatch(context.master):
            raise MissingInputError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tillscore-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory, namespaced by application id."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_checkpoint_root(spark)}/tillscore-{app_id}/{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    Using Parquet enables column pruning downstream and gives the planner size statistics.
    """
    return _store(rows, _scoped_scratch_paths.get())


def materialize_compacted(rows: DataFrame) -> DataFrame:
    """Coalesce and ``materialize`` into a few files per core, to avoid one small file per shuffle partition."""
    return materialize(
        rows.coalesce(
            _FILES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
        )
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the tables that ``materialize`` created in the block. They must not be read afterwards.

    Yields a ``keep`` function that materializes a DataFrame in the enclosing scope, so it outlives the block.
    """
    outer_paths = _scoped_scratch_paths.get()
    scratch_paths = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield lambda rows: _store(rows, outer_paths)
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            files.delete_owned_path(spark, path)


def _store(rows: DataFrame, scratch_paths: list[str] | None) -> DataFrame:
    spark = rows.sparkSession
    path = work_folder(spark, "table")
    sanitised_df = with_sanitised_names(rows)
    sanitised_df.write.parquet(path)
    if scratch_paths is not None:
        scratch_paths.append(path)
    return spark.read.schema(sanitised_df.schema).parquet(path).toDF(*rows.columns)
