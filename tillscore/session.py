"""Helpers for creating a Spark session and sharing it between the steps of a job."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The JVM does not JIT-compile methods over 8000 bytes, which codegen would otherwise produce for wide feature tables.
_DEFAULT_SPARK_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@contextmanager
def job_session(app_name: str = "tillscore") -> Iterator[SparkSession]:
    """Yield a Spark session for a command-line job; master, memory and directories come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    with default_session_settings(spark, _DEFAULT_SPARK_CONF):
        yield spark


def default_session_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    return session_settings(
        spark,
        {key: defaults[key] for key in defaults if spark.conf.get(key, None) is None},
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark steps in a thread pool and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from driver-side records and a DDL schema without launching a Spark task."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )
