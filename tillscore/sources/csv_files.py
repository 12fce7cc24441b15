"""Read and write CSV with a header row, the format of incoming transactions and exported feature tables."""

import re
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from tillscore.errors import MissingInputError, UnusableDataError
from tillscore.functions.barrier import pushdown_barrier
from tillscore.functions.csv_records import (
    NULL_MARKERS,
    null_if_missing,
    record_fields,
    cast_field_sql,
)
from tillscore.functions.names import column_sql, plain_name, with_sanitised_names
from tillscore.operators.ingest import infer_field_types
from tillscore.session import run_concurrently, session_settings
from tillscore.sources import commits, files
from tillscore.sources.outputs import replace_output

SCHEMA_FILE = "_schema.json"

_RFC_4180_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Without this setting, Spark rejects column names that differ only in case, as one-hot column names can.
_CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}
_NON_FINITE_PATTERN = r"(?i)\A[+-]?(?:nan|inf|infinity)\z"


def write_csv(
    table: DataFrame, path: str, attach: Callable[[str], None] | None = None
) -> None:
    """Write the table as CSV with a header row, replacing this run's previous output at ``path``.

    Null and NaN are written as empty fields. The schema is saved in a sidecar file, so ``read_csv`` can skip type
    inference. ``attach`` receives the staging directory and may write extra files whose names start with ``_``.
    """
    nan_to_null_exprs = [
        (
            f"nanvl({column_sql(field.name)}, NULL)"
            if isinstance(field.dataType, (DoubleType, FloatType))
            else column_sql(field.name)
        )
        for field in table.schema
    ]
    df = with_sanitised_names(table).selectExpr(*nan_to_null_exprs).toDF(*table.columns)
    spark = table.sparkSession
    has_strings = any(isinstance(field.dataType, StringType) for field in table.schema)

    def write_data_and_schema(folder: str) -> None:
        with session_settings(
            spark, _CASE_SENSITIVE_CONF if _has_duplicate_names(table.columns) else {}
        ):
            df.write.options(**_RFC_4180_OPTIONS).csv(
                folder, mode="append", header=True
            )
        multi_line = "\n" in "".join(table.columns) or (
            has_strings and _has_multiline_records(spark, folder)
        )
        metadata = {"schema": table.schema.jsonValue(), "multi_line": multi_line}
        files.write_json(spark, f"{folder}/{SCHEMA_FILE}", metadata)

    writers = [write_data_and_schema, attach] if attach else [write_data_and_schema]
    replace_output(
        spark,
        path,
        lambda folder: run_concurrently(
            spark, *(partial(write, folder) for write in writers)
        ),
    )


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    empty_type: str = "DOUBLE",
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or directory with a header row.

    Output of ``write_csv`` is read with its saved schema. Other files are validated in a single pass that also infers
    the type of each column not in ``types``; all-null columns default to ``empty_type``. The read fails on malformed
    quoting, a wrong field count, text in a numeric column or mismatched headers; use the ingest job for such input.
    Each line is one record and large files are split across tasks, unless ``multi_line`` is set to allow line breaks
    in quoted fields.
    """
    path = commits.resolve_data_path(spark, path)
    files.require_path(spark, path, "the CSV input")
    if files.exists(spark, f"{path}/{SCHEMA_FILE}"):
        metadata = files.read_json(spark, f"{path}/{SCHEMA_FILE}", "the CSV schema")
        schema = StructType.fromJson(metadata["schema"])
        # Set nullValue to a sentinel that never occurs in the data, so "" is read as an empty string rather than null.
        return _scan_csv(
            spark,
            path,
            schema,
            multiLine=metadata["multi_line"],
            lineSep="\n",
            nullValue="\uffff",
        )

    names = read_csv_header(spark, path)
    raw_schema = StructType([StructField(name, StringType()) for name in names])
    df = with_sanitised_names(
        _scan_csv(
            spark,
            path,
            raw_schema,
            multiLine=multi_line,
            unescapedQuoteHandling="RAISE_ERROR",
        )
    )
    df = df.select(*(null_if_missing(F.col(name)).alias(name) for name in df.columns))
    df = df.filter(~_is_header(F.array(*df.columns), names))
    records = (
        df.select(F.array(*df.columns).alias("fields"))
        if multi_line
        else _parse_records_strict(spark, path, names)
    )
    types = _validate_and_infer_types(records, names, types or {}, empty_type)
    return df.selectExpr(
        *(cast_field_sql(column_sql(name), types[name]) for name in names)
    ).toDF(*names)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of a CSV file or directory."""
    file = files.find_first_data_file(spark, commits.resolve_data_path(spark, path))
    header = (
        file
        and spark.read.options(**_RFC_4180_OPTIONS)
        .csv(re.sub(r"([*?\[\]{}\\])", r"\\\1", file))
        .first()
    )
    if not header:
        raise MissingInputError(f"Cannot find a CSV header at {path}")
    return [name or "" for name in header]


def with_file_position(lines: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file path and the byte offset of its split."""
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def _has_duplicate_names(names: list[str]) -> bool:
    return len({name.casefold() for name in names}) < len(names)


def _scan_csv(
    spark: SparkSession, path: str, schema: StructType, **options: Any
) -> DataFrame:
    reader = spark.read.options(
        **_RFC_4180_OPTIONS, **options, header=True, mode="FAILFAST"
    )
    if not _has_duplicate_names(schema.names):
        return reader.csv(path, schema, enforceSchema=False)
    sanitised_schema = StructType(
        [StructField(plain_name(field.name), field.dataType) for field in schema]
    )
    return reader.csv(path, sanitised_schema).toDF(*schema.names)


def _has_multiline_records(spark: SparkSession, folder: str) -> bool:
    """Check for line breaks in quoted fields, which make files unsplittable. Assumes our own well-formed output."""
    has_unbalanced_quotes = F.regexp_count("value", F.lit('"')) % 2 == 1
    lines = spark.read.text(f"{folder}/*.csv", lineSep="\n")
    return not lines.filter(
        F.col("value").contains('"') & has_unbalanced_quotes
    ).isEmpty()


def _is_header(fields: Column, names: list[str]) -> Column:
    return fields == F.lit(
        [None if name in NULL_MARKERS else name for name in names]
    ).cast("array<string>")


def _parse_records_strict(
    spark: SparkSession, path: str, names: list[str]
) -> DataFrame:
    """Parse non-empty, non-header lines into ``fields``, failing on bad quoting that Spark's reader would repair."""
    line, fields = F.col("line_text"), F.col("fields")
    lines = with_file_position(spark.read.text(path)).filter(line != "")
    error_message = F.format_string(
        f"%s has a line that is not {len(names)} well-quoted fields: %.200s",
        "file_name",
        "line_text",
    )
    validated_fields = F.when(F.array_size(fields) == len(names), fields).otherwise(
        F.raise_error(error_message)
    )
    parsed_df = lines.withColumn("fields", pushdown_barrier(record_fields(line)))
    return parsed_df.select(validated_fields.alias("fields")).filter(
        ~_is_header(fields, names)
    )


def _validate_and_infer_types(
    records: DataFrame,
    names: list[str],
    declared_types: Mapping[str, str],
    empty_type: str,
) -> dict[str, str]:
    """Return each column's type. In declared DOUBLE columns, NaN and infinity count as missing; other text fails."""
    fields = [F.col("fields")[index] for index in range(len(names))]
    cleaned_fields = [
        (
            F.when(~x.rlike(_NON_FINITE_PATTERN), x)
            if declared_types.get(name) == "DOUBLE"
            else x
        )
        for name, x in zip(names, fields)
    ]
    try:
        column_stats = infer_field_types(
            records.select(F.array(*cleaned_fields).alias("fields")), names
        ).collect()
    except PySparkException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        hint = "The ingest job quarantines such lines; quoted line breaks need the multi-line option."
        raise UnusableDataError(
            f"{error.getMessageParameters()['errorMessage']}\n{hint}"
        ) from None

    types = {}
    for stats in column_stats:
        name, has_values = (
            stats.column_name,
            stats.integer_fields + stats.decimal_fields + stats.text_fields > 0,
        )
        types[name] = declared_types.get(
            name, stats.inferred_type if has_values else empty_type
        )
        mismatch_counts = {
            "DOUBLE": stats.text_fields,
            "BIGINT": stats.text_fields + stats.decimal_fields,
        }
        if count := mismatch_counts.get(types[name]):
            raise UnusableDataError(
                f"{count} fields of {name} are not {types[name]}; the ingest job lists such lines"
            )
    return types
