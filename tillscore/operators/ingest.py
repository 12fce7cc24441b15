"""Validation of CSV export lines against the transaction schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillscore.functions.barrier import pushdown_barrier
from tillscore.functions.csv_records import (
    is_fast_path_valid,
    record_fields,
    cast_field_sql,
)
from tillscore.operators.reshape import fill_missing_series, series_name
from tillscore.schema import TRANSACTIONS_SCHEMA

SKIPPED = "skipped"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def validate_lines(
    lines: DataFrame, schema: StructType = TRANSACTIONS_SCHEMA
) -> DataFrame:
    """Validate each line, adding its ``outcome`` and its typed ``record`` or rejection reason.

    Empty lines and headers are skipped. A line is ``malformed`` if it has invalid quoting or the wrong
    number of fields, and a ``bad_number`` if a field, named in ``column_name``, cannot be cast to its type.
    """
    if "line_id" not in lines.columns:
        lines = lines.withColumn("line_id", F.monotonically_increasing_id())
    typed_fields_sql = ", ".join(
        f"{cast_field_sql(f'fields[{index}]', field.dataType.simpleString())} AS {field.name}"
        for index, field in enumerate(schema)
    )
    invalid_column_sql = " ".join(
        f"WHEN fields[{index}] IS NOT NULL AND record.{field.name} IS NULL THEN '{field.name}'"
        for index, field in enumerate(schema)
        if not isinstance(field.dataType, StringType)
    )
    parsed_df = (
        _split_records(lines, schema)
        .withColumn("record", pushdown_barrier(F.expr(f"struct({typed_fields_sql})")))
        .withColumn(
            "column_name", pushdown_barrier(F.expr(f"CASE {invalid_column_sql} END"))
        )
    )
    is_skipped = _is_skipped(schema)
    error = F.when(F.col("fields").isNull(), "malformed").when(
        F.col("column_name").isNotNull(), "bad_number"
    )
    reason = F.when(~is_skipped, error)
    return parsed_df.select(
        *lines.drop("line_text").columns,
        F.when(is_skipped, SKIPPED)
        .when(error.isNull(), ACCEPTED)
        .otherwise(QUARANTINED)
        .alias("outcome"),
        reason.alias("reason"),
        "column_name",
        F.when(reason.isNotNull(), F.col("line_text")).alias("line_text"),
        "record",
    )


def find_invalid_lines(
    lines: DataFrame, schema: StructType = TRANSACTIONS_SCHEMA
) -> DataFrame:
    """Return only the quarantined lines. Nearly all lines pass a single regex check and are never parsed."""
    candidates_df = lines.filter(~is_fast_path_valid(F.col("line_text"), schema))
    return get_quarantined_lines(validate_lines(candidates_df, schema))


def get_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the typed records of the lines that passed ``validate_lines``."""
    return validated_df.filter(F.col("outcome") == ACCEPTED).select("record.*")


def get_quarantined_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines rejected by ``validate_lines``, with the details needed to fix them.

    Lines from ``with_file_position`` are numbered here, which reads ``validated_df`` twice, so cache it.
    """
    quarantined_df = validated_df.filter(F.col("outcome") == QUARANTINED)
    if "line_no" not in validated_df.columns:
        quarantined_df = quarantined_df.join(
            _compute_line_offsets(validated_df), ["file_name", "split_start"]
        )
        quarantined_df = quarantined_df.withColumn(
            "line_no", F.col("line_id") + F.col("shift")
        )
    return quarantined_df.select(
        "line_id", "file_name", "line_no", "reason", "column_name", "line_text"
    )


def summarise_files(validated_df: DataFrame) -> DataFrame:
    """Count each file's lines by outcome and sum its accepted amounts as a control total."""
    outcome = F.col("outcome")
    return validated_df.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        *(
            F.count_if(outcome == name).alias(name)
            for name in (SKIPPED, ACCEPTED, QUARANTINED)
        ),
        F.coalesce(
            F.sum(F.when(outcome == ACCEPTED, F.col("record.amount"))), F.lit(0.0)
        ).alias("amount_sum"),
    )


def infer_line_types(
    lines: DataFrame, schema: StructType = TRANSACTIONS_SCHEMA
) -> DataFrame:
    """Parse the lines and run ``infer_field_types`` on all well-formed records."""
    return infer_field_types(_split_records(lines, schema), schema.names)


def infer_field_types(records: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Count the null, integer, decimal and text ``fields`` of each column and infer a type that fits them all."""
    type_code = F.expr(
        f"""CASE WHEN field IS NULL THEN 0
                 WHEN {cast_field_sql("field", "BIGINT")} IS NOT NULL THEN 1
                 WHEN {cast_field_sql("field", "DOUBLE")} IS NOT NULL THEN 2 ELSE 3 END"""
    )
    count_cols = ("null_fields", "integer_fields", "decimal_fields", "text_fields")
    counts_df = (
        records.select(F.posexplode("fields").alias("series", "field"))
        .select("series", type_code.alias("kind"))
        .groupBy("series")
        .agg(
            *(
                F.count_if(F.col("kind") == code).alias(name)
                for code, name in enumerate(count_cols)
            )
        )
    )
    inferred_type = (
        F.when(F.col("text_fields") > 0, "STRING")
        .when((F.col("integer_fields") > 0) & (F.col("decimal_fields") == 0), "BIGINT")
        .otherwise("DOUBLE")
    )
    return (
        fill_missing_series(counts_df, column_names)
        .fillna(0)
        .select(
            (F.col("series") + 1).cast("long").alias("position"),
            series_name(column_names).alias("column_name"),
            *count_cols,
            inferred_type.alias("inferred_type"),
        )
    )


def _compute_line_offsets(lines: DataFrame) -> DataFrame:
    """Compute the offset that converts each file split's consecutive line ids to line numbers within the file."""
    splits_df = lines.groupBy("file_name", "split_start").agg(
        F.count("*").alias("lines"), F.max("line_id").alias("last")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    return splits_df.select(
        "file_name", "split_start", (last_line_no - F.col("last")).alias("shift")
    )


def _is_skipped(schema: StructType) -> Column:
    line = F.col("line_text")
    return (line == "") | line.startswith(f"{schema.names[0]},")


def _split_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add ``fields``, which is null unless the line is a well-formed record with the expected field count."""
    parsed_df = lines.withColumn(
        "fields",
        pushdown_barrier(
            F.when(~_is_skipped(schema), record_fields(F.col("line_text")))
        ),
    )
    return parsed_df.withColumn(
        "fields", F.when(F.array_size("fields") == len(schema), F.col("fields"))
    )
