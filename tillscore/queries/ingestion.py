"""Queries that ingest CSV exports and upsert new and corrected transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillscore.operators.history import TransactionHistory
from tillscore.operators.ingest import find_invalid_lines, infer_line_types
from tillscore.plans.ingest import run_ingest_job
from tillscore.schema import TRANSACTIONS_SCHEMA
from tillscore.sources.scratch import work_folder
from tillscore.sources.tables import load_table


def ingest_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a typed table, quarantine invalid lines and return the ingested transactions."""
    lines_df = load_table(spark, data_dir, "export_lines")
    return run_ingest_job(spark, lines_df, work_folder(spark, "ingest")).transactions


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid CSV lines with their position and rejection reason."""
    return find_invalid_lines(load_table(spark, data_dir, "export_lines"))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all its values; the type determines whether it is scaled or encoded."""
    return infer_line_types(load_table(spark, data_dir, "export_lines"))


def merge_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transaction history, upsert the incoming transactions and return the merged table."""
    history = TransactionHistory(spark, work_folder(spark, "history"))
    history.start(load_table(spark, data_dir, "raw_transactions"))
    history.merge(load_table(spark, data_dir, "incoming_transactions"))
    return history.read()


_COLUMNS = [
    (position, field.name, field.dataType.simpleString())
    for position, field in enumerate(TRANSACTIONS_SCHEMA, 1)
]

VALIDATED_LINES_SQL = rf"""
WITH records AS (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw
    FROM export_lines WHERE line_text <> '' AND NOT starts_with(line_text, 'transaction_id,')
), unquoted AS (
    SELECT line_id, place, name, declared,
           CASE WHEN starts_with(raw[place], '"') THEN replace(raw[place][2:-2], '""', '"') ELSE raw[place] END AS text
    FROM (SELECT line_id, raw, unnest(range(1, 17)) AS place FROM records
          WHERE len(raw) = 16 AND array_to_string(raw, ',') = line_text)
    JOIN (VALUES {", ".join(map(str, _COLUMNS))}) columns(place, name, declared) USING (place)
), fields AS (
    SELECT *, CASE WHEN text IN ('', 'NA', 'NaN', 'null') THEN 'null'
                   WHEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL THEN 'integer'
                   WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                        AND isfinite(try_cast(text AS DOUBLE)) THEN 'decimal'
                   ELSE 'text' END AS kind
    FROM unquoted
), checked AS (
    SELECT * FROM records LEFT JOIN (
        SELECT line_id, list(CASE WHEN kind <> 'null' THEN text END ORDER BY place) AS texts,
               arg_min(name, place) FILTER (declared = 'bigint' AND kind = 'decimal'
                                            OR declared <> 'string' AND kind = 'text') AS offender
        FROM fields GROUP BY line_id
    ) USING (line_id)
)"""

ACCEPTED_RECORDS_SQL = f"""{VALIDATED_LINES_SQL}
SELECT {", ".join(f"CAST(texts[{position}] AS {data_type}) AS {name}" for position, name, data_type in _COLUMNS)}
FROM checked WHERE texts IS NOT NULL AND offender IS NULL"""

QUARANTINED_LINES_SQL = f"""{VALIDATED_LINES_SQL}
SELECT line_id, file_name, line_no, CASE WHEN texts IS NULL THEN 'malformed' ELSE 'bad_number' END AS reason,
       offender AS column_name, line_text
FROM checked WHERE texts IS NULL OR offender IS NOT NULL"""

INFERRED_TYPES_SQL = f"""{VALIDATED_LINES_SQL}
SELECT place AS position, name AS column_name,
       count(*) FILTER (kind = 'null') AS null_fields, count(*) FILTER (kind = 'integer') AS integer_fields,
       count(*) FILTER (kind = 'decimal') AS decimal_fields, count(*) FILTER (kind = 'text') AS text_fields,
       CASE WHEN text_fields > 0 THEN 'STRING' WHEN integer_fields > 0 AND decimal_fields = 0 THEN 'BIGINT'
            ELSE 'DOUBLE' END AS inferred_type
FROM fields GROUP BY place, name"""

MERGED_TRANSACTIONS_SQL = """
SELECT * FROM raw_transactions ANTI JOIN incoming_transactions USING (transaction_id)
UNION ALL
SELECT * EXCLUDE (delivery_id, received_at) FROM incoming_transactions
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, delivery_id DESC) = 1"""
