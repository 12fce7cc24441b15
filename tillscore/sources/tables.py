"""Read job inputs from DataFrames, Parquet tables or CSV files with a header row."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.errors import MissingInputError
from tillscore.functions.names import snake_case, with_sanitised_names
from tillscore.functions.times import to_utc_ntz
from tillscore.schema import TRANSACTION_TIME_COL
from tillscore.sources import commits, files
from tillscore.sources.csv_files import read_csv_header, read_csv
from tillscore.sources.outputs import replace_output
from tillscore.sources.scratch import materialize

# A DataFrame or the path to a table.
Source = DataFrame | str

_PARQUET_MAGIC = b"PAR1"
# Transaction columns with a fixed type. Other ids and codes may be numeric or string, so their types are inferred.
_FIXED_TYPES = {
    "currency_code": "STRING",
    "product_category": "STRING",
    "channel_id": "STRING",
    "amount": "DOUBLE",
    "txn_value": "DOUBLE",
    TRANSACTION_TIME_COL: "STRING",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the named Parquet table from ``data_dir``."""
    path = get_table_path(data_dir, name)
    files.require_path(spark, path, f"the table {name}")
    return spark.read.parquet(path)


def is_parquet(spark: SparkSession, path: str, description: str) -> bool:
    """Return whether a path contains Parquet data, based on the magic bytes of its first data file."""
    files.require_path(spark, path, description)
    file = files.find_first_data_file(spark, commits.resolve_data_path(spark, path))
    if file is None:
        raise MissingInputError(
            f"Cannot find {description}: {path} holds no data files"
        )
    return files.read_leading_bytes(spark, file, len(_PARQUET_MAGIC)) == _PARQUET_MAGIC


def read_table(
    spark: SparkSession, source: Source, description: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read an input, raising ``MissingInputError`` if it or a required column is missing."""
    if not isinstance(source, DataFrame):
        path = commits.resolve_data_path(spark, source)
        source = (
            spark.read.parquet(path)
            if is_parquet(spark, path, description)
            else read_csv(spark, path)
        )
    require_columns(source, required, description)
    return source


def read_table_materializing_csv(
    spark: SparkSession, source: Source, description: str, required: Iterable[str] = ()
) -> DataFrame:
    """Read an input with ``read_table``, materializing CSV as Parquet so it is parsed only once."""
    df = read_table(spark, source, description, required)
    return (
        df
        if isinstance(source, DataFrame) or is_parquet(spark, source, description)
        else materialize(df)
    )


def read_transactions(
    spark: SparkSession,
    source: Source,
    required: Iterable[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read transactions and normalize their column names, accepting variants such as ``CustomerId`` and ``Value``.

    CSV is materialized as Parquet because every job scans its transactions more than once. Set ``multi_line`` to
    allow line breaks in quoted fields.
    """
    description = "the transactions"
    if not isinstance(source, DataFrame) and not is_parquet(spark, source, description):
        name_map = {
            name: _normalize_column_name(name)
            for name in read_csv_header(spark, source)
        }
        types = {
            name: _FIXED_TYPES[name_map[name]]
            for name in name_map
            if name_map[name] in _FIXED_TYPES
        }
        source = materialize(
            read_csv(spark, source, types, empty_type="BIGINT", multi_line=multi_line)
        )
    transactions = read_table(spark, source, description)
    transactions = transactions.toDF(*map(_normalize_column_name, transactions.columns))
    require_columns(transactions, required, description)
    if dict(transactions.dtypes).get(TRANSACTION_TIME_COL) == "timestamp":
        transactions = transactions.withColumn(
            TRANSACTION_TIME_COL, to_utc_ntz(F.col(TRANSACTION_TIME_COL))
        )
    return transactions


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, replacing this run's previous output at ``path``, and read it back."""
    replace_output(df.sparkSession, path, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def compute_fingerprint(spark: SparkSession, source: Source, description: str) -> str:
    """Fingerprint an input for change detection: file names, sizes and mtimes for a path, all rows for a DataFrame."""
    if not isinstance(source, DataFrame):
        files.require_path(spark, source, description)
        listing = spark.read.load(
            commits.resolve_data_path(spark, source),
            "binaryFile",
            recursiveFileLookup=True,
        )
        source = listing.select("path", "length", "modificationTime")
    df = with_sanitised_names(source)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *(F.col(name).isNull() for name in df.columns))
    return repr(
        (
            source.dtypes,
            *df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))).collect()[0],
        )
    )


def require_columns(df: DataFrame, required: Iterable[str], description: str) -> None:
    """Raise ``MissingInputError`` listing any required columns that are missing from the DataFrame."""
    if missing := [name for name in required if name not in df.columns]:
        raise MissingInputError(
            f"Required columns are missing from {description}: {', '.join(missing)}"
        )


def _normalize_column_name(name: str) -> str:
    name = snake_case(name)
    return "txn_value" if name == "value" else name
