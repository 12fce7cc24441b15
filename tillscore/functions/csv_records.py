"""Strict validation and parsing of CSV records.

Spark's CSV reader tolerates malformed quoting and accepts numbers such as ``1d`` or `` 7``. These patterns
provide the strict pass/fail check needed to decide which lines to quarantine.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Field values that are treated as null.
NULL_MARKERS = ("", "NA", "NaN", "null")

# An RFC 4180 field. Possessive quantifiers prevent backtracking on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_fast_path_valid(line: Column, schema: StructType) -> Column:
    """Check that a line is unquoted and its numeric fields are short, plain numbers. Other lines may still be valid."""
    patterns = {
        "bigint": r"(?:-?[0-9]{1,18}+)?",
        "double": r"(?:-?[0-9]{1,18}+(?:\.[0-9]++)?)?",
        "string": r'[^",]*+',
    }
    return line.rlike(
        r"\A"
        + ",".join(patterns[field.dataType.simpleString()] for field in schema)
        + r"\z"
    )


def null_if_missing(field: Column) -> Column:
    """Return the field unchanged, or null if it is one of ``NULL_MARKERS``."""
    return F.when(~field.isin(*NULL_MARKERS), field)


def record_fields(line: Column) -> Column:
    """Split a line into unquoted fields, with missing values as null. Return null if the quoting is malformed."""
    has_valid_quoting = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    fields = F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting,
        F.transform(
            F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),")),
            _unquote,
        ),
    )
    return F.transform(fields, null_if_missing)


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def cast_field_sql(field: str, sql_type: str) -> str:
    """Build a SQL expression that casts ``field`` to ``sql_type``, yielding null for invalid values."""
    cast_sql = f"try_cast({field} AS {sql_type})"
    if sql_type.upper() == "BIGINT":
        return f"IF({field} RLIKE r'{_INTEGER}', {cast_sql}, NULL)"
    if sql_type.upper() == "DOUBLE":
        return f"IF({field} RLIKE r'{_DECIMAL}' AND abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"
    return cast_sql
