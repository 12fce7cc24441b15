"""Helpers for referencing columns whose names are derived from the data.

One-hot feature names include the category value verbatim, so they may contain dots, quotes or spaces, or differ
only in case, which Spark's name resolution cannot distinguish. Operators therefore rename such columns by
position with ``with_sanitised_names`` and reference them through ``plain_name``.
"""

import hashlib
import re

from pyspark.sql import DataFrame

from tillscore.schema import CUSTOMER_ID_COL, LABEL_COL

_SAFE_NAME_PATTERN = re.compile(r"[a-z_][a-z0-9_]*")


def plain_name(name: str) -> str:
    """Return a unique lower-case identifier for a column name. Names that are already safe are unchanged."""
    if _SAFE_NAME_PATTERN.fullmatch(name):
        return name
    return "column_" + hashlib.sha256(name.encode()).hexdigest()[:24]


def with_sanitised_names(df: DataFrame) -> DataFrame:
    """Rename every column to its ``plain_name``."""
    sanitised_names = [plain_name(name) for name in df.columns]
    return df if sanitised_names == df.columns else df.toDF(*sanitised_names)


def select_case_sensitive(df: DataFrame, names: list[str]) -> DataFrame:
    """Select columns by their exact, case-sensitive names."""
    return with_sanitised_names(df).select(*map(plain_name, names)).toDF(*names)


def column_sql(name: str) -> str:
    """Return the quoted SQL identifier of a column renamed by ``with_sanitised_names``."""
    return f"`{plain_name(name)}`"


def feature_names(features_df: DataFrame) -> list[str]:
    """Return the model input columns: all columns except the customer id and the label."""
    return [
        name for name in features_df.columns if name not in (CUSTOMER_ID_COL, LABEL_COL)
    ]


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``CustomerId`` to ``customer_id``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()
