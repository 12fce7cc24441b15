"""Inputs and SQL fragments shared across query modules."""

from pyspark.sql import SparkSession

from tillscore.models.registry import ModelRegistry
from tillscore.sources.tables import get_table_path

NUMERIC_COLUMNS = (
    "amount",
    "txn_value",
    "country_code",
    "pricing_strategy",
    "fraud_result",
)
MONEY_COLUMNS = ("amount", "txn_value")
CATEGORICAL_COLUMNS = ("product_category", "channel_id")


def open_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    """Open the model registry in ``data_dir``."""
    return ModelRegistry(spark, get_table_path(data_dir, "model_versions"))


def with_timestamp_sql(transactions: str) -> str:
    """Build DuckDB SQL that adds the parsed transaction timestamp as ``ts``, or null if it is invalid."""
    return rf"""
        SELECT *,
               CASE WHEN regexp_full_match(transaction_start_time,
                            '\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?Z?)?')
                         AND transaction_start_time NOT LIKE '0000%'
                    THEN try_cast(rtrim(transaction_start_time, 'Z') AS TIMESTAMP) END AS ts
        FROM {transactions}"""


def stacked_sql(table: str, columns: str, keep: str = "NULL AS nothing") -> str:
    """Build DuckDB SQL that unpivots ``columns`` to ``(keep, feature, value)`` rows; non-finite values become null."""
    return f"""
        SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value)
        FROM (SELECT {keep}, CAST(COLUMNS({columns}) AS DOUBLE) FROM {table})
        UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS({columns})))"""


FEATURE_VALUES_SQL = stacked_sql(
    "labeled_features",
    "* EXCLUDE (customer_id, is_high_risk)",
    keep="customer_id, is_high_risk",
)
