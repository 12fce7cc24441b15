"""Parse scoring request bodies in the JVM.

Bodies are parsed as variants. ``from_json`` is not a substitute: it keeps duplicate keys and does not distinguish
``true`` from ``"true"``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscore.functions.barrier import pushdown_barrier

_NUMERIC_TEXT = r"(?i)\A(?: *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:e[+-]?\d++)? *+|[+-]?inf(?:inity)?)\z"
# Matches a number that is too long for Spark's JSON parser, between JSON value delimiters.
_OVERLONG_NUMBER = r"([:,\[]\s*+)(?=[\d.eE+-]{900})(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"


def with_request_features(requests_df: DataFrame) -> DataFrame:
    """Replace ``body`` with its ``features`` object as a map of doubles, or null if the body is malformed.

    Numbers, booleans and numeric strings are cast to double, overflowing to infinity. Any other value becomes
    null. For duplicate keys the last value is used; this requires a Spark config that stays set on the session.
    """
    requests_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores trailing content after a complete value. To detect it, wrap the body in an array and accept
    # it only if the second element is the body's own digest, a sentinel that the body cannot forge.
    body = F.try_validate_utf8(F.col("body").cast("string"))
    parsed = F.col("_parsed")
    wrapped = F.concat(F.lit("["), body, F.lit(',"'), "_seal", F.lit('"]'))
    attempts = F.try_parse_json(wrapped), F.try_parse_json(
        F.regexp_replace(wrapped, _OVERLONG_NUMBER, '$1"$2"')
    )
    raw_features = F.try_variant_get(parsed, "$[0].features", "map<string, variant>")
    features = F.when(
        F.try_variant_get(parsed, "$[1]", "string") == F.col("_seal"), raw_features
    )
    return (
        requests_df.withColumn("_seal", F.md5("body"))
        .withColumn("_parsed", pushdown_barrier(F.coalesce(*attempts)))
        .withColumn(
            "features",
            pushdown_barrier(
                F.transform_values(features, lambda _, value: _as_number(value))
            ),
        )
        .drop("body", "_seal", "_parsed")
    )


def _as_number(value: Column) -> Column:
    """Cast a variant to double, returning null for strings such as ``1d`` and ``NaN`` that Spark's cast accepts."""
    is_invalid_string = (F.schema_of_variant(value) == "STRING") & ~value.cast(
        "string"
    ).rlike(_NUMERIC_TEXT)
    return F.when(~is_invalid_string, value.try_cast("double"))
