"""Many-to-one joins that handle key skew by broadcasting or salting."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillscore.session import run_concurrently
from tillscore.sources.scratch import materialize

BROADCAST_BYTES_KEY = "spark.tillscore.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
GROUP_SIZE_COL = "group_rows"
SALT_COL = "group_part"

# Broadcast threshold for sessions with automatic broadcast joins disabled.
_ALWAYS_BROADCAST_BYTES = 16 * 1024
# Distinct numbers do not reach this compression ratio, so files this far below the threshold skip the size scan.
_DECOMPRESSION_FACTOR = 64
# A key is hot above this fraction of the rows, so there are at most 1 / _HOT_KEY_FRACTION hot keys.
_HOT_KEY_FRACTION = 0.001
_MAX_SALTS = 1_024
_MAX_SALTED_GROUPS = 10_000
_MAX_PARTS = 65_536
# A filter with more ranges than this costs more per row than it is likely to save.
_KEY_RANGES = 16
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, StructType)


@dataclass(frozen=True)
class KeySet:
    """The distinct ``values`` of a key column, possibly including null, with a ``bounds`` predicate for data skipping."""

    values: DataFrame
    bounds: Column
    has_null: bool

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "KeySet":
        """Build a key set from a column of a materialized DataFrame."""
        key = F.col(column)
        keys_df = materialize(df.select(key).distinct())
        key_ranges = [(row[0], row[0]) for row in keys_df.take(_KEY_RANGES + 1)]
        if len(key_ranges) > _KEY_RANGES:
            grouped_keys = keys_df.repartitionByRange(_KEY_RANGES, key).groupBy(
                F.spark_partition_id(), key.isNull()
            )
            key_ranges = [
                row[-2:] for row in grouped_keys.agg(F.min(key), F.max(key)).collect()
            ]
        predicates = (
            key.isNull() if low is None else key.between(low, high)
            for low, high in key_ranges
        )
        return cls(
            keys_df, reduce(or_, predicates, F.lit(False)), (None, None) in key_ranges
        )

    @property
    def column(self) -> str:
        return self.values.columns[0]

    def select(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in this set."""
        return filter_matching_keys(df.filter(self.bounds), self.values, self.has_null)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    threshold = get_broadcast_threshold(table.sparkSession)
    is_fixed_width = not any(
        isinstance(field.dataType, _VARIABLE_WIDTH) for field in table.schema
    )
    if (
        is_fixed_width
        and _estimate_table_bytes(table) * _DECOMPRESSION_FACTOR <= threshold
    ):
        return True
    row_bytes = _estimate_value_bytes(F.struct("*"), table.schema)
    return (table.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= threshold


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits the threshold. Otherwise joins shuffle as usual."""
    return F.broadcast(table) if fits_broadcast(table) else table


def join_dimensions(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    sizes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Left-join each dimension, which has one or a few rows per join key, to ``facts``.

    Small dimensions are broadcast to avoid shuffling the facts. Larger ones use a shuffle join with hot and
    null keys salted. Detecting hot keys scans the facts, unless ``sizes`` maps each join key to the dimension
    column that holds its fact row counts. Dimensions are read twice, so pass materialized tables.
    """
    size_checks = [
        partial(fits_broadcast, dimension) for dimension in dimensions.values()
    ]
    result_df = facts
    for (key, dimension), can_broadcast in zip(
        dimensions.items(), run_concurrently(facts.sparkSession, *size_checks)
    ):
        if can_broadcast:
            joined_df = result_df.join(F.broadcast(dimension), key, "left")
        else:
            hot_keys = (
                _find_hot_keys_by_size(dimension, key, sizes[key])
                if sizes
                else _find_frequent_keys(facts, key)
            )
            joined_df = _salted_join(
                result_df,
                dimension,
                key,
                F.col(key).isNull() | F.col(key).isin(hot_keys),
            )
        result_df = joined_df.select(*result_df.columns, *dimension.drop(key).columns)
    return result_df


def filter_matching_keys(
    facts: DataFrame, keys_df: DataFrame, with_nulls: bool = False
) -> DataFrame:
    """Return facts whose key is in the single-column ``keys_df``, once per match, and optionally those with null keys."""
    (key,) = keys_df.columns
    return _filter_by_keys(
        facts, keys_df, F.col("_matched") | (F.col(key).isNull() & F.lit(with_nulls))
    )


def exclude_matching_keys(facts: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return facts whose key is null or not in the single-column ``keys_df`` (an anti join)."""
    return _filter_by_keys(facts, keys_df, F.col("_matched").isNull())


def join_group_aggregates(
    df: DataFrame,
    agg_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = 1_000,
) -> DataFrame:
    """Join rows to their materialized group aggregates, which hold each group's size in ``GROUP_SIZE_COL``.

    The sizes identify hot keys without another scan. The largest groups, at most ``_MAX_SALTED_GROUPS``, are
    salted by hashing the ``salt_by`` columns into buckets of about ``rows_per_salt`` rows. ``SALT_COL`` in the
    result holds the bucket number. The remaining groups are too small to cause significant skew.
    """
    largest_groups = (
        agg_df.filter(F.col(GROUP_SIZE_COL) > rows_per_salt)
        .orderBy(F.desc(GROUP_SIZE_COL), *keys)
        .limit(_MAX_SALTED_GROUPS)
        .select(
            *keys,
            F.least(
                F.ceil(F.col(GROUP_SIZE_COL) / rows_per_salt), F.lit(_MAX_PARTS)
            ).alias("_salts"),
        )
    )
    hot_keys_df = F.broadcast(largest_groups)
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(hot_keys_df, list(keys), "left").withColumn(
        SALT_COL, F.pmod(F.xxhash64(*salt_by), num_salts)
    )
    replicated_df = agg_df.join(hot_keys_df, list(keys), "left").withColumn(
        SALT_COL, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.drop("_salts").join(
        replicated_df.drop("_salts"), [*keys, SALT_COL], how
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast table in this session."""
    auto_disabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    )
    return int(
        spark.conf.get(BROADCAST_BYTES_KEY, None)
        or (_ALWAYS_BROADCAST_BYTES if auto_disabled else DEFAULT_BROADCAST_BYTES)
    )


def _filter_by_keys(
    facts: DataFrame, keys_df: DataFrame, condition: Column
) -> DataFrame:
    (key,) = keys_df.columns
    return (
        join_dimensions(facts, {key: keys_df.withColumn("_matched", F.lit(True))})
        .filter(condition)
        .drop("_matched")
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = F.lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            2 * slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            2 * slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return slot_bytes + F.coalesce(array_bytes, F.lit(0))
    return (
        slot_bytes + F.coalesce(F.octet_length(value), F.lit(0))
        if isinstance(data_type, _VARIABLE_WIDTH)
        else slot_bytes
    )


def _estimate_table_bytes(table: DataFrame) -> int:
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _find_frequent_keys(facts: DataFrame, key: str) -> list:
    return (
        facts.select(key).dropna().freqItems([key], _HOT_KEY_FRACTION).collect()[0][0]
    )


def _find_hot_keys_by_size(dimension: DataFrame, key: str, size_col: str) -> list:
    hot_keys_df = dimension.filter(
        F.col(size_col) > _HOT_KEY_FRACTION * dimension.agg(F.sum(size_col)).scalar()
    )
    return [row[0] for row in hot_keys_df.select(key).collect()]


def _salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, is_hot: Column
) -> DataFrame:
    num_salts = min(
        _MAX_SALTS, 8 * int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    # The partition id distributes exact duplicates and the first column, usually a row id, distributes the rest.
    # Unlike a random salt, both are deterministic across task retries.
    salt = F.when(
        is_hot, F.pmod(F.hash(F.spark_partition_id(), facts[0]), F.lit(num_salts))
    ).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    replicated_df = dimension.withColumn("_salt", all_salts).hint("merge")
    return facts.withColumn("_salt", salt).join(replicated_df, [key, "_salt"], "left")
