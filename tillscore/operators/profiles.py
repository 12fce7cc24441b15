"""Aggregate transactions into one behavioural profile per customer or other grouping key.

Per-key statistics use aggregations rather than windows to tolerate skew: a hot key, such as a reseller with a
third of all rows, is reduced to one row per input partition before the shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscore.errors import MissingInputError, TillscoreError
from tillscore.functions.names import plain_name
from tillscore.functions.numbers import fill_non_finite, log_magnitude
from tillscore.functions.times import calendar_parts, parse_time
from tillscore.operators.census import Census, with_popularity
from tillscore.operators.favourites import Favourites
from tillscore.operators.joins import join_dimensions
from tillscore.operators.ordering import with_running_totals
from tillscore.schema import CUSTOMER_ID_COL, TRANSACTION_TIME_COL
from tillscore.session import run_concurrently
from tillscore.sources.scratch import materialize

# The aggregates of the standard profile, by transaction column.
AGGREGATES = {
    "amount": ("sum", "mean", "std", "count"),
    "log_amount": ("sum", "mean", "std"),
    "fraud_result": ("sum", "mean"),
    "transaction_hour": ("mean", "std"),
    "transaction_day": ("mean",),
    "transaction_month": ("mean",),
    "transaction_year": ("max",),
}
# Low-cardinality columns, summarised by their mode per customer.
MODE_COLUMNS = ("product_category", "channel_id", "country_code", "pricing_strategy")
# High-cardinality columns, which are frequency encoded.
POPULARITY_COLUMNS = ("product_id", "provider_id")
# Identifier and metadata columns with no behavioural signal.
UNUSED_COLUMNS = (
    "transaction_id",
    "batch_id",
    "subscription_id",
    "account_id",
    "currency_code",
)

_SQL_FUNCTION = {
    "sum": "sum",
    "mean": "avg",
    "std": "stddev_samp",
    "count": "count",
    "min": "min",
    "max": "max",
}
# These aggregates need every distinct value of a key, so they are computed from per-key value counts.
_VALUE_COUNT_AGGREGATES = ("median", "nunique")


@dataclass(frozen=True)
class ProfileSpec:
    """The profile columns to compute for each value of ``key``, in output order.

    ``aggregates`` produces ``<column>_<aggregate>`` for any of sum, mean, std, count, min, max, median and nunique;
    the calendar features and ``log_amount`` are also valid inputs. ``popularity`` produces ``<column>_mean_freq``,
    the mean of the table-wide count of each row's value. ``favourites`` produces each column's mode.
    """

    key: str = CUSTOMER_ID_COL
    aggregates: Mapping[str, Sequence[str]] = field(default_factory=dict)
    popularity: Sequence[str] = ()
    favourites: Sequence[str] = ()

    def __post_init__(self) -> None:
        supported = [*_SQL_FUNCTION, *_VALUE_COUNT_AGGREGATES]
        if unknown := [
            name
            for agg_names in self.aggregates.values()
            for name in agg_names
            if name not in supported
        ]:
            raise TillscoreError(
                f"Unknown aggregate {unknown[0]!r}; the choices are {', '.join(supported)}"
            )

    @classmethod
    def standard(cls, transactions: DataFrame) -> "ProfileSpec":
        """Return the standard spec, restricted to the columns available from ``transactions``."""
        available_cols = with_transaction_features(transactions).columns
        return cls(
            aggregates={
                name: agg_names
                for name, agg_names in AGGREGATES.items()
                if name in available_cols
            },
            popularity=[name for name in POPULARITY_COLUMNS if name in available_cols],
            favourites=[name for name in MODE_COLUMNS if name in available_cols],
        )

    def checked_against(self, transactions: DataFrame) -> "ProfileSpec":
        """Return this spec with missing ``popularity`` columns dropped; raise if any other column is missing."""
        available_cols = with_transaction_features(transactions).columns
        if missing := [
            name
            for name in (self.key, *self.aggregates, *self.favourites)
            if name not in available_cols
        ]:
            raise MissingInputError(
                f"The profile needs columns that the transactions lack: {', '.join(missing)}"
            )
        return replace(
            self,
            popularity=[name for name in self.popularity if name in available_cols],
        )

    @property
    def columns(self) -> list[str]:
        agg_cols = [
            f"{name}_{agg_name}"
            for name, agg_names in self.aggregates.items()
            for agg_name in agg_names
        ]
        return [
            self.key,
            *agg_cols,
            *(f"{name}_mean_freq" for name in self.popularity),
            *self.favourites,
        ]


def drop_unused_columns(transactions: DataFrame) -> DataFrame:
    """Drop the identifier and metadata columns in ``UNUSED_COLUMNS``."""
    return transactions.drop(*UNUSED_COLUMNS)


def with_calendar_features(transactions: DataFrame) -> DataFrame:
    """Replace the timestamp string with hour, day, month and year columns, all null if it is unparseable."""
    parsed = transactions.withColumn(
        TRANSACTION_TIME_COL, parse_time(F.col(TRANSACTION_TIME_COL))
    )
    return parsed.withColumns(calendar_parts(F.col(TRANSACTION_TIME_COL))).drop(
        TRANSACTION_TIME_COL
    )


def with_transaction_features(transactions: DataFrame) -> DataFrame:
    """Add calendar features and ``log_amount`` if their source columns exist; non-finite numbers become null."""
    if TRANSACTION_TIME_COL in transactions.columns:
        transactions = with_calendar_features(transactions)
    float_cols = [
        name
        for name, dtype in transactions.dtypes
        if dtype in ("float", "double") or name == "amount"
    ]
    transactions = transactions.withColumns(
        {name: fill_non_finite(name) for name in float_cols if name == plain_name(name)}
    )
    if "amount" in transactions.columns:
        transactions = transactions.withColumn(
            "log_amount", log_magnitude(F.col("amount"))
        )
    return transactions


def build_customer_profiles(
    transactions: DataFrame,
    spec: ProfileSpec | None = None,
    census: Census | None = None,
) -> DataFrame:
    """Build one profile per key; by default, each customer's spend, fraud, time, frequency and mode features.

    Rows with a null key get no profile but count towards value frequencies. Mode ties resolve to the smallest value.
    Undefined results, such as the standard deviation of a single amount, default to 0, or ``'0'`` for strings.

    One scan computes the value counts, unless ``census`` supplies them, and another builds the profiles. A spec with
    only built-in SQL aggregates needs no ``census`` and also works on a stream.
    """
    spec = (
        spec.checked_against(transactions)
        if spec
        else ProfileSpec.standard(transactions)
    )
    features_df = with_transaction_features(transactions)
    keyed_df = features_df.filter(F.col(spec.key).isNotNull())
    mode_aggregator = Favourites(spec.key, [], {})
    if spec.favourites or spec.popularity:
        census = census or Census.take(features_df, spec.favourites, spec.popularity)
        keyed_df, mode_aggregator = run_concurrently(
            features_df.sparkSession,
            partial(with_popularity, keyed_df, census.popularity),
            partial(Favourites.of, spec.key, census.combinations, spec.favourites),
        )
    agg_exprs = [
        F.expr(f"coalesce({_SQL_FUNCTION[agg_name]}(`{name}`), 0)").alias(
            f"{name}_{agg_name}"
        )
        for name, agg_names in spec.aggregates.items()
        for agg_name in agg_names
        if agg_name in _SQL_FUNCTION
    ]
    profiles = mode_aggregator.aggregate(
        keyed_df, *agg_exprs, *_mean_frequency_exprs(spec.popularity, default=0.0)
    )
    for name, agg_names in spec.aggregates.items():
        if set(agg_names) & set(_VALUE_COUNT_AGGREGATES):
            stats_df = _aggregate_value_counts(
                keyed_df.select(spec.key, F.col(name).alias("value")),
                name,
                "median" in agg_names,
            )
            profiles = profiles.join(stats_df, spec.key, "left").fillna(
                0, stats_df.columns[1:]
            )
    return profiles.select(*spec.columns)


def compute_customer_statistics(
    transactions: DataFrame,
    favourites: Sequence[str] = MODE_COLUMNS,
    census: Census | None = None,
) -> DataFrame:
    """Compute the standard profile columns that depend only on each customer's own transactions."""
    spec = ProfileSpec.standard(transactions)
    customer_spec = replace(
        spec,
        popularity=(),
        favourites=[name for name in spec.favourites if name in favourites],
    )
    return build_customer_profiles(transactions, customer_spec, census)


def with_frequencies(transactions: DataFrame) -> DataFrame:
    """Add the frequency encoding ``<column>_freq`` and its per-customer mean to every transaction."""
    columns = ProfileSpec.standard(transactions).popularity
    encoded = with_popularity(
        transactions, Census.take(transactions, [], columns).popularity
    )
    by_customer = encoded.dropna(subset=CUSTOMER_ID_COL).groupBy(CUSTOMER_ID_COL)
    means = by_customer.agg(
        *_mean_frequency_exprs(columns, default=None), F.count("*").alias("_rows")
    )
    return join_dimensions(
        encoded, {CUSTOMER_ID_COL: materialize(means)}, sizes={CUSTOMER_ID_COL: "_rows"}
    ).drop("_rows")


def _mean_frequency_exprs(
    columns: Sequence[str], default: float | None
) -> list[Column]:
    return [
        F.coalesce(F.avg(f"{name}_freq"), F.lit(default)).alias(f"{name}_mean_freq")
        for name in columns
    ]


def _aggregate_value_counts(
    values: DataFrame, name: str, with_median: bool
) -> DataFrame:
    """Compute each key's distinct count and, optionally, exact median without holding all its values in one task."""
    key, value = values.columns[0], F.col("value")
    counts = values.filter(value.isNotNull()).groupBy(key, value).count()
    agg_exprs = [F.count("*").alias(f"{name}_nunique")]
    if with_median:
        counts = with_running_totals(counts, [key], value, {"rows": F.col("count")})
        twice_cum_count = 2 * F.col("rows_so_far")
        total = F.col("rows_total")
        lower = F.min(F.when(twice_cum_count >= total, value))
        upper = F.min(F.when(twice_cum_count > total, value))
        agg_exprs.append((lower / 2 + upper / 2).alias(f"{name}_median"))
    return counts.groupBy(key).agg(*agg_exprs)
