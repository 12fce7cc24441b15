"""Timestamp expressions. All use ``TIMESTAMP_NTZ``, so results are independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A date, optionally followed by a time with up to six fractional digits and a Z. Spark's cast alone would also
# accept padded, partial and zoned strings; it is still relied on to reject invalid dates and times.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?Z?)?\z"
)

_SECONDS_PER_DAY = 86_400


def parse_time(text: Column) -> Column:
    """Parse a string as ``TIMESTAMP_NTZ``, returning null if it is invalid."""
    text = text.cast("string")
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def time_literal(dt: datetime) -> Column:
    """Convert a datetime to a ``TIMESTAMP_NTZ`` literal. Timezone-aware values are converted to UTC first."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware ``TIMESTAMP`` to ``TIMESTAMP_NTZ`` in UTC."""
    return time_literal(datetime(1970, 1, 1)) + F.expr(
        "INTERVAL 1 MICROSECOND"
    ) * F.unix_micros(timestamp)


def as_timestamp_ntz(df: DataFrame, col_name: str) -> Column:
    """Return a string, ``TIMESTAMP`` or ``TIMESTAMP_NTZ`` column as ``TIMESTAMP_NTZ``."""
    column = F.col(col_name)
    dtype = dict(df.dtypes)[col_name]
    return (
        column
        if dtype == "timestamp_ntz"
        else to_utc_ntz(column) if dtype == "timestamp" else parse_time(column)
    )


def days_interval(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour periods."""
    return F.make_dt_interval(F.lit(num_days))


def elapsed_days(start: Column, end: Column) -> Column:
    """Count the 24-hour periods from ``start`` to ``end``, rounded down. This is not a calendar date difference."""
    return F.floor((end - start).cast("decimal(20,6)") / _SECONDS_PER_DAY).cast("long")


def calendar_parts(time: Column) -> dict[str, Column]:
    """Return a transaction's hour, day of month, month and year, keyed by feature name."""
    return {
        "transaction_hour": F.hour(time).cast("long"),
        "transaction_day": F.dayofmonth(time).cast("long"),
        "transaction_month": F.month(time).cast("long"),
        "transaction_year": F.year(time).cast("long"),
    }


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(time)
    )


def month_number(time: Column) -> Column:
    """Return the number of months since the start of year 0, so consecutive months have consecutive indices."""
    return F.year(time) * 12 + F.month(time) - 1


def month_start(month_index: Column) -> Column:
    """Convert a ``month_number`` index to the timestamp at the start of that month."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    ).cast("timestamp_ntz")
