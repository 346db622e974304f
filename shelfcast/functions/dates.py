"""Strict date and time parsing, UTC conversions and calendar features.

Unparseable text returns null instead of raising an error. All functions are independent of the
session time zone.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SUNDAY, SATURDAY = 1, 7

# The patterns validate the format; Spark's cast then rejects out-of-range dates and times.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"
_FRACTION_PATTERN = r"(\.\d+)?"
_ZONE_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _cast_utc_timestamp(text: Column) -> Column:
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string as a date, or null if invalid."""
    return F.when(_matches_pattern(text, _DATE_PATTERN), text.try_cast("date"))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp, or null if invalid."""
    return F.when(
        _matches_pattern(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
        _cast_utc_timestamp(text),
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with optional fractional seconds and offset (default UTC)."""
    local_pattern = f"{_DATE_PATTERN}T{_TIME_PATTERN}{_FRACTION_PATTERN}"
    return F.when(
        _matches_pattern(text, local_pattern), _cast_utc_timestamp(text)
    ).when(
        _matches_pattern(text, local_pattern + _ZONE_PATTERN),
        text.try_cast("timestamp"),
    )


def utc_midnight(date_col: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("bigint") * SECONDS_PER_DAY)


def to_utc_date(ts_col: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts_col) / SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(ts_col: str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    seconds = F.pmod(F.unix_seconds(ts_col), SECONDS_PER_DAY)
    time_parts = [F.floor(seconds / unit) % 60 for unit in (SECONDS_PER_HOUR, 60, 1)]
    return F.concat(
        to_utc_date(ts_col), F.format_string(" %02d:%02d:%02d", *time_parts)
    )


def epoch_hour(ts_col: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(ts_col) / SECONDS_PER_HOUR)


def truncate_to_utc_hour(ts_col: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(epoch_hour(ts_col) * SECONDS_PER_HOUR)


def in_year(date_col: Column, year: int) -> Column:
    """Check whether a date is in ``year``, using a range filter to allow predicate pushdown."""
    return date_col.between(dt.date(year, 1, 1), dt.date(year, 12, 31))


def date_range_aggregates(date_col: str) -> dict[str, Column]:
    """Return aggregates for the ``first`` and ``last`` date, as strings for use in a later filter.

    Outlier dates before the year 1000 could not be passed back to Spark as Python dates.
    """
    return {
        "first": F.min(date_col).cast("string"),
        "last": F.max(date_col).cast("string"),
    }


def days_after(date_col: Column, num_days: int) -> Column:
    """Return an array of the ``num_days`` dates following ``date_col``."""
    if num_days < 1:
        raise ValueError(f"at least one day is needed, got {num_days}")
    return F.array(*[F.date_add(date_col, offset) for offset in range(1, num_days + 1)])


def count_distinct_days(date_col: Column | str) -> Column:
    """Count distinct dates in a group that spans up to 64 days, or one weekday of a year.

    No two such dates are a multiple of 64 days apart, so each maps to its own bit in a 64-bit mask.
    Unlike ``count_distinct``, this aggregates map-side and needs only one shuffle.
    """
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.unix_date(date_col), 64)
    )
    return F.bit_count(F.bit_or(day_bit)).cast("bigint")


def calendar_columns(date_col: Column | str) -> dict[str, Column]:
    """Return the calendar features of a date; weekdays run from 1 (Sunday) to 7 (Saturday).

    Training and scoring share these expressions to avoid training-serving skew in day numbering.
    """
    return {
        "day_of_year": F.dayofyear(date_col),
        "day_of_week": F.dayofweek(date_col),
        "month": F.month(date_col),
    }


def promo_flag(promo_count_col: str = "onpromotion") -> Column:
    """Return 1 if any item was on promotion, else 0. A null count means no promotion."""
    return F.when(F.col(promo_count_col) > 0, 1).otherwise(0)
