"""Timestamp helpers and UTC date arithmetic, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    raise_error,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from stocktrace.model import Period

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Date, time, up to six fractional digits and a required time zone. Spark's cast alone would also
# accept a bare year, and would treat a timestamp without a zone as local time.
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)


def within(instant: Column, period: Period) -> Column:
    """Return whether the timestamp is in the period (start inclusive, end exclusive)."""
    return (instant >= lit(period.start)) & (instant < lit(period.end))


def try_parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 string with ``Z`` or an offset into a timestamp; null if invalid."""
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_instant(text: Column) -> Column:
    """Like :func:`try_parse_instant`, but invalid input fails the job. Nulls are preserved."""
    parse_error = raise_error(concat(lit("Not an ISO-8601 instant: "), text))
    return when(text.isNotNull(), coalesce(try_parse_instant(text), parse_error))


def format_instant(instant: Column) -> Column:
    """Format a timestamp as ISO-8601 in UTC, omitting fractional seconds when they are zero."""
    second_of_day = pmod(unix_seconds(instant), lit(SECONDS_PER_DAY))
    micros = pmod(unix_micros(instant), lit(MICROS_PER_SECOND))
    time_part = format_string(
        "T%02d:%02d:%02d",
        floor(second_of_day / SECONDS_PER_HOUR),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    fraction = when(micros > 0, format_string(".%06d", micros)).otherwise("")
    return concat(utc_date(instant).cast("string"), time_part, fraction, lit("Z"))


def shift_timestamp(
    instant: Column, days: Column | int = 0, hours: Column | int = 0
) -> Column:
    """Shift a timestamp by whole hours and 24-hour days, ignoring daylight saving time."""
    total_hours = lit(days).cast("bigint") * 24 + hours
    return timestamp_micros(
        unix_micros(instant) + total_hours * (SECONDS_PER_HOUR * MICROS_PER_SECOND)
    )


def utc_date(instant: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(instant: Column | str) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return trunc(utc_date(instant), "week")


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the hour in UTC."""
    epoch_hours = floor(unix_seconds(instant) / SECONDS_PER_HOUR)
    return timestamp_seconds(epoch_hours * SECONDS_PER_HOUR)
