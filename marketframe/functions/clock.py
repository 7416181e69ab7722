"""Column expressions for timestamps, exchange dates and times of day.

These functions use Unix epoch time and an explicit time zone, so results do not depend on the Spark session or
system time zone.
"""

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    from_utc_timestamp,
    lit,
    lpad,
    octet_length,
    overlay,
    pmod,
    rpad,
    substring,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    try_add,
    try_multiply,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from marketframe.market import MarketHours, time_to_seconds

DAY_SECONDS = 86_400

_UTC_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?Z\z"
_ZONED_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_TIME_OF_DAY_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def _local_epoch_seconds(instant: Column | str, zone: str) -> Column:
    return unix_seconds(from_utc_timestamp(instant, zone))


def local_date(instant: Column | str, zone: str) -> Column:
    """Return the calendar date of a timestamp in ``zone``."""
    return date_from_unix_date(
        floor(_local_epoch_seconds(instant, zone) / DAY_SECONDS).cast("int")
    )


def seconds_since_midnight(instant: Column | str, zone: str) -> Column:
    """Return a timestamp's wall-clock time in ``zone`` as whole seconds since midnight."""
    return pmod(_local_epoch_seconds(instant, zone), lit(DAY_SECONDS)).cast("int")


def day_start(day: Column, zone: str) -> Column:
    """Return the timestamp at the start of ``day`` in ``zone``."""
    return to_utc_timestamp(
        timestamp_seconds(unix_date(day).cast("bigint") * DAY_SECONDS), zone
    )


def monday_of(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def utc_week(instant: Column | str) -> Column:
    """Return a timestamp's epoch week index. Weeks start on Sunday 00:00 UTC, before Monday in every time zone."""
    seconds_since_sunday = (
        unix_seconds(instant) + 4 * DAY_SECONDS
    )  # The Unix epoch was a Thursday.
    return floor(seconds_since_sunday / (7 * DAY_SECONDS))


def floor_to_interval(instant: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    epoch_seconds = unix_seconds(instant)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def in_date_range(
    instant: Column, start_date: date, end_date: date, zone: str
) -> Column:
    """Check whether a timestamp falls in an inclusive date range in ``zone``. Supports predicate pushdown."""
    start = datetime.combine(start_date, time(), ZoneInfo(zone))
    end = datetime.combine(end_date + timedelta(days=1), time(), ZoneInfo(zone))
    return (instant >= lit(start)) & (instant < lit(end))


def minutes_since_open(trade_time: Column, hours: MarketHours) -> Column:
    """Return whole minutes since market open, up to and including the close, or null in extended hours."""
    open_secs = time_to_seconds(hours.open)
    close_secs = time_to_seconds(hours.close)
    return when(
        trade_time.between(open_secs, close_secs),
        floor((trade_time - open_secs) / 60).cast("int"),
    )


def clock_text(seconds: Column) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``."""
    hour, minute, second = (
        lpad(part.cast("int").cast("string"), 2, "0")
        for part in (seconds / 3600, seconds % 3600 / 60, seconds % 60)
    )
    return concat(hour, lit(":"), minute, lit(":"), second)


def parse_clock(text: Column) -> Column:
    """Parse ``HH:mm:ss`` into seconds since midnight, or null if invalid."""
    hour, minute, second = (
        substring(text, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return when(text.rlike(_TIME_OF_DAY_PATTERN), hour * 3600 + minute * 60 + second)


def utc_text(instant: Column | str) -> Column:
    """An instant written like ``2025-01-31T14:30:00Z``, fractions cut."""
    day = local_date(instant, "UTC").cast("string")
    return concat(
        day, lit("T"), clock_text(seconds_since_midnight(instant, "UTC")), lit("Z")
    )


def parse_utc_instant(text: Column) -> Column:
    """A real time written like ``2025-03-03T14:30:01.25Z``, cut to microseconds; null for anything else."""
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_zoned_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset, truncated to microseconds; null if invalid."""
    has_seconds = substring(text, 17, 1) == ":"
    with_seconds = when(has_seconds, text).otherwise(overlay(text, lit(":00"), 17, 0))
    return when(
        text.rlike(_ZONED_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )


def sub_microsecond_nanos(text: Column) -> Column:
    """Extract the nanoseconds (0-999) that :func:`parse_utc_instant` truncates from a valid timestamp string."""
    digits = substring(text, 27, octet_length(text) - 27)
    return rpad(digits, 3, "0").try_cast("int")


def epoch_nanos(instant: Column, nanos: Column) -> Column:
    """Return epoch nanoseconds, or null on 64-bit overflow (outside the years 1677 to 2262)."""
    return try_add(try_multiply(unix_micros(instant), lit(1000)), nanos)


def nanos_to_timestamp(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a microsecond timestamp. Uses integer division because doubles lose precision."""
    return timestamp_micros(
        call_function("div", nanos - pmod(nanos, lit(1000)), lit(1000))
    )
