"""Timestamp arithmetic, computed on epoch microseconds so that it is unaffected by daylight saving time."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to the timestamp ``ts``."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Compute the exact floor division of an integer or decimal by a positive divisor."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def period_number(ts: Column | str, duration: timedelta) -> Column:
    """Return the number of complete periods of the given duration between the epoch and ``ts``."""
    return floor_div(unix_micros(ts), to_micros(duration))


def period_start(ts: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned period ``[start, start + duration)`` containing ``ts``."""
    return timestamp_micros(period_number(ts, duration) * to_micros(duration))


def utc_day(ts: Column | str = "ts") -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_hour(ts: Column | str = "ts") -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return pmod(period_number(ts, HOUR), 24).cast("int")
