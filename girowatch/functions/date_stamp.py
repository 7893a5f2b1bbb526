"""Format and parse the timestamp string in a transfer's ``date`` field, e.g. ``Tue Mar 05 10:20:30 CET 2024``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    dayofmonth,
    element_at,
    get,
    lit,
    lpad,
    map_from_arrays,
    pmod,
    rtrim,
    substring,
    timestamp_seconds,
    try_element_at,
    try_make_timestamp,
    unix_seconds,
    weekday,
    when,
    year,
)

from girowatch.functions.times import HOUR, MINUTE, SECOND, period_number, utc_day

# English weekday and month names, and the UTC offsets in hours of the time zones that producers use.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
ZONE_OFFSET_HOURS = {"UTC": 0, "GMT": 0, "CET": 1, "CEST": 2}

_TIMESTAMP_PATTERN = (
    rf"\A(?:{'|'.join(WEEKDAYS)}) (?:{'|'.join(MONTHS)}) \d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d "
    rf"(?:{'|'.join(ZONE_OFFSET_HOURS)}) (?:19[7-9]\d|[2-9]\d\d\d)\z"
)


def format_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as a UTC string, truncated to seconds."""

    def zero_pad(number: Column) -> Column:
        return lpad(number.cast("string"), 2, "0")

    # Avoid date_format: it uses the session time zone and would shift times that fall in a DST gap.
    day = utc_day(ts)
    time_parts = (
        pmod(period_number(ts, unit), modulus)
        for unit, modulus in ((HOUR, 24), (MINUTE, 60), (SECOND, 60))
    )
    return concat_ws(
        " ",
        get(lit(list(WEEKDAYS)), weekday(day)),
        element_at(lit(list(MONTHS)), F.month(day)),
        zero_pad(dayofmonth(day)),
        concat_ws(":", *map(zero_pad, time_parts)),
        lit("UTC"),
        year(day).cast("string"),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp string, returning null for malformed input or invalid dates.

    The weekday is not validated against the date, and each time zone maps to a fixed offset regardless of DST.
    """

    def parse_int(start: int, length: int = 2) -> Column:
        return substring(text, start, length).try_cast("int")

    month = array_position(lit(list(MONTHS)), substring(text, 5, 3)).cast("int")
    local_ts = try_make_timestamp(
        parse_int(-4, 4),
        month,
        parse_int(9),
        parse_int(12),
        parse_int(15),
        parse_int(18),
        lit("UTC"),
    )
    zone_offsets = map_from_arrays(
        lit(list(ZONE_OFFSET_HOURS)), lit(list(ZONE_OFFSET_HOURS.values()))
    )
    offset_hours = try_element_at(zone_offsets, rtrim(substring(text, 21, 4)))
    return when(
        text.rlike(_TIMESTAMP_PATTERN),
        timestamp_seconds(unix_seconds(local_ts) - 3600 * offset_hours),
    )
