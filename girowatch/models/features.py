"""Feature expressions shared across models."""

from pyspark.sql import Column
from pyspark.sql.functions import log1p, when, zeroifnull

from girowatch.functions.money import is_payment
from girowatch.functions.times import utc_hour

_NIGHT_END_HOUR = 6


def log_amount() -> Column:
    """Return ``log1p`` of the transfer amount, or 0 if it is not a valid payment."""
    return when(is_payment(), log1p("amount")).otherwise(0.0)


def is_at_night() -> Column:
    """Return whether a transfer was made between midnight and 06:00 UTC."""
    return utc_hour() < _NIGHT_END_HOUR


def as_feature(expr: Column) -> Column:
    """Cast a numeric or boolean expression to double, replacing nulls with 0."""
    return zeroifnull(expr.cast("double"))
