"""The bank's three alert rules: big amounts, transfer bursts and location mismatches."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnan, isnotnull, when

from girowatch.functions.money import exceeds_threshold
from girowatch.functions.times import to_interval_string, period_start, add_duration
from girowatch.operators.enrich import with_user
from girowatch.operators.joins import lookup_join
from girowatch.operators.ordered import highest, running_count, running
from girowatch.operators.records import drop_null_keys
from girowatch.schemas import EVENT_ORDER, POSITION_COLUMNS

# Defaults: the amount above which a transfer raises an alert, the window and count that define a burst,
# and the allowed lateness for operators that close their windows.
BIG_AMOUNT_THRESHOLD = 15000.0
BURST_WINDOW = timedelta(seconds=3)
BURST_MIN_OPERATIONS = 2
GRACE_PERIOD = timedelta(hours=24)


def big_amounts(
    transfers: DataFrame, threshold: float = BIG_AMOUNT_THRESHOLD
) -> DataFrame:
    """Return transfers strictly above the threshold, unchanged. Supports batch and streaming input."""
    return transfers.where(exceeds_threshold(threshold))


def detect_bursts(
    transfers: DataFrame,
    window: timedelta = BURST_WINDOW,
    minimum: int = BURST_MIN_OPERATIONS,
) -> DataFrame:
    """Return each key's epoch-aligned windows with at least ``minimum`` transfers.

    Supports batch and streaming input.
    """
    counts = (
        drop_null_keys(transfers)
        .groupBy("rec_key", F.window("ts", to_interval_string(window)))
        .agg(count("*").alias("operations"))
    )
    return counts.where(col("operations") >= minimum).select(
        "rec_key",
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "operations",
    )


def compute_burst_updates(
    transfers: DataFrame,
    window: timedelta = BURST_WINDOW,
    minimum: int = BURST_MIN_OPERATIONS,
) -> DataFrame:
    """Return transfers whose running count per key and window is at least ``minimum``, along with that count."""
    windowed = drop_null_keys(transfers).select(
        *POSITION_COLUMNS,
        "ts",
        "rec_key",
        period_start("ts", window).alias("window_start")
    )
    running_counts = running(
        windowed, ["rec_key", "window_start"], EVENT_ORDER, operations=running_count()
    )
    return running_counts.where(col("operations") >= minimum)


def is_location_mismatch(location_col: str = "location") -> Column:
    """Check whether an enriched transfer's location differs from the user's city, by exact string comparison."""
    return isnotnull("user_city") & (col(location_col) != col("user_city"))


def filter_location_mismatches(enriched: DataFrame) -> DataFrame:
    """Return enriched records whose transfer took place outside the user's city."""
    return enriched.where(is_location_mismatch("banktransfer_location"))


def detect_debtor_location_mismatches(
    transfers: DataFrame, users: DataFrame
) -> DataFrame:
    """Return transfers made outside the debtor's current city."""
    mismatches = with_user(transfers, users, party="debtor").where(
        is_location_mismatch()
    )
    return mismatches.select(
        *POSITION_COLUMNS,
        "ts",
        "debtor",
        "amount",
        "location",
        col("user_city").alias("debtor_city")
    )


def with_rule_flags(
    transfers: DataFrame, users: DataFrame, burst_windows: DataFrame, minimum: int = 0
) -> DataFrame:
    """Add ``is_big``, ``is_burst`` and ``is_away``, and keep transfers with at least ``minimum`` flags set.

    ``burst_windows`` is passed in because ``detect_bursts`` may have run on a superset of ``transfers``.
    """
    windows = burst_windows.select("rec_key", "window_start", "operations")
    windowed = transfers.withColumn("window_start", period_start("ts", BURST_WINDOW))
    flagged = lookup_join(
        windowed, windows, ["rec_key", "window_start"], "left"
    ).select(
        *transfers.columns,
        exceeds_threshold(BIG_AMOUNT_THRESHOLD).alias("is_big"),
        isnotnull("operations").alias("is_burst")
    )
    flag_count = col("is_big").cast("int") + col("is_burst").cast("int")
    # Most transfers cannot reach the minimum even with the location flag, so filter them out before the user join.
    enriched = with_user(
        flagged.where(flag_count + 1 >= minimum), users, how="left"
    ).withColumn("is_away", is_location_mismatch())
    return enriched.where(flag_count + col("is_away").cast("int") >= minimum).select(
        *flagged.columns, "is_away"
    )


def detect_multi_rule_transfers(
    transfers: DataFrame, users: DataFrame, minimum: int = 2
) -> DataFrame:
    """Return transfers flagged by at least ``minimum`` of the three rules."""
    flagged = with_rule_flags(transfers, users, detect_bursts(transfers), minimum)
    return flagged.select(
        *POSITION_COLUMNS, "rec_key", "ts", "amount", "is_big", "is_burst", "is_away"
    )


def validation_rules() -> dict[str, Column]:
    """Return named conditions that identify invalid transfers."""
    amount = col("amount")
    return {
        "self_transfer": col("debtor") == col("credit"),
        "not_positive": amount <= 0,
        "not_finite": isnan(amount) | (F.abs(amount) == float("inf")),
        "wrong_key": ~col("rec_key").eqNullSafe(col("credit")),
    }


def rule_matches(transfers: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per transfer and matching rule, in a single pass. Supports batch and streaming input."""
    if not rules:
        raise ValueError("give at least one rule")
    matched_rules = array(*(when(condition, name) for name, condition in rules.items()))
    matches = transfers.select(
        *POSITION_COLUMNS,
        explode(matched_rules).alias("rule_name"),
        "debtor",
        "credit",
        "amount"
    )
    return matches.where(isnotnull("rule_name"))


def with_stream_time(transfers: DataFrame) -> DataFrame:
    """Add ``stream_time``: the running maximum event time per log partition, in offset order."""
    return running(
        transfers, ["log_partition"], ["log_offset"], stream_time=highest("ts")
    )


def is_too_late(
    window: timedelta = BURST_WINDOW, grace_period: timedelta = GRACE_PERIOD
) -> Column:
    """Check whether the grace period of a transfer's window had expired by its ``stream_time``."""
    return add_duration(period_start("ts", window), window + grace_period) <= col(
        "stream_time"
    )


def find_late_transfers(
    transfers: DataFrame,
    window: timedelta = BURST_WINDOW,
    grace_period: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Return transfers with a non-null key that arrived after their window had closed."""
    window_end = add_duration(period_start("ts", window), window).alias("window_end")
    timestamped = with_stream_time(
        drop_null_keys(transfers).select(*POSITION_COLUMNS, "ts", "rec_key")
    )
    return timestamped.where(is_too_late(window, grace_period)).select(
        *POSITION_COLUMNS, "ts", "rec_key", window_end, "stream_time"
    )
