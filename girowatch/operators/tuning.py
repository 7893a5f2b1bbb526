"""Alert rule evaluation and parameter sweeps."""

from collections.abc import Sequence
from datetime import timedelta
from math import gcd, lcm

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    max_by,
    try_divide,
    unix_micros,
    unix_seconds,
    zeroifnull,
)

from girowatch.functions.money import exceeds_threshold
from girowatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    WEEK,
    floor_div,
    period_number,
    period_start,
)
from girowatch.operators.alerts import (
    BURST_WINDOW,
    big_amounts,
    detect_bursts,
    is_too_late,
    with_rule_flags,
    with_stream_time,
)
from girowatch.operators.records import drop_null_keys
from girowatch.operators.summaries import build_summary_rows
from girowatch.schemas import EVENT_ORDER, POSITION_COLUMNS

GRACE_PERIODS = (timedelta(0), MINUTE, HOUR, 6 * HOUR, DAY, 3 * DAY, WEEK)


def get_latest_labels(
    reviews: DataFrame, key_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return the latest non-null analyst label for each key. True wins ties on review time."""
    # Encode time and label in a single numeric sort key to keep this a hash aggregation.
    sort_key = 2 * unix_micros("reviewed_at") + col(label_col).cast("int")
    return (
        reviews.where(isnotnull(label_col))
        .groupBy(*key_cols)
        .agg(max_by(label_col, sort_key).alias(label_col))
    )


def get_fraud_labels(transfer_reviews: DataFrame) -> DataFrame:
    """Return the latest ``is_fraud`` label for each reviewed log position."""
    return get_latest_labels(transfer_reviews, POSITION_COLUMNS, "is_fraud")


def evaluate_rules(
    transfers: DataFrame, users: DataFrame, transfer_reviews: DataFrame
) -> DataFrame:
    """Compute precision and recall on labelled transfers, for each rule and for their union (``any``)."""
    reviewed = transfers.join(
        get_fraud_labels(transfer_reviews), list(POSITION_COLUMNS)
    )
    flagged = with_rule_flags(reviewed, users, detect_bursts(transfers))
    is_big, is_burst, is_location_mismatch, is_fraud = (
        col(name) for name in ("is_big", "is_burst", "is_away", "is_fraud")
    )
    rules = {
        "big_amount": is_big,
        "too_many_operations": is_burst,
        "different_location": is_location_mismatch,
        "any": is_big | is_burst | is_location_mismatch,
    }
    row_specs = [
        {
            "rule_name": name,
            "hits": count_if(flag & is_fraud),
            "false_alarms": count_if(flag & ~is_fraud),
            "misses": count_if(~flag & is_fraud),
        }
        for name, flag in rules.items()
    ]
    true_positives = col("hits")
    return (
        build_summary_rows(flagged, row_specs)
        .withColumn(
            "alert_precision",
            try_divide(true_positives, true_positives + col("false_alarms")),
        )
        .withColumn(
            "alert_recall", try_divide(true_positives, true_positives + col("misses"))
        )
    )


def sweep_thresholds(
    transfers: DataFrame,
    amount_thresholds: Sequence[int] = (5000, 10000, 15000, 25000, 50000),
    window_seconds: Sequence[int] = (1, 3, 10, 60),
    count_thresholds: Sequence[int] = (2, 3, 5),
) -> DataFrame:
    """Count the alerts and alerted users for each setting of the amount and burst rules."""
    amount_conditions = {
        (0, amount): exceeds_threshold(amount) for amount in amount_thresholds
    }
    burst_conditions = {
        (seconds, count): (col("seconds") == seconds) & (col("operations") >= count)
        for seconds in window_seconds
        for count in count_thresholds
    }
    amount_summary = _count_alerts(
        "big_amount", big_amounts(transfers, min(amount_thresholds)), amount_conditions
    )
    burst_summary = _count_alerts(
        "too_many_operations",
        _find_burst_windows(transfers, window_seconds, min(count_thresholds)),
        burst_conditions,
    )
    return amount_summary.unionByName(burst_summary)


def _find_burst_windows(
    transfers: DataFrame, window_seconds: Sequence[int], min_operations: int
) -> DataFrame:
    """Return the tumbling windows with at least ``min_operations`` transfers, per key and window size."""
    bucket_counts = (
        drop_null_keys(transfers)
        .groupBy(
            "rec_key", period_start("ts", gcd(*window_seconds) * SECOND).alias("ts")
        )
        .count()
    )
    # All window sizes divide a common period with few time buckets. Most periods are below the minimum and are pruned early.
    period_keys = ["rec_key", "period"]
    return (
        bucket_counts.withColumn(
            "period", period_number("ts", lcm(*window_seconds) * SECOND)
        )
        .withColumn("in_period", F.sum("count").over(Window.partitionBy(*period_keys)))
        .where(col("in_period") >= min_operations)
        .withColumn("seconds", explode(lit(sorted(set(window_seconds)))))
        .groupBy(*period_keys, "seconds", floor_div(unix_seconds("ts"), col("seconds")))
        .agg(F.sum("count").alias("operations"))
        .where(col("operations") >= min_operations)
    )


def _count_alerts(
    rule_name: str, df: DataFrame, conditions: dict[tuple[int, int], Column]
) -> DataFrame:
    """Count the matching rows and their distinct non-null keys for each (window size, threshold) condition."""
    counts_by_key = df.groupBy("rec_key").agg(
        array(*map(count_if, conditions.values())).alias("alerts")
    )
    has_key = isnotnull("rec_key")
    alert_counts = col("alerts")
    row_specs = [
        {
            "rule_name": rule_name,
            "window_seconds": seconds,
            "threshold": threshold,
            "alerts": zeroifnull(F.sum(alert_counts[index])),
            "user_count": count_if(has_key & (alert_counts[index] > 0)),
        }
        for index, (seconds, threshold) in enumerate(conditions)
    ]
    return build_summary_rows(counts_by_key, row_specs)


def sweep_grace_periods(
    transfers: DataFrame,
    grace_periods: Sequence[timedelta] = GRACE_PERIODS,
    window: timedelta = BURST_WINDOW,
) -> DataFrame:
    """Compute the count and fraction of keyed transfers that each grace period would drop as late."""
    stream_time_df = with_stream_time(drop_null_keys(transfers).select(*EVENT_ORDER))
    row_specs = [
        {
            "grace_seconds": grace_period // SECOND,
            "transfers": F.count("*"),
            "dropped": count_if(is_too_late(window, grace_period)),
        }
        for grace_period in grace_periods
    ]
    return build_summary_rows(stream_time_df, row_specs).withColumn(
        "dropped_share", try_divide("dropped", "transfers")
    )
