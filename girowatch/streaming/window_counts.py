"""Windowed counts per key that include arbitrarily late records without keeping state on the executors.

Each batch stores its own partial counts. A window's total is the sum of its partial counts, which are read only
for the hours that the batch covers.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from girowatch.functions.times import period_start, add_duration
from girowatch.operators.records import drop_null_keys
from girowatch.session import shuffles_sized_for
from girowatch.sources.tables import HistoryTable, KeyedTable

WINDOW_COUNTS_SCHEMA = "rec_key string, ts timestamp, operations bigint"


def count_per_window(
    transfers: DataFrame, window: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Count ``operations`` with an event time per key and window, along with ``extra_aggs``. ``ts`` is the window start."""
    grouped = drop_null_keys(transfers).groupBy(
        "rec_key", period_start("ts", window).alias("ts")
    )
    return grouped.agg(count_if("is_timed").alias("operations"), *extra_aggs)


def with_previous_counts(counts: HistoryTable, batch_id: int) -> DataFrame:
    """Return a stored batch's windows, adding the operation count from previous batches as ``earlier``."""
    partial_counts_df = counts.during(counts.hours([batch_id]), before=batch_id)
    previous_counts_df = partial_counts_df.groupBy("rec_key", "ts").agg(
        F.sum("operations").alias("earlier")
    )
    return (
        counts.read([batch_id])
        .join(previous_counts_df, ["rec_key", "ts"], "left")
        .fillna({"earlier": 0})
    )


def upsert_burst_alerts(
    counts: HistoryTable,
    alerts: KeyedTable,
    batch_id: int,
    window: timedelta,
    min_count: int,
) -> None:
    """Upsert an alert for each window in a stored batch that now has at least ``min_count`` operations."""
    totals_df = with_previous_counts(counts, batch_id).select(
        "rec_key",
        col("ts").alias("window_start"),
        add_duration("ts", window).alias("window_end"),
        (col("earlier") + col("operations")).alias("operations"),
    )
    with shuffles_sized_for(totals_df):
        alerts.upsert(batch_id, totals_df.where(col("operations") >= min_count))
