"""Debtor sessionization and dormancy detection."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lead,
    when,
)

from girowatch.functions.times import period_number, add_duration
from girowatch.operators.ordered import SPLIT_KEY, Slices, highest, previous
from girowatch.schemas import EVENT_ORDER

SESSION_GAP = timedelta(minutes=5)
DORMANCY_THRESHOLD = timedelta(days=14)

# Sorting transfers and counting each session's distinct payees takes about 40x their on-disk size in memory.
_SESSION_BYTES_PER_TASK = 8 * 2**20


def sessionize(transfers: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each debtor's transfers into sessions in which consecutive transfers are at most ``gap`` apart."""
    payments = transfers.select(*EVENT_ORDER, "debtor", "credit")
    slices = Slices(payments, ["debtor"], EVENT_ORDER, _SESSION_BYTES_PER_TASK)
    with_previous_ts = slices.running(
        slices.spread(payments), payments, before=previous("ts")
    )
    is_session_start = isnull("before") | (col("ts") > add_duration("before", gap))
    sessionized = slices.running(
        with_previous_ts, started_at=highest(when(is_session_start, col("ts")))
    )
    if not slices.is_split:
        return _aggregate_sessions(sessionized, ["debtor"])
    # Only a split debtor's sessions can span multiple tasks. The rest are aggregated without another shuffle.
    unsplit_sessions = _aggregate_sessions(
        sessionized.where(isnull(SPLIT_KEY)), slices.columns
    )
    return unsplit_sessions.union(
        _aggregate_sessions(sessionized.where(isnotnull(SPLIT_KEY)), ["debtor"])
    )


def _aggregate_sessions(sessionized: DataFrame, keys: list[str]) -> DataFrame:
    totals = sessionized.groupBy(*keys, "started_at").agg(
        F.max("ts").alias("ended_at"),
        count("*").alias("operations"),
        count_distinct("credit").alias("payees"),
    )
    return totals.select("debtor", "started_at", "ended_at", "operations", "payees")


def active_spans(
    transfers: DataFrame, silence: timedelta = DORMANCY_THRESHOLD
) -> DataFrame:
    """Return each debtor's first and last timestamp per time bucket of length ``silence``.

    A gap longer than ``silence`` cannot fit inside a bucket, so no dormant period is missed. The row count per
    debtor is bounded by the time range, regardless of transfer volume. Supports batch and streaming input.
    """
    return transfers.groupBy("debtor", period_number("ts", silence).alias("slot")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def find_dormant_periods(
    spans: DataFrame, as_of_ts: Column, silence: timedelta = DORMANCY_THRESHOLD
) -> DataFrame:
    """Return inactivity gaps longer than ``silence``, given ``active_spans`` computed with the same duration.

    An open gap is measured up to ``as_of_ts``, the latest event time across all transfers, not wall-clock time.
    """
    periods = spans.select(
        "debtor",
        col("last_ts").alias("last_active"),
        add_duration("last_ts", silence).alias("dormant_from"),
        lead("first_ts")
        .over(Window.partitionBy("debtor").orderBy("slot"))
        .alias("woke_at"),
    )
    return periods.where(coalesce("woke_at", as_of_ts) > col("dormant_from"))
