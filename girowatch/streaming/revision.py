"""Incrementally recompute order-dependent streaming results so they stay exact with arbitrarily late data.

A late record can retract an alert or merge two sessions. Spark's stateful operators handle this only up to a
watermark, and only by processing each key in a single task. Instead, each batch is appended to a narrow history
table, the batch operator is rerun over the affected time ranges of each key, and the changes are merged into the
result. Only the stored hours that overlap those ranges are read, so the cost of a batch depends on the data it
affects, not on the age of its oldest record. The stream also inherits the batch operators' hot-key splitting.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    sequence,
    timestamp_micros,
)

from girowatch.functions.times import HOUR, to_micros, period_number, add_duration
from girowatch.operators.joins import lookup_join
from girowatch.session import shuffles_sized_for
from girowatch.sources.hours import Hours
from girowatch.sources.scratch import materialize, store
from girowatch.sources.tables import HistoryTable, KeyedTable, Transform
from girowatch.streaming.inputs import Input
from girowatch.streaming.run import StreamRun

ZERO_DURATION = timedelta(0)


def spans(
    df: DataFrame,
    start_col: str = "ts",
    end_col: str = "ts",
    before: timedelta = ZERO_DURATION,
    after: timedelta = ZERO_DURATION,
) -> DataFrame:
    """Add the time range columns ``since`` (start minus ``before``) and ``until`` (end plus ``after``)."""
    return df.withColumns(
        {
            "since": add_duration(start_col, -before),
            "until": add_duration(end_col, after),
        }
    )


def _explode_hours(start_col: str, end_col: str) -> Column:
    return explode(
        sequence(period_number(start_col, HOUR), period_number(end_col, HOUR))
    )


class Stretches:
    """Per-key time ranges, stored as one range per key and hour so that each row joins to at most one range."""

    def __init__(self, keys: Sequence[str], *range_dfs: DataFrame):
        self.keys = list(keys)
        combined_df = reduce(
            DataFrame.union, (df.select(*keys, "since", "until") for df in range_dfs)
        )
        hour_start = col("hour") * to_micros(HOUR)
        hourly_df = (
            combined_df.withColumn("hour", _explode_hours("since", "until"))
            .groupBy(*keys, "hour")
            .agg(
                greatest(F.min("since"), timestamp_micros(hour_start)).alias("since"),
                least(
                    F.max("until"), timestamp_micros(hour_start + to_micros(HOUR) - 1)
                ).alias("until"),
            )
        )
        with shuffles_sized_for(hourly_df):
            stored = store(hourly_df, hours=Hours.covered("since", "until"))
        self.rows = stored.rows
        self.hours = Hours(stored.figures["hours"])

    def widened(self, before: timedelta, after: timedelta) -> "Stretches":
        return (
            Stretches(self.keys, spans(self.rows, "since", "until", before, after))
            if before or after
            else self
        )

    def inside(self, df: DataFrame, time_col: str = "ts") -> DataFrame:
        """Return the rows whose timestamp falls within a time range for their key."""
        joined_df = lookup_join(
            df.withColumn("hour", period_number(time_col, HOUR)),
            self.rows,
            [*self.keys, "hour"],
        )
        return joined_df.where(
            col(time_col).between(col("since"), col("until"))
        ).select(*df.columns)

    def overlapping(self, table: KeyedTable) -> DataFrame:
        """Return the table rows whose ``dated_by`` interval overlaps a time range for their key."""
        df, (start_col, end_col) = table.read(during=self.hours), table.dated_by
        joined_df = lookup_join(
            df.withColumn("hour", _explode_hours(start_col, end_col)),
            self.rows,
            [*self.keys, "hour"],
        )
        overlaps = (col(start_col) <= col("until")) & (col(end_col) >= col("since"))
        return joined_df.where(overlaps).select(*df.columns).distinct()

    def of(self, history: HistoryTable) -> DataFrame:
        """Read the history rows that fall within these time ranges."""
        return self.inside(history.during(self.hours))


@dataclass(frozen=True)
class RecomputeSpec:
    """Defines how a time-indexed result is derived, independently per key, from history rows with a ``ts`` column.

    ``compute`` transforms history rows into result rows. ``disturb`` takes a batch's new rows and the history table
    containing them, and returns the time ranges in which results may change. ``before`` and ``after`` are the
    lookback and lookahead needed to recompute those results.
    """

    result: KeyedTable
    compute: Transform
    disturb: Callable[[DataFrame, HistoryTable], Stretches]
    before: timedelta = ZERO_DURATION
    after: timedelta = ZERO_DURATION

    def follow(
        self, run: StreamRun, name: str, log: Input, to_history: Transform
    ) -> KeyedTable:
        """Maintain the result table from a log. ``to_history`` reduces each batch to the data the history table needs."""
        history = HistoryTable(
            run.spark, run.memory(name), run.schema_after(log, to_history)
        )

        def process_batch(batch_id: int, batch_df: DataFrame) -> None:
            history.append(batch_id, to_history(batch_df))
            self.absorb(history, batch_id)

        run.each_batch(name, [log], process_batch, [self.result])
        return self.result

    def absorb(self, history: HistoryTable, batch_id: int) -> None:
        """Update the result table with the latest history batch. Replaying a batch is a no-op."""
        if self.result.has(batch_id):
            return
        if batch_id == 0:
            self.result.upsert(batch_id, self.compute(history.read([batch_id])))
            return
        affected_ranges = self.disturb(history.read([batch_id]), history)
        if not affected_ranges.hours.ranges:
            return

        def filter_affected(results_df: DataFrame) -> DataFrame:
            return affected_ranges.inside(results_df, self.result.dated_by[0])

        history_df = affected_ranges.widened(self.before, self.after).of(history)
        # Even a small batch can affect every hour of a large history table.
        with shuffles_sized_for(history_df):
            recomputed_df = self.compute(materialize(history_df))
            self.result.replace(
                batch_id,
                self.result.read(during=affected_ranges.hours, only=filter_affected),
                filter_affected(recomputed_df),
            )
