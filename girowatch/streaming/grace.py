"""Burst alerts with windows that close permanently after a grace period.

Spark's watermark is global and advances only between batches, so the records it drops depend on batch boundaries.
Here each log partition has its own stream time, which advances per record, so the result is independent of
batching. Files need not be in offset order: a batch consumes every record up to its own highest offsets,
including records from pending files, and those records are skipped when their files are processed later.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from math import inf

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, unix_micros

from girowatch.errors import OffsetOutOfOrderError
from girowatch.functions.times import HOUR, to_micros
from girowatch.operators.alerts import (
    BURST_MIN_OPERATIONS,
    BURST_WINDOW,
    GRACE_PERIOD,
    is_too_late,
    with_stream_time,
)
from girowatch.operators.joins import lookup_join
from girowatch.operators.records import drop_null_keys
from girowatch.schemas import ENVELOPE
from girowatch.session import shuffles_sized_for
from girowatch.sources.hours import Hours
from girowatch.sources.logs import PARTITIONS, is_before_offsets
from girowatch.sources.scratch import materialize
from girowatch.sources.tables import AppendTable, HistoryTable, KeyedTable
from girowatch.streaming.inputs import timed_transfer_input
from girowatch.streaming.run import StreamRun
from girowatch.streaming.window_counts import (
    WINDOW_COUNTS_SCHEMA,
    count_per_window,
    upsert_burst_alerts,
)

_JOB_NAME = "closing_windows"
# Per partition: the last consumed offset, the stream time at that offset, and how many records were read ``ahead``.
_CLOCK_SCHEMA = "log_partition int, log_offset bigint, stream_time timestamp, dropped bigint, ahead bigint"


@dataclass(frozen=True)
class ClosingWindows:
    """The job's outputs: alerts, plus the stream time and cumulative ``dropped`` count per batch and log partition."""

    alerts: KeyedTable
    clocks: AppendTable

    def dropped(self) -> int:
        """Return the number of transfers dropped for arriving too late."""
        return self.clocks.read_last().agg(F.sum("dropped")).first()[0] or 0


def watch_closing_windows(
    run: StreamRun,
    transfer_log: str,
    alerts: str,
    lateness_report: str,
    window: timedelta = BURST_WINDOW,
    minimum: int = BURST_MIN_OPERATIONS,
    grace: timedelta = GRACE_PERIOD,
    min_partitions: int = PARTITIONS,
) -> ClosingWindows:
    """Alert on bursts, dropping and counting transfers that arrive after their window's grace period.

    Dropped transfers are not stored, and closed windows are never read again. Window counts are evicted once the window
    has closed in all partitions and at least ``min_partitions`` have been seen. It is an error if a new partition
    appears after eviction, or if a record arrives below an offset that was already consumed.
    """
    table = KeyedTable(
        run.spark,
        alerts,
        "rec_key string, window_start timestamp, operations bigint",
        keys=["window_start", "rec_key"],
    )
    clocks = AppendTable(run.spark, lateness_report, _CLOCK_SCHEMA)
    counts = HistoryTable(run.spark, run.memory(_JOB_NAME), WINDOW_COUNTS_SCHEMA)
    log = timed_transfer_input(transfer_log)
    validator = run.gate(_JOB_NAME, log)
    too_late = is_too_late(window, grace).alias("too_late")

    def process_batch(batch_id: int, batch: DataFrame) -> None:
        previous_clocks = clocks.read_last(before=batch_id)
        records = _get_next_records(
            drop_null_keys(batch), validator.look_ahead(batch_id), previous_clocks
        )
        # Records read ahead from pending files may far outnumber the batch's own.
        with shuffles_sized_for(records):
            timed_records = _continue_stream_time(
                records.select(*ENVELOPE.names, "is_timed"), previous_clocks
            )
            flagged_records = materialize(
                timed_records.select(*ENVELOPE.names, "is_timed", too_late)
            )
        updated_clocks = materialize(
            _advance_clocks(previous_clocks, flagged_records, drop_null_keys(batch))
        )
        clock_rows = updated_clocks.select(
            "log_partition", "ahead", unix_micros("stream_time").alias("time")
        ).collect()
        _require_offset_order(clock_rows)
        if (
            not set(range(batch_id)) <= set(counts.batches())
            and len(clock_rows) > previous_clocks.count()
        ):
            raise OffsetOutOfOrderError(
                f"a further partition turned up after windows were freed; await {len(clock_rows)} of them"
            )
        with shuffles_sized_for(flagged_records):
            counts.append(
                batch_id,
                count_per_window(flagged_records.where(~col("too_late")), window),
            )
        upsert_burst_alerts(counts, table, batch_id, window, minimum)
        clocks.append(batch_id, updated_clocks)
        if len(clock_rows) >= min_partitions:
            _evict_closed_windows(
                counts,
                batch_id,
                min(row.time for row in clock_rows) - to_micros(grace + window),
            )

    run.each_batch(_JOB_NAME, [log], process_batch, [table, clocks])
    return ClosingWindows(table, clocks)


def _get_next_records(
    batch: DataFrame, pending_records: DataFrame | None, clocks: DataFrame
) -> DataFrame:
    """Return each partition's records after its last consumed offset, up to its highest offset in the batch."""

    def get_end_offsets(df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy("log_partition").agg(F.max("log_offset") + 1).collect())

    if pending_records is not None:
        batch = batch.union(
            drop_null_keys(pending_records).where(
                is_before_offsets(get_end_offsets(batch))
            )
        )
    return batch.where(~is_before_offsets(get_end_offsets(clocks)))


def _require_offset_order(clock_rows: Sequence[Row]) -> None:
    for row in clock_rows:
        if row.ahead < 0:
            raise OffsetOutOfOrderError(
                f"partition {row.log_partition} got records below an offset that was already taken"
            )


def _evict_closed_windows(
    counts: HistoryTable, batch_id: int, cutoff_micros: int
) -> None:
    """Evict earlier batches whose windows all started before the cutoff, given in epoch microseconds."""
    open_hours = Hours([[cutoff_micros // to_micros(HOUR), inf]])
    for stored_batch_id in counts.batches():
        if stored_batch_id < batch_id and not counts.hours([stored_batch_id]).overlaps(
            open_hours
        ):
            counts.free(stored_batch_id)


def _continue_stream_time(batch: DataFrame, clocks: DataFrame) -> DataFrame:
    """Add each record's ``stream_time``, continuing from its partition's stream time in earlier batches."""
    previous_times = clocks.select(
        "log_partition", col("stream_time").alias("earlier_time")
    )
    joined = lookup_join(
        with_stream_time(batch), previous_times, ["log_partition"], "left"
    )
    return joined.withColumn("stream_time", greatest("stream_time", "earlier_time"))


def _advance_clocks(
    clocks: DataFrame, flagged_records: DataFrame, batch: DataFrame
) -> DataFrame:
    consumed_updates = flagged_records.selectExpr(
        "log_partition", "log_offset", "ts", "CAST(too_late AS bigint)", "1L"
    )
    delivered_updates = batch.selectExpr("log_partition", "NULL", "NULL", "0L", "-1L")
    return (
        clocks.union(consumed_updates)
        .union(delivered_updates)
        .groupBy("log_partition")
        .agg(
            *(F.max(name).alias(name) for name in ("log_offset", "stream_time")),
            *(F.sum(name).alias(name) for name in ("dropped", "ahead")),
        )
    )
