"""Track heavy hitters (the most frequent users) in the transfer stream with a fixed number of counters."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lit

from girowatch.operators.records import drop_null_keys
from girowatch.operators.sketches import summarize_heavy_hitters
from girowatch.sources.scratch import store
from girowatch.sources.tables import AppendTable
from girowatch.streaming.inputs import transfer_input
from girowatch.streaming.run import StreamRun


def track_heavy_hitters(
    run: StreamRun,
    transfer_log: str,
    reports_path: str,
    share: float = 0.005,
    error: float = 0.001,
) -> AppendTable:
    """After each batch, publish every key that accounts for at least ``share`` of all transfers so far.

    Counts are underestimated by at most ``error`` times the total, and no key below ``share - error`` is reported.
    The state holds ``1 / error`` counters. The current report is the last batch of the returned table.
    """
    if not 0 < error < share:
        raise ValueError("the error must be positive and below the share")
    state_schema = "counters array<struct<rec_key: string, operations: bigint>>, total_transfers bigint"
    state_table = AppendTable(run.spark, run.memory("heavy_keys"), state_schema)
    table = AppendTable(
        run.spark,
        reports_path,
        "rec_key string, operations bigint, total_transfers bigint",
    )

    def process_batch(batch_id: int, transfers: DataFrame) -> None:
        previous_state = state_table.read_last(before=batch_id)
        key_counts = (
            drop_null_keys(transfers)
            .groupBy("rec_key")
            .agg(count("*").alias("operations"))
        )
        batch_counts = store(key_counts, size=F.sum("operations"))
        total = (previous_state.agg(F.sum("total_transfers")).first()[0] or 0) + (
            batch_counts.figures["size"] or 0
        )
        counts = previous_state.select(inline("counters")).unionByName(
            batch_counts.rows
        )
        merged = counts.groupBy("rec_key").agg(F.sum("operations").alias("operations"))
        summary = summarize_heavy_hitters(merged, ceil(1 / error))
        state_table.append(batch_id, summary.withColumn("total_transfers", lit(total)))
        estimates = state_table.read([batch_id]).select(
            inline("counters"), "total_transfers"
        )
        table.append(
            batch_id, estimates.where(col("operations") >= (share - error) * total)
        )

    run.each_batch("heavy_keys", [transfer_input(transfer_log)], process_batch, [table])
    return table
