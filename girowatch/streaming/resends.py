"""Deduplicate the transfer log, which contains duplicates due to at-least-once delivery.

Spark's streaming ``dropDuplicates`` would store every transfer again in executor state and send all duplicates
of a transfer to a single task. Here the output log serves as the state: duplicates share an event time, so each
batch is compared only with records at the same timestamps. Duplicates within a batch are combined before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from girowatch.operators.joins import lookup_join
from girowatch.operators.records import flatten
from girowatch.schemas import ENVELOPE, TRANSFER, TRANSFER_LOG
from girowatch.session import shuffles_sized_for
from girowatch.sources.hours import Hours
from girowatch.sources.scratch import store
from girowatch.sources.tables import HistoryTable
from girowatch.streaming.inputs import transfer_input
from girowatch.streaming.run import StreamRun

_DEDUP_COLUMNS = ["rec_key", "ts", *TRANSFER.names]


def deduplicate_transfers(
    run: StreamRun, transfer_log: str, output_path: str
) -> HistoryTable:
    """Write a deduplicated copy of the transfer log that downstream jobs can consume in place of the original."""
    output_table = HistoryTable(run.spark, output_path, TRANSFER_LOG)

    def append_new_records(batch_id: int, batch_df: DataFrame) -> None:
        new_df = (
            _drop_existing_records(output_table, _deduplicate_batch(batch_df))
            if batch_id
            else _deduplicate_batch(batch_df)
        )
        with shuffles_sized_for(new_df):
            output_table.append(
                batch_id,
                new_df.select(
                    *ENVELOPE.names, struct(*TRANSFER.names).alias("payload")
                ),
            )

    run.each_batch(
        "resends", [transfer_input(transfer_log)], append_new_records, [output_table]
    )
    return output_table


def _deduplicate_batch(transfers: DataFrame) -> DataFrame:
    # Grouping normalizes -0.0 to 0.0, so deduplicate on a copy of the amount to preserve the original value.
    dedup_keys = [
        "same_amount" if name == "amount" else name for name in _DEDUP_COLUMNS
    ]
    return (
        transfers.withColumn("same_amount", col("amount"))
        .dropDuplicates(dedup_keys)
        .drop("same_amount")
    )


def _drop_existing_records(history: HistoryTable, transfers: DataFrame) -> DataFrame:
    incoming = store(transfers, hours=Hours.covered("ts", "ts"))
    history_df = flatten(history.during(Hours(incoming.figures["hours"])))
    existing_df = lookup_join(
        history_df, incoming.rows.select("ts").distinct(), ["ts"], "semi"
    )
    join_conditions = [
        col(f"new.{name}").eqNullSafe(col(f"seen.{name}")) for name in _DEDUP_COLUMNS
    ]
    return incoming.rows.alias("new").join(
        existing_df.alias("seen"), join_conditions, "anti"
    )
