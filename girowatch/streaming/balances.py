"""Maintain, restore and query live balances."""

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, struct
from pyspark.sql.types import StructType

from girowatch.errors import BatchConflictError, CheckpointMismatchError
from girowatch.functions.money import cast_to_doubles
from girowatch.jobs.retention import compact_in_place
from girowatch.operators.balances import balances, get_opening_balances
from girowatch.operators.joins import lookup_join
from girowatch.schemas import ANNOTATIONS, BALANCE_LOG, FLAT_TRANSFER
from girowatch.sources.logs import PublishedLog, read_log, unique_row_id
from girowatch.sources.tables import KeyedTable, Label, empty_dataframe
from girowatch.streaming.inputs import bookable_transfer_input
from girowatch.streaming.run import StreamRun

BALANCE_STORE = "balance_view"

# The view version that holds restored balances. Streaming batch IDs start at 0.
RESTORE_BATCH_ID = -1

_log = logging.getLogger(__name__)


def balance_view(spark: SparkSession, path: str) -> KeyedTable:
    """Return the materialized view of balances, stored as exact decimals."""
    schema = (
        "client string, opening decimal(38,2), movement decimal(38,2), amount decimal(38,2), "
        "operations bigint, last_ts timestamp"
    )
    return KeyedTable(spark, path, schema, keys=["client"], is_bucketed=True)


def balance_changelog(spark: SparkSession, path: str) -> PublishedLog:
    """Return the balance changelog. Each batch lists the transfer files it processed in its ``inputs`` metadata."""
    return PublishedLog(
        spark, path, StructType([*BALANCE_LOG, ANNOTATIONS["exact_amount"]])
    )


def keep_balances(
    run: StreamRun,
    transfer_log: str,
    view: str,
    balance_log: str | None = None,
    after_write: Callable[[int], None] | None = None,
    compact_every: int | None = None,
) -> KeyedTable:
    """Maintain every client's exact balance in a materialized view, and optionally publish updates to a changelog.

    Both sides of a transfer are in the same batch, and each batch is applied atomically and exactly once, so no
    version of the view creates or loses money. If the view was restored, the job resumes from those balances and skips
    the transfer files they already include. The changelog is compacted when it exceeds ``compact_every`` live
    batches. ``after_write`` is called with the ID of each written batch before it is committed to the checkpoint.
    """
    table = balance_view(run.spark, view)
    changelog = (
        None if balance_log is None else balance_changelog(run.spark, balance_log)
    )
    if (
        changelog
        and run.progress_of(BALANCE_STORE).next_batch()
        and not changelog.batches()
    ):
        raise CheckpointMismatchError(
            f"{balance_log} lacks the balances that {view} already holds"
        )
    opening_balances, processed_files = None, []
    if table.has(RESTORE_BATCH_ID):
        # Read the restored balances as a second streaming source so they are added to the state exactly once.
        opening_balances = run.spark.readStream.schema(table.changes.schema).parquet(
            table.changes.batch_path(RESTORE_BATCH_ID)
        )
        processed_files = table.changes.noted("inputs", [RESTORE_BATCH_ID])
    transfers = bookable_transfer_input(transfer_log, processed_files)

    def on_batch_written(batch_id: int) -> None:
        if changelog:
            input_files = run.gate(BALANCE_STORE, transfers).admitted(batch_id) + (
                [] if batch_id else processed_files
            )
            writer_id = f"{run.progress_of(BALANCE_STORE).job_id()}-{batch_id}"
            _publish(table.changes.read([batch_id]), changelog, writer_id, input_files)
            if compact_every and len(changelog.live_batches()) > compact_every:
                for folder in compact_in_place(changelog, datetime.now(UTC)):
                    _log.info("%s is obsolete and can be removed", folder)
        if after_write is not None:
            after_write(batch_id)

    return run.upsert(
        BALANCE_STORE,
        transfers,
        lambda stream: balances(stream, opening_balances),
        table,
        then=on_batch_written,
    )


def _publish(
    changed_balances: DataFrame,
    changelog: PublishedLog,
    writer_id: str,
    input_files: Sequence[str],
) -> None:
    """Publish under the changelog's own next batch ID, so the log survives a checkpoint reset. Skip replayed batches."""
    records = changed_balances.select(
        coalesce("last_ts", current_timestamp()).alias("ts"),
        col("client").alias("rec_key"),
        struct("client", *cast_to_doubles("amount")).alias("payload"),
        col("amount").alias("exact_amount"),
    )
    while changelog.last_notes().get("writer") != writer_id:
        with suppress(BatchConflictError):
            changelog.publish(
                changelog.next_batch(),
                records,
                unique_row_id(),
                Label(writer_id, {"inputs": input_files}),
            )
            return


def restore_balances(spark: SparkSession, balance_log: str, view: str) -> int:
    """Populate a new balance view from a balance changelog, and return the number of restored balances.

    If ``keep_balances`` published the changelog, the view also records which transfer files were processed, so the job
    can resume with the same two logs. Restoring is idempotent, so it is safe to call on every job startup.
    """
    table = balance_view(spark, view)
    if table.versions() and not table.has(RESTORE_BATCH_ID):
        raise ValueError(
            f"{view} already holds balances; restore into a new view with a new progress folder"
        )
    changelog = balance_changelog(spark, balance_log)
    batch_ids = changelog.live_batches()
    opening_balances = get_opening_balances(
        changelog.read(batch_ids)
        if batch_ids
        else read_log(spark, balance_log, changelog.schema)
    )
    label = Label(notes={"inputs": sorted(set(changelog.noted("inputs", batch_ids)))})
    table.upsert(
        RESTORE_BATCH_ID,
        balances(empty_dataframe(spark, FLAT_TRANSFER), opening_balances),
        label=label,
    )
    restored_count = table.read(RESTORE_BATCH_ID).count()
    _log.info(
        "%s starts from %d balances restored from %s", view, restored_count, balance_log
    )
    return restored_count


def get_client_balance(spark: SparkSession, view: str, client: str) -> DataFrame:
    """Read one client's balance from its bucket of the view. The result is empty for an unknown client."""
    return (
        balance_view(spark, view)
        .get(lit(client))
        .select("client", *cast_to_doubles("amount"))
    )


def lookup_requested_balances(
    spark: SparkSession, view: str, requests: DataFrame
) -> DataFrame:
    """Inner join requests to the balance view on ``client``, adding the balance as ``amount``."""
    amounts = (
        balance_view(spark, view).read().select("client", *cast_to_doubles("amount"))
    )
    return lookup_join(requests, amounts, ["client"]).select(
        *requests.columns, "amount"
    )
