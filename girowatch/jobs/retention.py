"""Retention jobs that limit the size of live logs by compacting changelogs and expiring old transfers.

Both commit in one atomic write, which leaves some of the log's directories obsolete. These jobs delete only those
written by the given ``PublishedLog`` instance, as with a long-running publisher. Directories written by an earlier
run are never deleted: their paths are returned for the storage owner to remove in the order given.
"""

from contextlib import suppress
from datetime import datetime, timedelta
from itertools import dropwhile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    isnotnull,
    when,
    zeroifnull,
)

from girowatch.errors import BatchConflictError
from girowatch.functions.money import cast_to_doubles
from girowatch.functions.times import DAY
from girowatch.jobs.intake import LOADED_FILES, read_loaded_files
from girowatch.operators.balances import to_postings
from girowatch.operators.changelog import get_latest_per_key
from girowatch.operators.records import drop_null_keys, extract_transfers
from girowatch.sources.logs import PublishedLog, is_before_offsets
from girowatch.sources.tables import KeyedTable, Label, empty_dataframe


def compact_in_place(
    log: PublishedLog, now: datetime, tombstone_retention: timedelta = DAY
) -> list[str]:
    """Compact a changelog to the latest record per key, allowing concurrent reads and writes. Returns obsolete paths.

    Retained records keep their offsets and form a new batch that replaces all earlier ones. Consumers reprocess them
    idempotently. A tombstone is kept for ``tombstone_retention`` after its ``ts`` so that consumers see the delete.
    """
    while live_batches := log.live_batches():
        latest_records = get_latest_per_key(drop_null_keys(log.read(live_batches)))
        compacted = latest_records.where(
            isnotnull("payload") | (col("ts") >= now - tombstone_retention)
        )
        metadata = {
            **_get_pending_quarantine_metadata(log),
            "base": live_batches[-1] + 1,
            "inputs": log.noted("inputs", live_batches),
        }
        attachments = (
            {LOADED_FILES: read_loaded_files(log)}
            if log.noted("attached", live_batches)
            else {}
        )
        with suppress(BatchConflictError):
            log.append(
                metadata["base"], compacted, Label(uuid4().hex, metadata, attachments)
            )
            break
    obsolete_batches = sorted(set(log.batches()) - set(log.live_batches()))
    # Delete oldest first and without gaps, or a direct read of the directory could see a value whose tombstone is gone.
    return [
        log.batch_path(batch_id) for batch_id in dropwhile(log.free, obsolete_batches)
    ]


def carried_balance_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each client's exact balance carried forward from expired transfers."""
    return KeyedTable(
        spark, path, "client string, carried decimal(38,2)", keys=["client"]
    )


def expire_transfers(
    log: PublishedLog, carried_balances: KeyedTable, retention: timedelta, now: datetime
) -> list[str]:
    """Carry forward the totals of old transfers and expire them from the log. Returns obsolete paths.

    Each partition retains everything from its first record with a ``ts`` within the retention period. No data is
    rewritten, so consumers are unaffected: readers skip expired records immediately, and a batch's partition directory
    is removed once all its records have expired. The totals are committed together with the offsets they cover,
    so an interrupted or repeated run never double-counts.
    """
    batch_id = carried_balances.next_batch()
    carried_offsets = _get_carried_offsets(carried_balances)
    remaining = log.read().where(~is_before_offsets(carried_offsets))
    offset = col("log_offset")
    start_offset = coalesce(
        F.min(when(col("ts") >= now - retention, offset)), F.max(offset) + 1
    )
    start_offsets = carried_offsets | dict(
        remaining.groupBy("log_partition").agg(start_offset).collect()
    )
    metadata = {"starts": sorted(start_offsets.items())}
    if start_offsets != carried_offsets:
        expiring_postings = to_postings(
            extract_transfers(remaining.where(is_before_offsets(start_offsets)))
        )
        balance_deltas = expiring_postings.groupBy("client").agg(
            F.sum("amount").alias("carried")
        )
        carried_balances.add(batch_id, balance_deltas, Label(uuid4().hex, metadata))
    while log.starts() != start_offsets:
        with suppress(BatchConflictError):
            log.append(
                log.next_batch(),
                empty_dataframe(log.spark, log.schema),
                Label(uuid4().hex, _get_pending_quarantine_metadata(log) | metadata),
            )

    by_segment = log.read(log.batches(), numbered=True).groupBy(
        "batch", "log_partition"
    )
    expired_segments = (
        by_segment.agg(bool_and(is_before_offsets(start_offsets)).alias("is_expired"))
        .where("is_expired")
        .collect()
    )
    expired_dirs = sorted(
        (segment.batch, f"log_partition={segment.log_partition}")
        for segment in expired_segments
    )
    return [
        f"{log.batch_path(batch)}/{name}"
        for batch, name in expired_dirs
        if not log.free(batch, name)
    ]


def get_balances_after_expiry(
    log: PublishedLog, carried_balances: KeyedTable
) -> DataFrame:
    """Return each client's ``carried`` balance, unexpired ``movement`` and ``kept_operations``, and total ``amount``."""
    retained_postings = to_postings(
        extract_transfers(
            log.read().where(~is_before_offsets(_get_carried_offsets(carried_balances)))
        )
    ).select("client", "amount")
    totals = (
        retained_postings.unionByName(carried_balances.read(), allowMissingColumns=True)
        .groupBy("client")
        .agg(
            zeroifnull(F.sum("carried")).alias("carried"),
            zeroifnull(F.sum("amount")).alias("movement"),
            count("amount").alias("kept_operations"),
        )
    )
    totals = totals.withColumn("amount", col("carried") + col("movement"))
    return totals.select(
        "client",
        *cast_to_doubles("carried", "movement"),
        "kept_operations",
        *cast_to_doubles("amount"),
    )


def _get_carried_offsets(carried_balances: KeyedTable) -> dict[int, int]:
    return dict(carried_balances.changes.last_notes().get("starts", []))


def _get_pending_quarantine_metadata(log: PublishedLog) -> dict:
    """Return the commit metadata that lets the next load recover bad lines left staged by an interrupted load."""
    return {"bad_lines": log.last_notes().get("bad_lines")}
