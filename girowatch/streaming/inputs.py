"""Input logs for streaming jobs, each with its schema and record validation rule."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from girowatch.operators.records import (
    flatten,
    is_bookable_transfer,
    is_transfer,
    is_user_record,
)
from girowatch.schemas import ANNOTATIONS, ENVELOPE, TRANSFER_LOG, USER_LOG
from girowatch.sources.tables import Transform


@dataclass(frozen=True)
class Input:
    """A job's input log. Records are decoded, filtered by ``valid``, then transformed by ``shape``.

    ``name`` is the quarantine subfolder for invalid records. ``done`` lists the log-relative paths of files already
    processed by an earlier job. ``may_shrink`` marks a changelog whose retained records are rewritten by compaction.
    ``is_costly`` marks a log that is expensive to fetch or decode, so it is read only once per batch.
    """

    name: str
    path: str
    schema: StructType
    valid: Column
    decode: Transform = lambda df: df
    shape: Transform = flatten
    done: Collection[str] = frozenset()
    may_shrink: bool = False
    is_costly: bool = False


def transfer_input(transfer_log: str) -> Input:
    """Return an input of the valid, flattened transfers in a log."""
    return Input("transfer_log", transfer_log, TRANSFER_LOG, is_transfer())


def timed_transfer_input(transfer_log: str) -> Input:
    """Like ``transfer_input``, but adds ``is_timed``, which is false when ``ts`` is only the ingestion time."""
    schema = StructType([*TRANSFER_LOG, ANNOTATIONS["is_timed"]])
    has_event_time = coalesce("is_timed", lit(True)).alias("is_timed")

    def flatten_with_flag(df: DataFrame) -> DataFrame:
        return df.select(*ENVELOPE.names, "payload.*", has_event_time)

    return Input(
        "transfer_log", transfer_log, schema, is_transfer(), shape=flatten_with_flag
    )


def bookable_transfer_input(
    transfer_log: str, processed_files: Collection[str] = ()
) -> Input:
    """Like ``transfer_input``, but also rejects amounts that a balance cannot represent, such as NaN."""
    return Input(
        "unbooked_transfers",
        transfer_log,
        TRANSFER_LOG,
        is_bookable_transfer(),
        done=frozenset(processed_files),
    )


def user_record_input(user_log: str) -> Input:
    """Return an input of the valid, flattened records in a user log."""
    return Input("user_log", user_log, USER_LOG, is_user_record(), may_shrink=True)
