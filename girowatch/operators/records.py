"""Log record validation, filtering and bad-record handling."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    input_file_name,
    isnotnull,
    isnull,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from girowatch.errors import BadRecordsError
from girowatch.functions.money import is_valid_amount
from girowatch.operators.summaries import build_summary_rows
from girowatch.schemas import ENVELOPE, TRANSFER, USER


def is_complete(payload_schema: StructType) -> Column:
    """Check that every field of ``payload_schema`` is non-null in a log record's payload."""
    return expr(
        " AND ".join(f"payload.{name} IS NOT NULL" for name in payload_schema.names)
    )


def is_transfer() -> Column:
    """Check that a transfer log record has all its payload fields. The key may be null."""
    return is_complete(TRANSFER)


def is_bookable_transfer() -> Column:
    """Check that a transfer log record is complete and has an amount that can be posted to a balance."""
    return is_transfer() & is_valid_amount("payload.amount")


def is_user_record() -> Column:
    """Check that a user log record has a key and either a complete payload or a null one (a tombstone)."""
    return isnotnull("rec_key") & (isnull("payload") | is_complete(USER))


def flatten(log: DataFrame) -> DataFrame:
    """Flatten the payload struct into top-level columns alongside the envelope columns."""
    return log.select(*ENVELOPE.names, "payload.*")


def extract_transfers(log: DataFrame) -> DataFrame:
    """Return the complete transfers in a log, flattened."""
    return flatten(log.where(is_transfer()))


def extract_user_records(log: DataFrame) -> DataFrame:
    """Return the valid records in a user log, flattened. Tombstones have a null name and city."""
    return flatten(log.where(is_user_record()))


def drop_null_keys(records: DataFrame) -> DataFrame:
    """Drop records without a key; they can be neither grouped nor joined."""
    return records.where(isnotnull("rec_key"))


def drop_self_transfers(transfers: DataFrame) -> DataFrame:
    """Drop transfers from clients to themselves."""
    return transfers.where(col("debtor") != col("credit"))


def require_valid_records(log: DataFrame, is_valid: Column) -> DataFrame:
    """Pass a batch or stream through unchanged, failing the job on the first invalid record.

    Including ``input_file_name`` also makes the check non-deterministic, so Spark cannot push later filters
    below it. Otherwise, a bad record dropped by such a filter would go undetected.
    """
    message = format_string(
        "bad record at offset %d of partition %d in %s",
        "log_offset",
        "log_partition",
        input_file_name(),
    )
    return log.where(when(is_valid, True).otherwise(raise_error(message)))


def require_no_bad_records(bad_records: DataFrame, message: str) -> None:
    """Raise ``BadRecordsError`` with an example row if ``bad_records`` is not empty."""
    example = bad_records.first()
    if example is not None:
        raise BadRecordsError(f"{message}: {example.asDict()}")


def build_null_report(log: DataFrame, optional: Collection[str]) -> DataFrame:
    """Count the records checked, null values and not-null violations for each field of a log.

    ``optional`` lists which of ``rec_key`` and ``payload`` are nullable. Payload fields are checked
    only for records with a non-null payload.
    """
    counts = {name: (count("*"), count(name)) for name in ("rec_key", "payload")}
    for name in log.schema["payload"].dataType.names:
        counts[name] = (count("payload"), count(col("payload")[name]))
    row_specs = [
        {"field": name, "checked": checked, "missing": checked - non_null}
        for name, (checked, non_null) in counts.items()
    ]
    violations = when(col("field").isin(*optional), 0).otherwise(col("missing"))
    return build_summary_rows(log, row_specs).withColumn("violations", violations)
