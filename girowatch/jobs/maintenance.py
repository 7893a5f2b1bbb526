"""Jobs that validate, decode, compact and preview stored logs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json, when
from pyspark.sql.types import StructType

from girowatch.operators.changelog import compact, get_first_records
from girowatch.operators.frames import TRANSFER_FRAMES, WireFormat, decode_frames
from girowatch.operators.records import require_no_bad_records, build_null_report
from girowatch.schemas import BALANCE_LOG, ENVELOPE, FRAME_LOG, TRANSFER_LOG, USER_LOG
from girowatch.sources.logs import read_log
from girowatch.sources.schema_check import require_schema
from girowatch.sources.scratch import materialize
from girowatch.sources.tables import AppendTable


def check_logs(
    spark: SparkSession, logs: dict[str, tuple[str, StructType]], strict: bool = False
) -> DataFrame:
    """Report null values in ``logs``, a mapping of log name to path and declared schema.

    A schema mismatch always raises. With ``strict``, so does a null in any required field.
    """
    reports = []
    for source, (path, schema) in logs.items():
        require_schema(spark, path, schema)
        is_changelog = schema in (USER_LOG, BALANCE_LOG)
        report = build_null_report(
            read_log(spark, path, schema),
            optional=["payload" if is_changelog else "rec_key"],
        )
        reports.append(report.select(lit(source).alias("source"), "*"))
    report = reduce(DataFrame.unionByName, reports)
    if strict:
        report = materialize(report)
        require_no_bad_records(
            report.where(col("violations") > 0), "a required field is missing"
        )
    return report


def decode_frame_log(
    spark: SparkSession,
    log_path: str,
    quarantine_path: str | None = None,
    wire_format: WireFormat = TRANSFER_FRAMES,
) -> DataFrame:
    """Decode a log of wire frames. Malformed frames fail the job unless quarantined, unmodified and exactly once."""
    is_malformed = ~wire_format.is_readable()
    decoded = decode_frames(read_log(spark, log_path, FRAME_LOG), wire_format)
    decoded = materialize(decoded.withColumn("frame", when(is_malformed, col("frame"))))
    malformed = decoded.where(is_malformed).drop("payload")
    if quarantine_path is None:
        require_no_bad_records(malformed, "a frame cannot be read")
    else:
        quarantine = AppendTable(
            spark,
            f"{quarantine_path}/{wire_format.source}/job=decode",
            malformed.schema,
        )
        quarantine.append(
            quarantine.next_batch(),
            (
                malformed.exceptAll(quarantine.read())
                if quarantine.batches()
                else malformed
            ),
        )
    return decoded.drop("frame")


def compact_log(
    spark: SparkSession, log_path: str, output_path: str, schema: StructType
) -> DataFrame:
    """Write the latest record per key, unless it is a tombstone, to a new log with the same partitions and offsets.

    Returns the retained records, each with the number of records ``removed`` for its key.
    """
    compacted = materialize(compact(read_log(spark, log_path, schema)))
    compacted.select(*schema.names).write.parquet(output_path)
    return compacted


def peek(
    spark: SparkSession,
    log_path: str,
    schema: StructType = TRANSFER_LOG,
    count: int = 20,
    echo: bool = False,
) -> DataFrame:
    """Return the first ``count`` records of a log by event time. With ``echo``, also print each key and value."""
    first_records = get_first_records(read_log(spark, log_path, schema), count)
    if echo:
        print_records(first_records, count)
    return first_records.select("seq", *ENVELOPE.names, "payload.*")


def print_records(log: DataFrame, count: int) -> None:
    """Print the key and value of up to ``count`` records."""
    for record in log.select("rec_key", to_json("payload").alias("value")).take(count):
        print(f"{record.rec_key}, {record.value}")
