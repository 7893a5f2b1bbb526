"""Publish input files to the keyed logs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, zeroifnull
from pyspark.sql.types import StructType

from girowatch.jobs.intake import (
    load_lines,
    parse_and_materialize,
    read_quarantined_lines,
    quarantine_bad_lines,
)
from girowatch.operators.lines import (
    USER_LINES,
    LineFormat,
    TimeField,
    take_until_first_failure,
    summarize_files,
    has_event_time,
    transfer_format,
)
from girowatch.schemas import ANNOTATIONS
from girowatch.sources.logs import PARTITIONS, PublishedLog
from girowatch.sources.scratch import materialize
from girowatch.sources.tables import Label
from girowatch.sources.text_files import as_lines

_log = logging.getLogger(__name__)


def line_log(
    spark: SparkSession,
    path: str,
    line_format: LineFormat,
    partitions: int = PARTITIONS,
) -> PublishedLog:
    """Return a log published from files. Each record includes its source file, line number and ``is_timed`` flag."""
    annotations = (ANNOTATIONS[name] for name in ("file_name", "line_no", "is_timed"))
    return PublishedLog(
        spark, path, StructType([*line_format.log_schema, *annotations]), partitions
    )


def publish_user_files(
    spark: SparkSession,
    files: DataFrame | str,
    log_path: str,
    quarantine_path: str | None = None,
    partitions: int = PARTITIONS,
    new_only: bool = False,
) -> PublishedLog:
    """Publish the users in ``name;city`` files to the user log, keyed by name.

    A bad line fails the job before anything is published, unless ``quarantine_path`` is set. With
    ``new_only``, file names are recorded and previously recorded files are skipped.
    """
    log = line_log(spark, log_path, USER_LINES, partitions)
    return _publish(as_lines(spark, files), USER_LINES, log, quarantine_path, new_only)


def publish_transfer_files(
    spark: SparkSession,
    files: DataFrame | str,
    log_path: str,
    quarantine_path: str | None = None,
    partitions: int = PARTITIONS,
    new_only: bool = False,
    time: TimeField | None = None,
) -> PublishedLog:
    """Publish ``credit;debtor;amount;location`` files to the transfer log, timestamped and keyed by credit party.

    ``time`` specifies an additional event-time field; a DataFrame of lines may supply a ``read_at`` column
    instead. Without either, transfers use ingestion time and are excluded from burst detection. Bad lines and
    ``new_only`` are handled as in ``publish_user_files``.
    """
    lines = as_lines(spark, files)
    line_format = transfer_format(time)
    if not has_event_time(lines, time):
        _log.warning(
            "the lines for %s have no time of their own, so bursts among them cannot be judged",
            log_path,
        )
    return _publish(
        lines,
        line_format,
        line_log(spark, log_path, line_format, partitions),
        quarantine_path,
        new_only,
    )


def validate_files(
    spark: SparkSession,
    files: DataFrame | str,
    line_format: LineFormat,
    quarantine_path: str,
) -> DataFrame:
    """Quarantine bad lines without publishing anything, and return all quarantined lines of this format."""
    parsed = parse_and_materialize(as_lines(spark, files), line_format)
    quarantine_bad_lines(parsed, line_format, quarantine_path)
    parsed.discard()
    return read_quarantined_lines(spark, quarantine_path, line_format)


def load_strictly(
    spark: SparkSession, files: DataFrame | str, line_format: LineFormat, log_path: str
) -> DataFrame:
    """Publish files so that a bad line fails only its own file, and return a per-file load summary.

    Retries are idempotent: resubmitting the log's most recent input publishes nothing new.
    """
    parsed = parse_and_materialize(as_lines(spark, files), line_format)
    summaries = materialize(summarize_files(parsed.rows))
    target = line_log(spark, log_path, line_format)
    input_digest = parsed.figures["digest"]
    if target.last_notes().get("writer") != input_digest:
        accepted_lines = take_until_first_failure(parsed.rows, summaries, line_format)
        target.publish(
            target.next_batch(),
            accepted_lines,
            col("line_no") - parsed.figures["first_line"],
            Label(input_digest),
        )
    parsed.discard()
    published_counts = (
        target.read_last().groupBy("file_name").agg(count("*").alias("published"))
    )
    return summaries.join(published_counts, "file_name", "left").select(
        lit(line_format.source).alias("source"),
        "file_name",
        "line_count",
        zeroifnull("published").alias("published"),
        "first_bad_line",
    )


def _publish(
    lines: DataFrame,
    line_format: LineFormat,
    log: PublishedLog,
    quarantine_path: str | None,
    new_only: bool,
) -> PublishedLog:
    def commit(batch_id: int, records: DataFrame, label: Label) -> None:
        log.publish(batch_id, records, col("sequence"), label)

    load_lines(lines, line_format, log, commit, quarantine_path, new_only)
    return log
