"""Parsers for the two input file formats, ``name;city`` and ``credit;debtor;amount;location``.

Input rows have ``line_no``, ``file_name`` and ``raw_line`` columns. Parsing adds the log record
(``ts``, ``rec_key``, ``payload``) and a rejection ``reason``, which is null for valid lines.

The event time comes from the format's ``TimeField`` if it has one, and otherwise from ``read_at``. Lines with neither
get the load time, offset by one microsecond per line, and have ``is_timed`` set to false.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from girowatch.functions.date_stamp import format_timestamp
from girowatch.functions.evaluation import prevent_filter_pushdown
from girowatch.functions.text import parse_amount, split_fields
from girowatch.operators.joins import lookup_join
from girowatch.schemas import TRANSFER_LOG, USER_LOG

LINE_COLUMNS = ("line_no", "file_name", "raw_line")


def _field(index: int) -> Column:
    return get("fields", index)


def epoch_millis(text: Column) -> Column:
    """Parse integer epoch milliseconds into a timestamp, returning null for any other text."""
    return when(
        text.rlike(r"\A-?[0-9]{1,15}\z"), timestamp_millis(text.try_cast("long"))
    )


@dataclass(frozen=True)
class TimeField:
    """An extra event-time field at zero-based ``position``. ``read`` parses it, returning null on failure."""

    position: int = 0
    read: Callable[[Column], Column] = epoch_millis


def has_event_time(lines: DataFrame, time: TimeField | None) -> bool:
    """Return whether the lines carry an event time, in a time field or in ``read_at``."""
    return time is not None or "read_at" in lines.columns


def _split(lines: DataFrame, time: TimeField | None = None) -> DataFrame:
    """Split each line into its timestamp ``ts`` and its remaining ``fields``."""
    split_df = lines.withColumn(
        "fields", prevent_filter_pushdown(split_fields("raw_line"))
    )
    if time is not None:
        ts = time.read(_field(time.position))
        fields = F.filter("fields", lambda _, index: index != time.position)
    elif has_event_time(lines, time):
        ts, fields = col("read_at"), col("fields")
    else:
        ts = timestamp_micros(
            unix_micros(current_timestamp()) + pmod("line_no", lit(10**9))
        )
        fields = col("fields")
    time_columns = ts.alias("ts"), lit(has_event_time(lines, time)).alias("is_timed")
    return split_df.select(*LINE_COLUMNS, *time_columns, fields.alias("fields"))


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into user records keyed by name."""
    name, city = _field(0), _field(1)
    record_columns = {
        "rec_key": name,
        "payload": struct(name.alias("name"), city.alias("city")),
        "reason": when(city.isNull(), "missing_field"),
    }
    return _split(lines).withColumns(record_columns).drop("fields")


def parse_transfer_lines(lines: DataFrame, time: TimeField | None = None) -> DataFrame:
    """Parse lines into transfer records keyed by the credited party and dated with the line's timestamp."""
    credit = _field(0)
    debtor = _field(1)
    amount = col("amount")
    location = _field(3)
    record_columns = {
        "rec_key": credit,
        "payload": struct(
            amount.alias("amount"),
            debtor.alias("debtor"),
            credit.alias("credit"),
            format_timestamp("ts").alias("date"),
            location.alias("location"),
        ),
        "reason": when(location.isNull(), "missing_field")
        .when(amount.isNull(), "bad_amount")
        .when(isnull("ts"), "bad_time"),
    }
    with_amount_df = _split(lines, time).withColumn(
        "amount", prevent_filter_pushdown(parse_amount(_field(2)))
    )
    return with_amount_df.withColumns(record_columns).drop("fields", "amount")


@dataclass(frozen=True)
class LineFormat:
    """An input file format. With ``all_or_nothing``, a strict load rejects the whole file if any line is invalid."""

    source: str
    parse: Callable[[DataFrame], DataFrame]
    log_schema: StructType
    all_or_nothing: bool


USER_LINES = LineFormat("user_lines", parse_user_lines, USER_LOG, all_or_nothing=True)
TRANSFER_LINES = LineFormat(
    "transfer_lines", parse_transfer_lines, TRANSFER_LOG, all_or_nothing=False
)


def transfer_format(time: TimeField | None) -> LineFormat:
    """Return the transfer file format with the given event-time field, if any."""
    return replace(
        TRANSFER_LINES, parse=lambda lines: parse_transfer_lines(lines, time)
    )


def filter_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that parsed successfully."""
    return parsed_lines.where(isnull("reason"))


def filter_invalid_lines(parsed_lines: DataFrame, source: str) -> DataFrame:
    """Return the raw lines that failed to parse, with their rejection reason."""
    return parsed_lines.where(isnotnull("reason")).select(
        lit(source).alias("source"), *LINE_COLUMNS, "reason"
    )


def summarize_files(parsed_lines: DataFrame) -> DataFrame:
    """Return each file's ``line_count`` and its ``first_bad_line``, if any."""
    return parsed_lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        F.min(when(isnotnull("reason"), col("line_no"))).alias("first_bad_line"),
    )


def take_until_first_failure(
    parsed_lines: DataFrame, file_summaries: DataFrame, line_format: LineFormat
) -> DataFrame:
    """Keep the lines before each file's first invalid line. ``all_or_nothing`` formats drop a failed file entirely."""
    failed_files_df = file_summaries.where(isnotnull("first_bad_line")).select(
        "file_name", "first_bad_line"
    )
    if line_format.all_or_nothing:
        return lookup_join(parsed_lines, failed_files_df, ["file_name"], "anti")
    is_accepted = isnull("first_bad_line") | (col("line_no") < col("first_bad_line"))
    return (
        lookup_join(parsed_lines, failed_files_df, ["file_name"], "left")
        .where(is_accepted)
        .drop("first_bad_line")
    )
