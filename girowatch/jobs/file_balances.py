"""Maintain a balance table directly from incoming transfer files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, when

from girowatch.functions.money import is_valid_amount
from girowatch.jobs.intake import load_lines
from girowatch.operators.balances import to_postings
from girowatch.operators.lines import TRANSFER_LINES, parse_transfer_lines
from girowatch.sources.tables import KeyedTable, Label
from girowatch.sources.text_files import as_lines


def file_balance_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each client's exact balance and the number of files that contributed to it."""
    return KeyedTable(
        spark,
        path,
        "client string, amount decimal(38,2), file_count bigint",
        keys=["client"],
    )


def merge_transfer_files(
    spark: SparkSession,
    files: DataFrame | str,
    balances_path: str,
    quarantine_path: str | None = None,
) -> KeyedTable:
    """Merge unprocessed files into the balance table, rewriting only the affected clients."""
    table = file_balance_table(spark, balances_path)

    def commit(batch_id: int, records: DataFrame, label: Label) -> None:
        table.add(batch_id, _aggregate_balance_deltas(records), label)

    line_format = replace(TRANSFER_LINES, parse=_parse_for_booking)
    load_lines(
        as_lines(spark, files),
        line_format,
        table.changes,
        commit,
        quarantine_path,
        new_only=True,
    )
    return table


def _parse_for_booking(lines: DataFrame) -> DataFrame:
    """Parse transfer lines, also flagging amounts that parse but cannot be booked, such as NaN."""
    reason = coalesce(
        "reason", when(~is_valid_amount("payload.amount"), "unbookable_amount")
    )
    return parse_transfer_lines(lines).withColumn("reason", reason)


def _aggregate_balance_deltas(records: DataFrame) -> DataFrame:
    postings = to_postings(records.select("file_name", "payload.*"))
    return postings.groupBy("client").agg(
        F.sum("amount").alias("amount"), count_distinct("file_name").alias("file_count")
    )
