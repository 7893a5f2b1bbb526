"""Backfill historical transfer files that include timestamps, and detect bursts by event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from girowatch.functions.times import period_start
from girowatch.jobs.intake import read_quarantined_lines
from girowatch.jobs.publishing import publish_transfer_files
from girowatch.operators.alerts import BURST_WINDOW
from girowatch.operators.joins import lookup_join
from girowatch.operators.lines import TRANSFER_LINES, TimeField
from girowatch.streaming.alerts import watch_bursts
from girowatch.streaming.run import StreamRun


def backfill_transfers(
    spark: SparkSession,
    files: DataFrame | str,
    time: TimeField,
    output_path: str,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Publish new files from a directory tree to ``transfer_log`` and update ``burst_alerts``, both under ``output_path``.

    Returns the status of every line loaded so far, by ``file_path`` and ``file_line``: whether it was ``published``,
    and if so its record and the ``operations`` count for its key and window. Use a dedicated quarantine for the backfill.
    """
    log = publish_transfer_files(
        spark,
        files,
        f"{output_path}/transfer_log",
        quarantine_path,
        new_only=True,
        time=time,
    )
    with StreamRun(spark, f"{output_path}/progress") as run:
        bursts = watch_bursts(run, log.path, f"{output_path}/burst_alerts", minimum=2)

    records = log.read().withColumn("window_start", period_start("ts", BURST_WINDOW))
    lines = lookup_join(
        records, bursts.read(), ["rec_key", "window_start"], "left"
    ).fillna({"operations": 1})
    if quarantine_path is not None:
        lines = lines.unionByName(
            read_quarantined_lines(spark, quarantine_path, TRANSFER_LINES),
            allowMissingColumns=True,
        )
    first_line_numbers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("first_line")
    )
    return lookup_join(lines, first_line_numbers, ["file_name"]).select(
        col("file_name").alias("file_path"),
        (col("line_no") - col("first_line") + 1).alias("file_line"),
        isnotnull("log_offset").alias("published"),
        "ts",
        "rec_key",
        *(f"payload.{name}" for name in ("debtor", "amount", "location")),
        "operations",
    )
