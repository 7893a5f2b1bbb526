"""A recovery drill, which shows on a given cluster and file system that a crash books nothing twice."""

from functools import reduce
from math import ceil

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from girowatch.schemas import TRANSFER_LOG
from girowatch.sources.logs import read_log
from girowatch.sources.scratch import scratch_folder, scratch_scope
from girowatch.sources.tables import READABLE_VERSIONS, KeyedTable
from girowatch.streaming.balances import keep_balances
from girowatch.streaming.run import StreamRun


class PlannedCrash(RuntimeError):
    """Stops the balance job at the worst moment: its batch is written, but not yet recorded as done."""


def simulate_crash_recovery(
    spark: SparkSession,
    transfer_log: str,
    view: str,
    progress: str,
    quarantine: str | None = None,
    batches: int = 3,
) -> KeyedTable:
    """Replay a log through the balance job in batches, crash it in the middle one, and let a restart finish.

    Fails if any readable version of the resulting view does not sum to zero.
    """
    with scratch_scope():
        source, file_count = _ensure_min_files(spark, transfer_log, batches)
        files_per_batch = ceil(file_count / batches)
        middle = (file_count - 1) // files_per_batch // 2

        def crash(batch_id: int) -> None:
            if batch_id == middle:
                raise PlannedCrash(f"after writing batch {batch_id}")

        try:
            with StreamRun(spark, progress, quarantine, files_per_batch) as run:
                keep_balances(run, source, view, after_write=crash)
        except StreamingQueryException as failure:
            if PlannedCrash.__name__ not in str(failure):
                raise
        else:
            raise RuntimeError(
                "the job never reached the planned crash; a drill needs a new progress folder"
            )
        with StreamRun(spark, progress, quarantine, files_per_batch) as run:
            table = keep_balances(run, source, view)
    _require_balanced(table)
    return table


def _ensure_min_files(
    spark: SparkSession, transfer_log: str, batches: int
) -> tuple[str, int]:
    """A path to the log and its number of files. Batches are whole files, so a log with too few is cut up."""
    log = read_log(spark, transfer_log, TRANSFER_LOG)
    if _count_files(log) < batches:
        transfer_log = scratch_folder(spark).path
        log.write.mode("append").option(
            "maxRecordsPerFile", ceil(log.count() / batches)
        ).parquet(transfer_log)
        log = read_log(spark, transfer_log, TRANSFER_LOG)
    return transfer_log, _count_files(log)


def _count_files(log: DataFrame) -> int:
    """Counted in the JVM, so that the names need not be fetched."""
    return len(log._jdf.inputFiles())


def _require_balanced(view: KeyedTable) -> None:
    readable = view.versions()[-READABLE_VERSIONS:]
    versions = (
        view.read(version).select(lit(version).alias("version"), "amount")
        for version in readable
    )
    sums = (
        reduce(DataFrame.unionByName, versions)
        .groupBy("version")
        .agg(F.sum("amount").alias("imbalance"))
    )
    broken = sums.where(col("imbalance") != 0).first()
    if broken is not None:
        raise RuntimeError(
            f"version {broken.version} of {view.path} sums to {broken.imbalance}"
        )
