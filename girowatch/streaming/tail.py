"""Print records from a stream for debugging."""

from pyspark.sql.functions import lit

from girowatch.jobs.maintenance import print_records
from girowatch.operators.changelog import get_first_records
from girowatch.schemas import TRANSFER_LOG
from girowatch.streaming.inputs import Input
from girowatch.streaming.run import StreamRun


def tail_transfers(run: StreamRun, transfer_log: str, limit: int = 20) -> None:
    """Print the key and value of the first ``limit`` records of each batch, including invalid records."""
    log = Input(
        "transfer_log", transfer_log, TRANSFER_LOG, lit(True), shape=lambda df: df
    )
    run.each_batch(
        "tail",
        [log],
        lambda _, batch_df: print_records(get_first_records(batch_df, limit), limit),
    )
