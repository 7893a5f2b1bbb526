"""Input tables and output paths for the predefined queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from girowatch.operators.changelog import get_current_users
from girowatch.operators.records import extract_transfers, extract_user_records
from girowatch.schemas import BALANCE_LOG, FRAME_LOG, TRANSFER_LOG, USER_LOG
from girowatch.sources.scratch import new_output_path
from girowatch.streaming.run import StreamRun

TABLES = {
    "transfer_log": TRANSFER_LOG,
    "user_log": USER_LOG,
    "prior_balance_log": BALANCE_LOG,
    "transfer_frames": FRAME_LOG,
    "transfer_lines": "line_no bigint, file_name string, raw_line string, read_at timestamp",
    "user_lines": "line_no bigint, file_name string, raw_line string",
    "balance_requests": "request_id bigint, ts timestamp, client string",
    "transfer_reviews": "log_offset bigint, log_partition int, is_fraud boolean, reviewed_at timestamp",
    "user_reviews": "user_name string, is_bot boolean, reviewed_at timestamp",
}


class BankDataset:
    """Access to the bank tables, each stored as a Parquet file or directory ``NAME.parquet`` in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._out_dir = out_dir

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    @property
    def transfer_log(self) -> str:
        return self.path("transfer_log")

    @property
    def user_log(self) -> str:
        return self.path("user_log")

    def transfers(self) -> DataFrame:
        return extract_transfers(self.table("transfer_log"))

    def user_records(self) -> DataFrame:
        return extract_user_records(self.table("user_log"))

    def users(self) -> DataFrame:
        return get_current_users(self.user_records())

    @cached_property
    def out_dir(self) -> str:
        return self._out_dir or new_output_path(self.spark, "output")

    def out(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def stream_run(self) -> StreamRun:
        return StreamRun(
            self.spark, self.out("progress"), quarantine=self.out("quarantine")
        )
