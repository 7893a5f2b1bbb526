"""Maintain the user table from the user changelog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from girowatch.operators.changelog import get_latest_per_key
from girowatch.sources.tables import KeyedTable
from girowatch.streaming.inputs import user_record_input
from girowatch.streaming.run import StreamRun

USER_STORE = "user_table"


def user_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of current users stored at ``path``."""
    schema = "rec_key string, name string, city string, log_offset bigint, updated_at timestamp"
    return KeyedTable(spark, path, schema, keys=["rec_key"])


def maintain_user_table(run: StreamRun, user_log: str, output_path: str) -> KeyedTable:
    """Merge the inserts, updates and deletes from the user log into the user table.

    Tombstones are also kept in state, so a record that arrives after a higher offset for its key has no effect.
    """

    def get_latest_users(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df).withColumnRenamed("ts", "updated_at")

    table = user_table(run.spark, output_path)
    return run.upsert(
        USER_STORE,
        user_record_input(user_log),
        get_latest_users,
        table,
        delete_if=isnull("city"),
    )


def await_user_table(run: StreamRun, user_log: str) -> KeyedTable:
    """Return the run's user table once all available log records are processed, starting its query if needed."""
    if USER_STORE not in run.tables:
        maintain_user_table(run, user_log, run.memory(USER_STORE))
    run.catch_up(USER_STORE)
    return run.tables[USER_STORE]
