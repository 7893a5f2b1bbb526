"""Inspect the checkpointed state stores of the balance and user jobs without starting the jobs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, zeroifnull

from girowatch.sources.tables import AppendTable, empty_dataframe
from girowatch.streaming.balances import BALANCE_STORE
from girowatch.streaming.progress import QueryCheckpoint
from girowatch.streaming.users import USER_STORE

STORES = (BALANCE_STORE, USER_STORE)


def _read_state_entries(
    spark: SparkSession, checkpoint_dir: str, store: str
) -> DataFrame:
    checkpoint = QueryCheckpoint(spark, checkpoint_dir, store)
    if not checkpoint.next_batch():
        return empty_dataframe(spark, "store string, partition_id int")
    state_df = spark.read.format("statestore").load(checkpoint.path)
    if store == USER_STORE:
        # The state is the aggregation buffer of a max over whole records; tombstones have a null city.
        state_df = state_df.where(isnotnull("value.max.city"))
    return state_df.select(lit(store).alias("store"), "partition_id")


def report_state(
    spark: SparkSession, checkpoint_dir: str, report_path: str
) -> DataFrame:
    """Write the entry count for each partition of each state store, and return one summary row per store."""
    entries_df = reduce(
        DataFrame.unionByName,
        (_read_state_entries(spark, checkpoint_dir, store) for store in STORES),
    )
    table = AppendTable(
        spark, report_path, "store string, partition_id int, entries bigint"
    )
    table.append(
        table.next_batch(),
        entries_df.groupBy("store", "partition_id").agg(count("*").alias("entries")),
    )

    def summarize_store(store: str) -> DataFrame:
        return (
            table.read_last()
            .where(col("store") == store)
            .agg(
                lit(store).alias("store"),
                zeroifnull(F.sum("entries")).alias("entries"),
                count("*").alias("partition_count"),
                zeroifnull(F.max("entries")).alias("largest_partition"),
            )
        )

    return reduce(DataFrame.unionByName, map(summarize_store, STORES))
