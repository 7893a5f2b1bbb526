"""Table views of keyed changelogs: each record upserts its key, and a null payload is a tombstone."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from girowatch.operators.ordered import Slices, following, previous
from girowatch.operators.records import drop_null_keys
from girowatch.schemas import EVENT_ORDER, POSITION_COLUMNS


def get_latest_per_key(
    records: DataFrame, keys: Sequence[str] = ("rec_key",), **aggregates: Column
) -> DataFrame:
    """Return each key's record with the highest log position, plus ``aggregates`` over all of the key's records.

    Uses an aggregation instead of a window, so hot keys are pre-aggregated before the shuffle and streaming
    input is supported.
    """
    value_columns = [
        name for name in records.columns if name not in (*keys, *POSITION_COLUMNS)
    ]
    latest_record = F.max(struct(*POSITION_COLUMNS, *value_columns)).alias("_last")
    grouped = records.groupBy(*keys).agg(
        latest_record,
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    return grouped.select(*keys, "_last.*", *aggregates)


def compact(log: DataFrame) -> DataFrame:
    """Keep the latest record per key and drop deleted keys. ``removed`` counts each key's superseded records."""
    return get_latest_per_key(drop_null_keys(log), removed=F.count("*") - 1).where(
        isnotnull("payload")
    )


def get_current_users(user_records: DataFrame) -> DataFrame:
    """Return the name and city of every key whose latest record is not a tombstone."""
    latest_records = get_latest_per_key(
        user_records.select("rec_key", *POSITION_COLUMNS, "name", "city")
    )
    return latest_records.where(isnotnull("city")).select("rec_key", "name", "city")


def build_city_history(user_records: DataFrame) -> DataFrame:
    """Build each user's SCD Type 2 city history, with ``[valid_from, valid_to)`` periods and their end reasons."""
    slices = Slices(user_records, ["rec_key"], ["ts"])
    records = slices.gather(user_records.select("rec_key", *EVENT_ORDER, "city"))
    latest_per_ts = get_latest_per_key(records, [*slices.columns, "ts"])
    with_previous_city = slices.running(latest_per_ts, before=previous(struct("city")))
    changes = with_previous_city.where(~col("city").eqNullSafe(col("before.city")))
    periods = slices.running(changes, end=following(struct("ts", "city"))).where(
        isnotnull("city")
    )
    return periods.select(
        "rec_key",
        col("ts").alias("valid_from"),
        col("end.ts").alias("valid_to"),
        "city",
        when(isnotnull("end.city"), "move")
        .when(isnotnull("end"), "deletion")
        .alias("ended_by"),
    )


def find_multi_partition_keys(
    transfer_log: DataFrame, user_log: DataFrame
) -> DataFrame:
    """Return keys found in more than one partition across the two logs, which would break co-partitioned joins."""

    def select_key_partitions(log: DataFrame, is_transfer: bool) -> DataFrame:
        return drop_null_keys(log).select(
            "rec_key", "log_partition", lit(is_transfer).alias("is_transfer")
        )

    per_partition = (
        select_key_partitions(transfer_log, True)
        .unionByName(select_key_partitions(user_log, False))
        .groupBy("rec_key", "log_partition")
        .agg(
            count_if("is_transfer").alias("transfers"),
            count_if(~col("is_transfer")).alias("users"),
        )
    )
    per_key = per_partition.groupBy("rec_key").agg(
        F.count("*").alias("partition_count"),
        count_if(col("transfers") > 0).alias("transfer_partitions"),
        count_if(col("users") > 0).alias("user_partitions"),
        F.sum("transfers").alias("transfer_records"),
        F.sum("users").alias("user_records"),
    )
    return per_key.where(col("partition_count") > 1)


def get_first_records(log: DataFrame, count: int) -> DataFrame:
    """Return the earliest ``count`` records of a log, including invalid ones, numbered from 1 in ``seq``."""
    earliest = log.orderBy(*EVENT_ORDER).limit(count)
    return earliest.select(
        row_number().over(Window.orderBy(*EVENT_ORDER)).alias("seq"), "*"
    )
