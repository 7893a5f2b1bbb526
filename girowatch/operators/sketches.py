"""Approximate aggregations using mergeable sketches, which avoid shuffling all of a key's rows to one task."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from girowatch.functions.times import utc_day
from girowatch.operators.balances import is_credit, explode_legs

# 2^14 registers give a standard error of 0.8%; counts are nearly exact at low cardinality.
SKETCH_BITS = 14


def distinct_count_sketch(column_name: str) -> Column:
    """Build a HyperLogLog sketch of a column. Values are hashed first because the sketch ignores empty strings."""
    return hll_sketch_agg(xxhash64(column_name), SKETCH_BITS)


def estimate_distinct_payers(transfers: DataFrame) -> DataFrame:
    """Return the transfer count and approximate number of distinct debtors for each credited party."""
    return transfers.groupBy("credit").agg(
        count("*").alias("transfers"),
        hll_sketch_estimate(distinct_count_sketch("debtor")).alias("payers"),
    )


def estimate_amount_quantiles(
    transfers: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate amount percentiles per location, with a relative rank error of at most ``rank_error``."""
    estimates = percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], ceil(1 / rank_error)
    )
    per_location_df = transfers.groupBy("location").agg(
        count("*").alias("transfers"), estimates.alias("estimates")
    )
    percentile_columns = [
        col("estimates")[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    return per_location_df.select("location", "transfers", *percentile_columns)


def estimate_rolling_active_clients(
    transfers: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """For each day with transfers, estimate the distinct active clients over each trailing window in ``window_days``."""
    daily_df = (
        explode_legs(transfers)
        .groupBy(utc_day().alias("day"))
        .agg(
            count_if(is_credit()).alias("transfers"),
            distinct_count_sketch("client").alias("clients"),
        )
    )
    age = col("age")
    active_counts = [
        hll_sketch_estimate(
            hll_union_agg(when(age < days, col("clients")), True)
        ).alias(f"active_{days}d")
        for days in window_days
    ]
    return (
        daily_df.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("day", age).alias("event_day"))
        .agg(F.sum(when(age == 0, col("transfers"))).alias("transfers"), *active_counts)
        .where(isnotnull("transfers"))
    )


def summarize_heavy_hitters(counts: DataFrame, capacity: int) -> DataFrame:
    """Reduce ``operations`` per ``rec_key`` to a single-row Misra-Gries summary of at most ``capacity`` counters.

    A summary can be merged with further counts and reduced again. After any number of merges, counts are never
    overestimated, and are underestimated by at most the total divided by ``capacity + 1``.
    """
    top_counts_df = counts.orderBy(desc("operations"), "rec_key").limit(capacity + 1)
    summary_df = top_counts_df.agg(
        collect_list(struct("rec_key", "operations")).alias("counters"),
        when(count("*") > capacity, F.min("operations")).otherwise(0).alias("cut"),
    )
    decremented = transform(
        "counters",
        lambda counter: counter.withField(
            "operations", counter["operations"] - col("cut")
        ),
    )
    return summary_df.select(
        F.filter(decremented, lambda counter: counter["operations"] > 0).alias(
            "counters"
        )
    )
