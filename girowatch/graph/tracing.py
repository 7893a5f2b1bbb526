"""Trace payments downstream from confirmed frauds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from girowatch.functions.money import is_payment
from girowatch.graph.network import build_edges, propagate_min_values
from girowatch.operators.alerts import BIG_AMOUNT_THRESHOLD, big_amounts
from girowatch.operators.joins import lookup_join
from girowatch.schemas import POSITION_COLUMNS
from girowatch.sources.scratch import materialize


def compute_exposure_hops(
    transfers: DataFrame, verdicts: DataFrame, threshold: float = BIG_AMOUNT_THRESHOLD
) -> DataFrame:
    """Return each reachable client's nearest source (a recipient of a big-amount fraud) and its distance in hops.

    Ties are broken by the source name that sorts first. Timestamps are ignored.
    """
    frauds = big_amounts(transfers, threshold).join(
        verdicts.where("is_fraud"), list(POSITION_COLUMNS), "semi"
    )
    edges = materialize(
        build_edges(transfers).distinct().withColumnRenamed("src", "client")
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        next_value = col("value").withField("hops", col("value.hops") + 1)
        return lookup_join(edges, frontier, ["client"]).select(
            col("dst").alias("client"), next_value.alias("value")
        )

    initial_value = struct(lit(0).alias("hops"), col("credit").alias("nearest_source"))
    sources = frauds.select(col("credit").alias("client"), initial_value.alias("value"))
    return propagate_min_values(sources, ["client"], expand_frontier).select(
        "client", "value.*"
    )


def find_tainted_clients(
    transfers: DataFrame, verdicts: DataFrame, min_amount: float = 1000.0
) -> DataFrame:
    """Return the earliest time fraud proceeds could have reached each client, and the count of tainted transfers received.

    Frauds are tainted, and so is any payment of at least ``min_amount`` made after receiving a tainted one.
    """
    labeled_payments = transfers.where(is_payment()).join(
        verdicts.where("is_fraud"), list(POSITION_COLUMNS), "left"
    )
    candidate_payments = materialize(
        labeled_payments.where(col("is_fraud") | (col("amount") >= min_amount)).select(
            col("debtor").alias("client"), "credit", "ts", "is_fraud"
        )
    )
    is_after_taint = col("ts") > col("value")

    def to_arrival_times(payments: DataFrame) -> DataFrame:
        return payments.select(col("credit").alias("client"), col("ts").alias("value"))

    def propagate_taint(frontier: DataFrame) -> DataFrame:
        return to_arrival_times(
            lookup_join(candidate_payments, frontier, ["client"]).where(is_after_taint)
        )

    first_taint_times = propagate_min_values(
        to_arrival_times(candidate_payments.where("is_fraud")),
        ["client"],
        propagate_taint,
    )
    tainted_payments = lookup_join(
        candidate_payments, first_taint_times, ["client"], "left"
    ).where(col("is_fraud") | is_after_taint)
    return (
        to_arrival_times(tainted_payments)
        .groupBy("client")
        .agg(F.min("value").alias("tainted_at"), count("*").alias("tainted_transfers"))
    )
