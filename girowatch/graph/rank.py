"""Weighted PageRank over the payment graph.

Each step joins node scores to their outgoing transitions and sums the contributions in a single shuffle.
Partial aggregation handles skew from clients with many payers. Clients with many payees are split across
relay nodes that each handle a subset of those payees, which avoids skewed join keys.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from girowatch.functions.money import is_payment
from girowatch.graph.network import IndexedGraph, build_edges, assign_node_ids
from girowatch.operators.joins import lookup_join
from girowatch.sources.scratch import materialize, store

PAYEES_PER_RELAY = 65_536

# Number of steps combined into one query plan, so that they reuse a single shuffle of the transitions.
_STEPS_PER_PASS = 6


def compute_pagerank(
    transfers: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.0005,
    payees_per_relay: int = PAYEES_PER_RELAY,
) -> DataFrame:
    """Compute each client's PageRank, weighted by payment amount and normalized to sum to 1.

    Changes decay at least as fast as the damping factor, so the maximum relative change in a pass gives an estimate
    of the remaining error. Iteration stops once that is within ``tolerance`` for every client. Redistributing the
    scores of dangling nodes (clients with no payees) would only scale the result, so the final normalization covers it.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be in [0, 1) and the tolerance positive")
    graph = assign_node_ids(build_edges(transfers.where(is_payment()), "amount"))
    transitions = store(
        _build_transitions(graph, damping, payees_per_relay), relays=F.max("relay")
    )
    # Contributions routed through a relay are damped only every other step.
    decay = damping ** (_STEPS_PER_PASS / (2 if transitions.figures["relays"] else 1))
    update_ranks = _make_rank_step(transitions.rows, damping)
    score = col("score")
    previous_score = col("before")
    metrics = {
        "change": F.max(F.abs(score / previous_score - 1)),
        "total": F.sum(when(col("relay") == 0, score)),
    }

    ranks = graph.clients.selectExpr("node", "0 AS relay", "1D AS score")
    state = None
    while (
        state is None
        or (state.figures["change"] or 0) * decay / (1 - decay) > tolerance
    ):
        ranks = ranks.withColumn("before", score)
        for _ in range(_STEPS_PER_PASS):
            ranks = update_ranks(ranks)
        state = store(ranks, replacing=state, **metrics)
        ranks = state.rows
    normalized_score = score / lit(state.figures["total"])
    return graph.clients.join(ranks.where(col("relay") == 0), "node").select(
        "client", normalized_score.alias("score")
    )


def _build_transitions(
    graph: IndexedGraph, damping: float, payees_per_relay: int
) -> DataFrame:
    """Build the transition table with the ``share`` of a node's score sent to each target. Relay 0 is the client itself.

    Each client also has a self-loop with a null share, which contributes the teleport term ``1 - damping``.
    """
    edge_weights = materialize(
        graph.edges.groupBy("src", "dst").agg(F.sum("amount").alias("paid"))
    )
    relay_count = when(
        count("*") > payees_per_relay, ceil(count("*") / payees_per_relay)
    ).cast("int")
    payer_totals = edge_weights.groupBy("src").agg(
        F.sum("paid").alias("spent"), relay_count.alias("relays")
    )
    no_relay = lit(0)
    relay_id = coalesce(pmod(F.hash("dst"), "relays") + 1, no_relay)
    share = damping * (col("paid") / col("spent"))
    payee_edges = lookup_join(edge_weights, payer_totals, ["src"]).select(
        "src", relay_id, "dst", no_relay, share
    )
    relay_edges = payer_totals.select(
        "src", no_relay, "src", explode(sequence(lit(1), "relays")), lit(1.0)
    )
    self_loops = graph.clients.select("node", no_relay, "node", no_relay, lit(None))
    return (
        payee_edges.union(relay_edges)
        .union(self_loops)
        .toDF("node", "relay", "to_node", "to_relay", "share")
    )


def _make_rank_step(
    transitions: DataFrame, damping: float
) -> Callable[[DataFrame], DataFrame]:
    is_self_loop = isnull("share")
    target_keys = [col("to_node").alias("node"), col("to_relay").alias("relay")]
    agg_exprs = [
        F.sum(
            when(is_self_loop, 1 - damping).otherwise(col("score") * col("share"))
        ).alias("score"),
        F.max(when(is_self_loop, col("before"))).alias("before"),
    ]
    # Filter explicitly: Spark would infer this for every step but the last, which could then not reuse the shuffle.
    transitions = transitions.where(isnotnull("to_node") & isnotnull("to_relay"))

    def update_ranks(ranks: DataFrame) -> DataFrame:
        # The previous step already partitioned the ranks, and a shuffle hash join avoids sorting the transitions.
        return (
            transitions.join(ranks.hint("shuffle_hash"), ["node", "relay"])
            .groupBy(*target_keys)
            .agg(*agg_exprs)
        )

    return update_ranks
