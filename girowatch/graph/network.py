"""Shared utilities for the graph algorithms."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    row_number,
    shiftleft,
    when,
    xxhash64,
    zeroifnull,
)

from girowatch.operators.joins import lookup_join
from girowatch.operators.records import drop_self_transfers
from girowatch.sources.scratch import MaterializedTable, materialize, store

HASH_BITS = 56

_PASSES_BEFORE_SHORTCUTS = 6
_SMALL_STATE_ROWS = 200_000

Step = Callable[[DataFrame], DataFrame]


def build_edges(transfers: DataFrame, *extra_cols: str) -> DataFrame:
    """Build one edge per transfer from the debtor to the credit party, excluding self-transfers."""
    return drop_self_transfers(transfers).select(
        col("debtor").alias("src"), col("credit").alias("dst"), *extra_cols
    )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse, with a ``forward`` flag marking the original direction."""
    is_forward = col("forward")
    endpoints = {
        "src": when(is_forward, col("src")).otherwise(col("dst")),
        "dst": when(is_forward, col("dst")).otherwise(col("src")),
    }
    return edges.withColumn("forward", explode(lit([True, False]))).withColumns(
        endpoints
    )


@dataclass(frozen=True)
class IndexedGraph:
    """Edges with numeric node IDs (much cheaper to shuffle than names) and the ``client`` to ``node`` mapping."""

    clients: DataFrame
    edges: DataFrame


def assign_node_ids(edges: DataFrame) -> IndexedGraph:
    """Assign each client a pseudorandom node ID that depends only on the client names.

    An ID is the hash of the name followed by its rank among names with the same hash. Even with billions of names,
    the rank is nonzero for only a few, so the edges only need to be joined to those hash collisions.
    """
    rank_bits = 64 - HASH_BITS

    def hash_name(col_name: str) -> Column:
        return shiftleft(xxhash64(col_name), rank_bits)

    names = edges.select(explode(array("src", "dst")).alias("client")).distinct()
    collision_rank = (
        row_number().over(Window.partitionBy(hash_name("client")).orderBy("client")) - 1
    )
    ranked = store(names.withColumn("place", collision_rank), last_place=F.max("place"))
    max_rank = ranked.figures["last_place"] or 0
    if max_rank >= 2**rank_bits:
        raise ValueError(f"{max_rank + 1} names share one hash, which cannot be chance")
    collisions = (
        materialize(ranked.rows.where(col("place") > 0))
        if max_rank
        else ranked.rows.limit(0)
    )
    for endpoint in ("src", "dst"):
        joined = lookup_join(
            edges, collisions.withColumnRenamed("client", endpoint), [endpoint], "left"
        )
        edges = joined.withColumn(
            endpoint, hash_name(endpoint) + zeroifnull("place")
        ).drop("place")
    return IndexedGraph(
        ranked.rows.select(
            "client", (hash_name("client") + col("place")).alias("node")
        ),
        edges,
    )


def label_groups(members: DataFrame, name: str, size: str) -> DataFrame:
    """Replace each ``client``'s ``group`` with the group's minimum client name and member count."""
    groups = members.groupBy("group").agg(
        F.min("client").alias(name), F.count("*").alias(size)
    )
    return lookup_join(members, groups, ["group"]).select("client", name, size)


def propagate_min_values(
    start: DataFrame,
    keys: Sequence[str],
    propagate_fn: Step,
    shortcut_fn: Step | None = None,
) -> DataFrame:
    """Propagate the minimum ``value`` per key until no value improves.

    ``propagate_fn`` generates candidates from only the rows that improved in the last iteration. ``shortcut_fn``
    generates multi-hop candidates from all rows. It costs an extra join, so it only runs once paths prove to be long.
    """
    min_value = F.min("value")
    is_improved = ~min_value.eqNullSafe(
        F.min(when(isnotnull("improved"), col("value")))
    )
    agg_exprs = [min_value.alias("value"), is_improved.alias("improved")]
    metrics = {"size": F.count("*"), "improvements": count_if("improved")}
    candidates = start.withColumn("improved", lit(None).cast("boolean"))
    state = None
    for iteration in count(1):
        state = store(
            candidates.groupBy(*keys).agg(*agg_exprs), replacing=state, **metrics
        )
        if not state.figures["improvements"]:
            break
        messages = propagate_fn(_get_frontier(state))
        if shortcut_fn is not None and iteration >= _PASSES_BEFORE_SHORTCUTS:
            messages = messages.unionByName(shortcut_fn(state.rows))
        candidates = state.rows.unionByName(messages, allowMissingColumns=True)
    return state.rows.drop("improved")


def _get_frontier(state: MaterializedTable) -> DataFrame:
    """Return the rows that improved in the last iteration, materialized if they are a small part of a large state.

    The planner then knows their size and can broadcast them instead of shuffling all edges in each late iteration.
    """
    frontier = state.rows.where("improved").drop("improved")
    is_sparse = state.figures["size"] > max(
        _SMALL_STATE_ROWS, 10 * state.figures["improvements"]
    )
    return materialize(frontier) if is_sparse else frontier
