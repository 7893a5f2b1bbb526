"""Weakly and strongly connected components of the client graph."""

from functools import reduce
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from girowatch.graph.network import (
    add_reverse_edges,
    label_groups,
    propagate_min_values,
)
from girowatch.operators.joins import lookup_join
from girowatch.sources.scratch import MaterializedTable, store
from girowatch.sources.tables import empty_dataframe

# Keep trimming while an iteration retains at most this fraction of the edges.
_TRIM_THRESHOLD = 0.75


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``group``, identified by the minimum node in its connected component.

    Uses the alternating large-star/small-star algorithm of Kiveris et al. (2014), which rewires edges until each
    component is a star centered on its minimum node. It takes about log n iterations and the edge count never grows.
    """
    src = col("src")
    dst = col("dst")
    min_neighbor = col("least")
    state = store(
        edges.select(
            greatest(src, dst).alias("src"), least(src, dst).alias("dst")
        ).distinct()
    )
    while True:
        bidirectional_edges = add_reverse_edges(state.rows)
        bounds = bidirectional_edges.groupBy("src").agg(
            F.min("dst").alias("least"), F.max("dst").alias("greatest")
        )
        neighbor_bounds = store(
            bounds,
            unsettled=count_if(
                (min_neighbor < src) & (min_neighbor != col("greatest"))
            ),
        )
        if not neighbor_bounds.figures["unsettled"]:
            state.discard()
            return neighbor_bounds.rows.select(
                src.alias("node"), least(src, min_neighbor).alias("group")
            )
        large_star = lookup_join(
            bidirectional_edges.where(dst > src), neighbor_bounds.rows, ["src"]
        ).select(dst.alias("src"), least(src, min_neighbor).alias("dst"))
        small_star = lookup_join(
            large_star,
            large_star.groupBy("src").agg(F.min("dst").alias("least")),
            ["src"],
        ).select(
            when(dst == min_neighbor, src).otherwise(dst).alias("src"),
            min_neighbor.alias("dst"),
        )
        state = store(small_star.distinct(), replacing=state)
        neighbor_bounds.discard()


def find_linked_groups(edges: DataFrame) -> DataFrame:
    """Return each client in the graph with the name and size of its connected component."""
    return label_groups(
        find_connected_components(edges).withColumnRenamed("node", "client"),
        "group_name",
        "group_size",
    )


def find_rings(edges: DataFrame) -> DataFrame:
    """Return each client in a ring (a multi-node strongly connected component) with the ring's name and size.

    Each node is labeled with its highest-degree ancestor and descendant. If the two labels match, the node belongs
    to that label's ring. Members of a ring share both labels, so edges between differently labeled nodes are
    dropped and the remaining subgraphs are searched again in parallel. Few iterations are needed, because
    high-degree nodes are only a few hops from other nodes and pointer jumping shortens long chains.
    """
    member_dfs = [empty_dataframe(edges.sparkSession, "client string, group string")]
    remaining_edges = _trim_acyclic_edges(edges.select("src", "dst").distinct())
    while remaining_edges.figures["size"]:
        labels = _find_max_degree_reachable(remaining_edges.rows)
        in_ring = col("upstream") == col("downstream")
        member_dfs.append(
            labels.where(in_ring).select(
                col("node").alias("client"), col("upstream").alias("group")
            )
        )
        unassigned = labels.where(~in_ring)
        out_edges = lookup_join(
            remaining_edges.rows, unassigned.withColumnRenamed("node", "src"), ["src"]
        )
        same_label_edges = lookup_join(
            out_edges,
            unassigned.withColumnRenamed("node", "dst"),
            ["dst", "upstream", "downstream"],
            "semi",
        )
        remaining_edges = _trim_acyclic_edges(same_label_edges.select("src", "dst"))
    members = reduce(DataFrame.unionByName, member_dfs)
    return label_groups(members, "ring_name", "ring_size").where(col("ring_size") > 1)


def _trim_acyclic_edges(edges: DataFrame) -> MaterializedTable:
    """Drop edges that leave a source node or enter a sink node, since they cannot be part of a cycle."""
    trimmed = store(edges, size=count("*"))
    previous_count = inf
    while 0 < trimmed.figures["size"] <= _TRIM_THRESHOLD * previous_count:
        edges = trimmed.rows
        previous_count = trimmed.figures["size"]
        non_source_edges = lookup_join(
            edges, edges.select(col("dst").alias("src")).distinct(), ["src"], "semi"
        )
        interior_edges = lookup_join(
            non_source_edges,
            edges.select(col("src").alias("dst")).distinct(),
            ["dst"],
            "semi",
        )
        trimmed = store(interior_edges, replacing=trimmed, size=count("*"))
    return trimmed


def _find_max_degree_reachable(edges: DataFrame) -> DataFrame:
    """Find the highest-degree node ``upstream`` and ``downstream`` of each node, including the node itself."""
    adjacency = add_reverse_edges(edges).withColumnRenamed("src", "node")
    join_keys = ["forward", "node"]

    def send_to_neighbors(frontier: DataFrame) -> DataFrame:
        return lookup_join(adjacency, frontier, join_keys).select(
            "forward", col("dst").alias("node"), "value"
        )

    def jump_pointers(labels: DataFrame) -> DataFrame:
        pointers = labels.selectExpr(
            "forward", "node AS follower", "value.node AS node"
        )
        return lookup_join(pointers, labels, join_keys).select(
            "forward", col("follower").alias("node"), "value"
        )

    # Break ties by hash rather than name, so a chain of rings is split at random points and halves on average.
    priority = struct(
        (-count("*")).alias("idleness"), xxhash64("node").alias("lot"), "node"
    )
    initial_labels = (
        adjacency.groupBy("node")
        .agg(priority.alias("value"))
        .withColumn("forward", explode(lit([True, False])))
    )
    is_forward = col("forward")
    label = col("value.node")
    return (
        propagate_min_values(
            initial_labels, join_keys, send_to_neighbors, jump_pointers
        )
        .groupBy("node")
        .agg(
            F.min(when(is_forward, label)).alias("upstream"),
            F.min(when(~is_forward, label)).alias("downstream"),
        )
    )
