"""Even sharding that co-locates linked documents, using balanced label propagation (Ugander and Backstrom, 2013).

Implemented entirely with joins and aggregations; only counts per shard pair are collected to the driver.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    lit,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from girowatch.graph.network import add_reverse_edges
from girowatch.llm.frames import materialize_with_size
from girowatch.operators.joins import lookup_join
from girowatch.session import shuffle_partitions
from girowatch.sources.scratch import MaterializedTable

_UNLINKED = -1


def assign_shards(docs: DataFrame, links: DataFrame, num_shards: int = 16) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, 0-based ``slot`` within it. Shard sizes differ by at most one row.

    ``links`` holds ``src`` and ``dst`` pairs of ``doc_id``s to co-locate; direction and duplicates are ignored.
    Linked documents are first assigned round-robin, then moved to shards that hold more of their neighbours,
    subject to quotas that keep every shard within capacity. Neighbours never move in the same iteration, so each
    iteration reduces the edge cut, and the loop ends when no move is accepted. Unlinked documents then fill the
    remaining capacity. A group larger than one shard overflows into others.

    Only ``doc_id`` is read, so text content is irrelevant. Ties are broken by a hash of the id, and the result does
    not depend on partitioning. Rows with a null or duplicate id are assigned as unlinked. Other columns are
    preserved, but existing ``shard`` and ``slot`` columns are replaced. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    rows = docs.drop("shard", "slot").select(
        col("doc_id").cast("long").alias("node"), struct("*").alias("row")
    )
    id_counts = materialize_with_size(
        rows.groupBy("node").count(), total=zeroifnull(F.sum("count"))
    )
    base_size, remainder = divmod(id_counts.figures["total"], num_shards)
    capacities = [base_size + (shard < remainder) for shard in range(num_shards)]

    edges = add_reverse_edges(
        links.select(col("src").cast("long"), col("dst").cast("long"))
    ).where("src != dst")
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges,
            id_counts.rows.where("count = 1").select(col("node").alias(endpoint)),
            [endpoint],
            "semi",
        )
    assignments = _propagate_labels(
        materialize_with_size(
            edges.select("src", "dst").distinct(), replacing=id_counts
        ).rows,
        capacities,
    )

    labelled = lookup_join(
        rows, assignments.rows.select("node", "shard"), ["node"], "left"
    ).fillna({"shard": _UNLINKED})
    row_number = col("number")
    is_linked = col("shard") != _UNLINKED
    cumulative_free_slots = _long_array_literal(
        list(accumulate(_remaining_capacities(assignments, capacities)))
    )
    fill_shard = size(F.filter(cumulative_free_slots, lambda end: end <= row_number))
    return _with_row_number(labelled, ["shard"]).select(
        "row.*",
        when(is_linked, col("shard")).otherwise(fill_shard).alias("shard"),
        when(is_linked, row_number)
        .otherwise(
            row_number
            - cumulative_free_slots[fill_shard]
            + _long_array_literal(capacities)[fill_shard]
        )
        .alias("slot"),
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard and sorted by slot. Multiple tasks may write each shard."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def link_equal_values(docs: DataFrame, value: Column) -> DataFrame:
    """Link each document to the smallest id with the same ``value``, giving one edge per duplicate, not per pair."""
    members = docs.select(col("doc_id").alias("src"), value.alias("value"))
    representatives = (
        members.groupBy("value")
        .agg(F.min("src").alias("dst"), F.count("*").alias("size"))
        .where("size > 1")
    )
    return (
        lookup_join(members, representatives, ["value"])
        .where("src != dst")
        .select("src", "dst")
    )


def compute_move_quotas(
    demand: Mapping[tuple[int, int], int], free_slots: Sequence[int]
) -> Counter[tuple[int, int]]:
    """Return the move quota per shard pair: matched swaps plus a proportional share of the target's free slots."""
    quotas = Counter(
        {
            move: min(requested, demand.get(move[::-1], 0))
            for move, requested in demand.items()
        }
    )
    free_slots = list(free_slots)
    unmet_demand = Counter()
    for (source, target), requested in demand.items():
        unmet_demand[target] += requested - quotas[source, target]
    for (source, target), requested in sorted((Counter(demand) - quotas).items()):
        allocated = min(
            requested, free_slots[target] * requested // unmet_demand[target]
        )
        quotas[source, target] += allocated
        free_slots[target] -= allocated
        unmet_demand[target] -= requested
    return +quotas


def _propagate_labels(edges: DataFrame, capacities: Sequence[int]) -> MaterializedTable:
    """Run balanced label propagation and return the final ``shard`` of each linked ``node``."""
    num_shards = len(capacities)
    loads = array(*(count_if(col("shard") == shard) for shard in range(num_shards)))
    nodes = edges.groupBy(col("src").alias("node")).agg(F.count("*").alias("degree"))
    initial_assignments = _with_row_number(nodes, []).select(
        "node", "degree", (col("number") % num_shards).cast("int").alias("shard")
    )
    assignments = materialize_with_size(initial_assignments, loads=loads)
    for iteration in count():
        free_slots = _remaining_capacities(assignments, capacities)
        proposals = materialize_with_size(
            _propose_moves(edges, assignments.rows, free_slots, iteration)
        )
        if not proposals.figures["size"]:
            break
        moves = materialize_with_size(
            _drop_conflicting_moves(proposals.rows, edges), replacing=proposals
        )
        demand = {
            (shard, target): n
            for shard, target, n in moves.rows.groupBy("shard", "target")
            .count()
            .collect()
        }
        quotas = compute_move_quotas(demand, free_slots)
        if not quotas:
            break
        accepted_moves = (
            moves.rows
            if dict(quotas) == demand
            else _apply_move_quotas(moves.rows, quotas)
        )
        with_targets = assignments.rows.join(
            accepted_moves.select("node", "target"), "node", "left"
        )
        assignments = materialize_with_size(
            with_targets.select(
                "node", "degree", coalesce("target", "shard").alias("shard")
            ),
            assignments,
            loads=loads,
        )
        moves.discard()
    return assignments


def _remaining_capacities(
    assignments: MaterializedTable, capacities: Sequence[int]
) -> list[int]:
    return [
        capacity - load
        for capacity, load in zip(capacities, assignments.figures["loads"])
    ]


def _long_array_literal(values: Sequence[int]) -> Column:
    return lit(list(values)).cast("array<long>")


def _propose_moves(
    edges: DataFrame, assignments: DataFrame, free_slots: Sequence[int], iteration: int
) -> DataFrame:
    """Pick the best ``target`` shard for each node that would ``gain`` neighbours, preferring shards with free slots.

    The lower ``precedence`` wins a conflict between neighbours: targets with free slots rank first, then low degree.
    ``crowd`` is the minimum degree among the node's neighbours in the target shard.
    """
    neighbour_count = col("count")
    target = col("target")
    neighbour_shards = lookup_join(
        edges,
        assignments.selectExpr("node AS dst", "shard AS target", "degree AS crowd"),
        ["dst"],
    )
    grouped = neighbour_shards.groupBy(col("src").alias("node"), "target")
    candidates = grouped.agg(
        F.count("*").alias("count"), F.min("crowd").alias("crowd")
    ).join(assignments, "node")
    local_neighbour_count = zeroifnull(
        F.max(when(target == col("shard"), neighbour_count)).over(
            Window.partitionBy("node")
        )
    )
    improving_moves = candidates.withColumn(
        "gain", neighbour_count - local_neighbour_count
    ).where("gain > 0")
    tiebreaker = xxhash64("node", target, lit(iteration))
    sort_key = struct(
        (_long_array_literal(free_slots)[target] > 0).alias("has_room"),
        "gain",
        tiebreaker.alias("lot"),
        target,
        "crowd",
    )
    best_moves = improving_moves.groupBy("node", "degree", "shard").agg(
        F.max(sort_key).alias("best")
    )
    precedence = struct(
        (~col("best.has_room")).alias("must_swap"), "degree", "best.lot", "node"
    )
    return best_moves.select(
        "node",
        "shard",
        "best.target",
        "best.gain",
        "best.crowd",
        precedence.alias("precedence"),
    )


def _drop_conflicting_moves(proposals: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop a node's proposed move if a neighbour proposes one with a lower ``precedence`` value."""
    src_proposals = lookup_join(
        edges, proposals.select(col("node").alias("src"), "precedence"), ["src"]
    )
    conflicts = lookup_join(
        src_proposals,
        proposals.select(col("node").alias("dst"), col("precedence").alias("rival")),
        ["dst"],
    )
    blocked_nodes = (
        conflicts.where(col("rival") < col("precedence"))
        .select(col("src").alias("node"))
        .distinct()
    )
    return proposals.drop("precedence").join(blocked_nodes, "node", "anti")


def _apply_move_quotas(
    moves: DataFrame, quotas: Mapping[tuple[int, int], int]
) -> DataFrame:
    """Limit each shard pair's moves to its quota, prioritizing higher gain and then smaller groups."""
    values_sql = ", ".join(
        f"({source}, {target}, {quota}L)" for (source, target), quota in quotas.items()
    )
    limits = moves.sparkSession.sql(
        f"SELECT * FROM VALUES {values_sql} AS limits(shard, target, quota)"
    )
    ranked = _with_row_number(
        moves.withColumn("loss", -col("gain")), ["shard", "target"], ["loss", "crowd"]
    )
    return ranked.join(limits, ["shard", "target"]).where(col("number") < col("quota"))


def _with_row_number(
    df: DataFrame, partition_keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Add a 0-based row ``number`` per partition key, ordered by ``order_by`` and then by a hash of ``node``.

    To avoid sending a whole key to one task, rows are bucketed by the leading bits of the hash, and each bucket's
    row numbers are offset by the total size of the preceding buckets.
    """
    node_hash = xxhash64("node")
    bucket_bits = shuffle_partitions(df.sparkSession).bit_length() + 3
    bucketed = df.withColumn("lane", shiftright(node_hash, 64 - bucket_bits))
    bucket_keys = [*partition_keys, *order_by, "lane"]
    bucket_offset = F.sum("count").over(
        Window.partitionBy(*partition_keys).orderBy(*order_by, "lane")
    ) - col("count")
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, bucket_offset.alias("before"))
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(*bucket_keys).orderBy(node_hash)) - 1
    )
    return bucketed.join(offsets, bucket_keys).select(
        *df.columns, (col("before") + index_in_bucket).alias("number")
    )
