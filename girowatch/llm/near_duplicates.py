"""Near-duplicate document clustering using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each document gets m half keys, each built from a few minhashes, and every pair of half keys is the key of one hash
table. The defaults produce 378 tables with 8-minhash keys from only 112 minhashes; standard banding would need 3024.

Documents that collide in a bucket are candidates, but a bucket's pairs are never fully materialized:

1. Identical shingle sets are deduplicated into one node.
2. Each node is compared with the most central members of its buckets. This connects a cluster of near duplicates of
   any size in two comparisons per member.
3. If a bucket still contains several groups, cross-group pairs are prefiltered in bounded tiles, using a similarity
   bound with no false negatives. Only the remaining pairs are compared exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from girowatch.graph.components import find_connected_components
from girowatch.llm.arrays import (
    slice_by_bytes,
    matrix_to_list_array,
    list_array_to_matrix,
    find_run_starts,
    spread,
    sum_segments,
)
from girowatch.llm.frames import (
    Columns,
    semi_join_docs,
    broadcast_if_small,
    materialize_with_size,
    map_groups,
    map_texts,
    text_key,
    select_texts,
    anti_join_docs,
)
from girowatch.llm.shingles import (
    HALF_KEY_BITS,
    min_half_key_count,
    compute_half_keys,
    symmetric_difference_lower_bounds,
    overlaps,
    build_parity_bitmaps,
    compute_set_digests,
    build_shingle_sets,
)
from girowatch.operators.joins import lookup_join
from girowatch.sources.scratch import MaterializedTable

_SKETCH = "doc_id long, text_key int, n_shingles long, digest binary, halves array<long>, bitmap binary"
_PAIR = "src long, dst long"
_TILE = ["half", "low", "high"]

# Most half keys have very few nodes. Tiles of half keys with at most this many nodes are batched together.
_SMALL_CROWD = 32
_PAIRS_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH tuning parameters for near-duplicate detection.

    Texts match if their sets of ``shingle_words``-word shingles, after ASCII lowercasing, have a Jaccard similarity
    of at least ``min_percent``. ``miss_rate`` is the probability that a pair exactly at the threshold shares no
    bucket; more similar pairs are missed far less often. ``hashes_per_half`` and ``tile_rows`` only affect performance.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-5
    hashes_per_half: int = 4
    tile_rows: int = 1024

    def __post_init__(self) -> None:
        if not (0 < self.min_percent <= 100 and 0 < self.miss_rate < 1):
            raise ValueError("min_percent must lie in (0, 100] and miss_rate in (0, 1)")
        if min(self.shingle_words, self.hashes_per_half, self.tile_rows) < 1:
            raise ValueError(
                "shingle_words, hashes_per_half and tile_rows must be positive"
            )

    @property
    def collections(self) -> int:
        return min_half_key_count(
            self.min_percent / 100, self.hashes_per_half, self.miss_rate
        )

    def is_reached(self, size_sum: np.ndarray, difference: np.ndarray) -> np.ndarray:
        """Check whether two sets meet the Jaccard threshold, given their summed sizes and symmetric difference size."""
        return 100 * (size_sum - difference) >= self.min_percent * (
            size_sum + difference
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each document with the minimum ``doc_id`` in its connected component of near duplicates.

    Every edge is verified on the full shingle sets. Returns ``doc_id``, ``text_key``, ``n_shingles``,
    ``component_id`` and ``kept``, which is true when ``component_id`` equals ``doc_id``.

    A text shorter than a shingle forms a single shingle, and long texts are not truncated. Null or empty texts have
    no shingles and match nothing. Rows with a null id also match nothing and are kept with a null component. Returns
    one row per input row, including duplicates. Other columns are ignored, and empty input produces empty output.
    """
    sketches = materialize_with_size(
        map_texts(
            select_texts(docs, text_key()),
            lambda chunk: _compute_sketches(chunk, similarity),
            _SKETCH,
        )
    )
    is_linkable = (col("n_shingles") > 0) & isnotnull("doc_id")
    shared_columns = (
        any_value(name).alias(name) for name in ("n_shingles", "halves", "bitmap")
    )
    by_digest = sketches.rows.where(is_linkable).groupBy("digest")
    nodes = materialize_with_size(
        by_digest.agg(F.min("doc_id").alias("node"), *shared_columns)
    )
    groups = _with_group(
        nodes.rows.select("digest", "node"),
        _cluster_nodes(nodes.rows, select_texts(docs), similarity),
    )
    component = when(is_linkable, col("group")).otherwise(col("doc_id"))
    grouped = lookup_join(sketches.rows, groups, ["digest"], "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )
    result = materialize_with_size(grouped, replacing=sketches).rows
    nodes.discard()
    return result


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document in each group, with all its columns. Duplicate rows are reduced to one."""
    grouped = (
        group_near_duplicates(docs, similarity)
        .groupBy("doc_id", "text_key", "kept")
        .count()
    )
    duplicates = materialize_with_size(
        grouped.where(~col("kept") | (col("count") > 1)), repeated=count_if("kept")
    )
    unique_docs = anti_join_docs(docs, duplicates.rows)
    if not duplicates.figures["repeated"]:
        return unique_docs
    return unique_docs.union(
        semi_join_docs(docs, duplicates.rows.where("kept")).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _compute_sketches(chunk: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    shingle_sets = build_shingle_sets(chunk["text"], similarity.shingle_words)
    return {
        "doc_id": chunk["doc_id"],
        "text_key": chunk["text_key"],
        "n_shingles": shingle_sets.sizes,
        "digest": compute_set_digests(shingle_sets),
        "halves": matrix_to_list_array(
            compute_half_keys(
                shingle_sets, similarity.collections, similarity.hashes_per_half
            )
        ),
        "bitmap": build_parity_bitmaps(shingle_sets),
    }


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``group`` of each ``node`` with at least one verified edge."""
    members = materialize_with_size(_filter_shared_half_keys(nodes))
    collisions = materialize_with_size(_count_leader_collisions(members.rows))
    candidate_ids = materialize_with_size(
        collisions.rows.select(
            explode(array("node", "leader")).alias("doc_id")
        ).distinct()
    )
    candidate_texts = materialize_with_size(
        texts.join(broadcast_if_small(candidate_ids), "doc_id", "semi")
    )
    groups = find_connected_components(
        _verify_pairs(_proposals(collisions.rows), candidate_texts.rows, similarity)
    )

    colliding_members = members.rows.join(
        candidate_ids.rows.toDF("node"), "node", "semi"
    )
    unresolved = materialize_with_size(
        _find_unresolved_nodes(
            _with_group(colliding_members.drop("centrality"), groups)
        ),
        replacing=members,
    )
    if unresolved.figures["size"]:
        cross_edges = materialize_with_size(
            _verify_pairs(
                _find_cross_group_candidates(unresolved, nodes, similarity),
                candidate_texts.rows,
                similarity,
            )
        )
        if cross_edges.figures["size"]:
            star_edges = groups.where(col("node") != col("group")).toDF("src", "dst")
            groups = find_connected_components(cross_edges.rows.union(star_edges))
    for table in (collisions, candidate_ids, candidate_texts, unresolved):
        table.discard()
    return groups


def _with_group(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    return nodes.join(groups, "node", "left").withColumn(
        "group", coalesce("group", "node")
    )


def _filter_shared_half_keys(nodes: DataFrame) -> DataFrame:
    """Keep the ``halves`` each node shares with another node, since only those can cause a bucket collision.

    ``centrality`` increases with the number of nodes sharing them, so it is highest for a group's original document.
    """
    half_keys = nodes.select("node", explode("halves").alias("half"))
    shared = lookup_join(
        half_keys, half_keys.groupBy("half").count().where(col("count") > 1), ["half"]
    )
    tie_break = F.hash("node") / 2**32
    members = shared.groupBy("node").agg(
        sort_array(collect_set("half")).alias("halves"),
        (F.sum("count") + tie_break).alias("centrality"),
    )
    return members.where(F.size("halves") > 1)


def _assign_lsh_buckets(members: DataFrame) -> DataFrame:
    """Return one row per member and hash table, with the bucket ``key`` and its first ``half``."""
    first_halves = members.select("*", posexplode("halves").alias("place", "half"))
    entries = first_halves.withColumn(
        "second", explode(F.slice("halves", col("place") + 2, F.size("halves")))
    )
    return entries.withColumn("key", xxhash64("half", "second")).drop(
        "halves", "place", "second"
    )


def _count_leader_collisions(members: DataFrame) -> DataFrame:
    """Count the ``tables`` in which each node collides with each ``leader``, the most central member of a bucket."""
    entries = _assign_lsh_buckets(members)
    leaders = entries.groupBy("key").agg(
        max_by("node", "centrality").alias("leader"),
        F.max("centrality").alias("rank"),
        count("*").alias("size"),
    )
    with_leader = lookup_join(
        entries.select("key", "node"), leaders.where(col("size") > 1), ["key"]
    )
    non_leaders = with_leader.where(col("node") != col("leader"))
    return non_leaders.groupBy("node", "leader").agg(
        count("*").alias("tables"), F.max("rank").alias("rank")
    )


def _proposals(meetings: DataFrame) -> DataFrame:
    """Pair each node with the leader it collides with most often and with its most central leader."""
    top_leaders = array_distinct(
        array(max_by("leader", "tables"), max_by("leader", "rank"))
    )
    node_leaders = meetings.groupBy("node").agg(top_leaders.alias("leaders"))
    return node_leaders.select(
        col("node").alias("src"), explode("leaders").alias("dst")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""

    def is_match(batch: pa.RecordBatch) -> np.ndarray:
        left, right = (
            build_shingle_sets(batch[column], similarity.shingle_words)
            for column in ("text", "other")
        )
        size_sum = left.sizes + right.sizes
        return similarity.is_reached(size_sum, size_sum - 2 * overlaps(left, right)) & (
            size_sum > 0
        )

    def filter_matches(chunk: pa.RecordBatch) -> pa.RecordBatch:
        return chunk.filter(
            np.concatenate(
                [is_match(chunk[rows]) for rows in slice_by_bytes(chunk["other"])]
            )
        )

    with_src_text = lookup_join(pairs, texts.toDF("src", "text"), ["src"])
    return map_texts(
        lookup_join(with_src_text, texts.toDF("dst", "other"), ["dst"]),
        filter_matches,
        _PAIR,
    )


def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return each ``node`` and ``half`` where that half starts a bucket key its ``group`` shares with another group.

    Bucket entries are deduplicated per group, so a large group shrinks to one row per bucket before the shuffle.
    """
    entries = _assign_lsh_buckets(members.drop("node")).distinct()
    multi_group_buckets = entries.groupBy("key").count().where(col("count") > 1)
    unresolved_keys = (
        lookup_join(entries, multi_group_buckets, ["key"], "semi")
        .select("half", "group")
        .distinct()
    )
    half_keys = members.select("node", "group", explode("halves").alias("half"))
    return lookup_join(half_keys, unresolved_keys, ["half", "group"], "semi")


def _find_cross_group_candidates(
    unresolved: MaterializedTable, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cross-group pairs that share a bucket and pass the sketch-based prefilter.

    The nodes of each half key are hash-partitioned into blocks, with the largest group's blocks last. A tile is a
    pair of blocks. Tiles within the largest group are skipped, so a huge group with a few outliers takes linear work.
    """
    key_stats = (
        unresolved.rows.groupBy("half", "group")
        .count()
        .groupBy("half")
        .agg(F.max(struct("count", "group")).alias("main"), F.sum("count").alias("all"))
    )
    n_main_blocks = F.ceil(col("main.count") / similarity.tile_rows)
    n_other_blocks = F.ceil((col("all") - col("main.count")) / similarity.tile_rows)
    is_main = col("group") == col("main.group")
    node_hash = xxhash64("node")
    with_blocks = lookup_join(
        unresolved.rows.join(nodes.drop("digest"), "node"), key_stats, ["half"]
    ).withColumns(
        {
            "block": when(
                is_main, n_other_blocks + pmod(node_hash, n_main_blocks)
            ).otherwise(pmod(node_hash, n_other_blocks)),
            "partner": explode(
                sequence(
                    lit(0),
                    when(is_main, n_other_blocks).otherwise(
                        n_other_blocks + n_main_blocks
                    )
                    - 1,
                )
            ),
        }
    )
    tiles = with_blocks.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    n_bundles = lit(ceil(unresolved.figures["size"] / similarity.tile_rows))
    bundle_id = when(col("all") <= _SMALL_CROWD, pmod("half", n_bundles)).otherwise(
        xxhash64(*_TILE)
    )
    bundled = tiles.withColumn("bundle", bundle_id).drop("main", "all", "partner")
    return map_groups(
        bundled, ["bundle"], lambda batch: _filter_tile_pairs(batch, similarity), _PAIR
    )


def _filter_tile_pairs(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    """Prefilter each tile's pairs. A pair can share many buckets, so emit it only for its first matching half key."""
    batch = batch.sort_by([(name, "ascending") for name in (*_TILE, "block")])
    half, node, group, size = (
        batch[name].to_numpy() for name in ("half", "node", "group", "n_shingles")
    )
    halves = list_array_to_matrix(batch["halves"], len(batch["halves"][0]))

    def filter_candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_similar_size = similarity.is_reached(
            size[left] + size[right], np.abs(size[left] - size[right])
        )
        pairs = np.stack([left, right])[
            :, is_similar_size & (group[left] != group[right])
        ]
        key_matches = halves[pairs[0]] == halves[pairs[1]]
        return pairs[
            :,
            (key_matches.argmax(axis=1) == half[pairs[0]] >> HALF_KEY_BITS)
            & (key_matches.sum(axis=1) > 1),
        ]

    left, right = np.hstack(
        [filter_candidates(*pair_chunk) for pair_chunk in _iter_tile_pairs(batch)]
    )
    is_candidate = similarity.is_reached(
        size[left] + size[right],
        symmetric_difference_lower_bounds(batch["bitmap"], left, right),
    )
    return {"src": node[right[is_candidate]], "dst": node[left[is_candidate]]}


def _iter_tile_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of index pairs, pairing each row of a tile's low block with every later row of its high block.

    The batch must be sorted by tile and block.
    """
    half, low, high, block = (batch[name].to_numpy() for name in (*_TILE, "block"))
    bounds = np.append(find_run_starts(half, low, high), len(batch))
    row_indices = np.arange(len(batch))
    tile_ids, _ = spread(np.diff(bounds))
    ends = bounds[tile_ids + 1]
    starts = np.maximum(
        row_indices + 1, ends - sum_segments(block == high, bounds)[tile_ids]
    )
    pair_counts = np.where(block == low, ends - starts, 0)
    for chunk in np.split(
        row_indices, find_run_starts(np.cumsum(pair_counts) // _PAIRS_AT_ONCE)[1:]
    ):
        parent_indices, offsets = spread(pair_counts[chunk])
        yield chunk[parent_indices], starts[chunk[parent_indices]] + offsets
