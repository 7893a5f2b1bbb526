"""Exact maximum inner product search with pivot-based pruning (LAESA; Mico, Oncina and Vidal, 1994).

Distances from every vector to a shared set of pivots are precomputed. By the triangle inequality, the largest absolute
difference between two rows of that table is a lower bound on the distance between their vectors. Since
``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, this gives an upper bound on their inner product. Candidates are scored in
descending order of that bound, until all remaining bounds fall below the k-th best score. Pruning is most effective on
clustered vectors and saves nothing on high-dimensional uniform noise. The result is exact either way.
"""

from collections.abc import Iterator
from functools import cached_property
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from girowatch.llm.arrays import matrix_to_list_array, list_array_to_matrix
from girowatch.llm.frames import Columns, materialize_with_size, map_batches, map_groups
from girowatch.session import shuffle_partitions
from girowatch.sources.scratch import MaterializedTable

# Maximum sample size for pivot selection. The choice of pivots only affects performance.
PIVOT_SAMPLE_ROWS = 2048

# Upper bounds are padded by this fraction of the squared norms involved, which far exceeds any rounding error.
_PRUNING_TOLERANCE = 1e-5
# float32 represents every integer below this value exactly.
_FLOAT32_MAX_EXACT_INT = 1 << 24
_INT64_INFO = np.iinfo(np.int64)


def find_top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    num_pivots: int = 32,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query, excluding any with the query's own id.

    Both inputs need a ``vec_id`` and an ``embedding`` array. Each is hash-partitioned into blocks of about
    ``block_rows`` rows, and every pair of query block and vector block is searched in a task of bounded size.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, with fewer than ``k`` rows per query if there
    are not enough vectors. Ties are broken by the smaller id. If both inputs are integral, scores are exact longs
    that saturate on overflow; otherwise they are doubles.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors, including
    empty ones, are zero-padded. Duplicate ids resolve to the lexicographically greatest vector. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if min(k, num_pivots, block_rows) < 1:
        raise ValueError("k, pivots and block_rows must be positive")
    inputs = (queries, vectors)
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "long" if is_integral else "double"
    query_table, vector_table = (
        materialize_with_size(
            _clean_vectors(df, element_type), width=F.max(size("embedding"))
        )
        for df in inputs
    )
    dim = max(table.figures["width"] or 0 for table in (query_table, vector_table))
    pivots = choose_pivots(_sample_vectors(vector_table, dim), num_pivots)

    num_query_blocks, num_vector_blocks = (
        ceil(table.figures["size"] / block_rows) or 1
        for table in (query_table, vector_table)
    )
    tiles = _replicate_to_tiles(
        _with_pivot_distances(query_table.rows, pivots, element_type),
        "query_block",
        num_query_blocks,
        "vector_block",
        num_vector_blocks,
    )
    tiles = tiles.unionByName(
        _replicate_to_tiles(
            _with_pivot_distances(vector_table.rows, pivots, element_type),
            "vector_block",
            num_vector_blocks,
            "query_block",
            num_query_blocks,
        )
    )
    partition_keys = ["query_block", "vector_block"]
    tiles = tiles.repartition(shuffle_partitions(vectors.sparkSession), *partition_keys)
    schema = f"query_id long, vec_id long, score {element_type}"
    candidates = map_groups(
        tiles, partition_keys, lambda tile: _search_tile(tile, k, dim), schema
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def quantize_embeddings(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each component x of ``embedding`` to the long ``floor(scale * x)``. Non-finite values become null."""
    embedding = col("embedding").cast("array<double>")
    quantized = transform(
        embedding, lambda x: when(F.abs(x) < np.inf, floor(scale * x))
    )
    return vectors.withColumn("embedding", quantized)


def choose_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal of the sample, starting from the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    while len(pivots) < min(num_pivots, len(sample) + 1):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[np.argmax(min_distances)].astype(float))
    return np.stack(pivots)


def compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the vector-by-pivot distance matrix. The first pivot is the origin, so column 0 holds the norms."""
    return np.stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots], axis=1
    )


class SearchResult(NamedTuple):
    """The top-k ``ids``, their ``scores``, and the number of candidates ``evaluated``."""

    ids: np.ndarray
    scores: np.ndarray
    evaluated: int


class PivotTable:
    """A search index over a block of vectors and their pivot distances.

    Every query scans the whole table, so distances are stored as float32, normalized by the maximum distance.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._squared_lengths = distances[:, 0] ** 2
        self._reach = distances.max(initial=0) or 1.0
        self._by_pivot = np.ascontiguousarray(distances.T / self._reach, np.float32)
        self._gaps = np.empty_like(self._by_pivot)

    def search(
        self, query_id: int, query: np.ndarray, distances: np.ndarray, k: int
    ) -> SearchResult:
        """Return the top ``k`` matches, scoring candidates by descending upper bound in batches that double in size."""
        upper_bounds = self._caps(distances)
        order = np.argsort(-upper_bounds)
        order = order[self._ids[order] != query_id]
        ids = self._ids[:0]
        scores = query[:0]
        num_evaluated = 0
        while num_evaluated < len(order) and (
            len(ids) < k or upper_bounds[order[num_evaluated]] >= scores[-1]
        ):
            batch = order[num_evaluated : 2 * num_evaluated + 8 * k]
            batch_scores = self._scores(batch, query, distances[0])
            is_candidate = (
                batch_scores >= scores[-1]
                if len(ids) == k
                else np.ones(len(batch), bool)
            )
            ids = np.append(ids, self._ids[batch[is_candidate]])
            scores = np.append(scores, batch_scores[is_candidate])
            top_k = np.lexsort((~ids, scores))[::-1][:k]
            ids = ids[top_k]
            scores = scores[top_k]
            num_evaluated = num_evaluated + len(batch)
        return SearchResult(ids, scores, num_evaluated)

    def _caps(self, distances: np.ndarray) -> np.ndarray:
        """Return inner product upper bounds. Clipping query distances to the float32 range only loosens the bounds."""
        scaled_distances = np.minimum(
            distances / self._reach, np.finfo(np.float32).max
        ).astype(np.float32)
        np.subtract(self._by_pivot, scaled_distances[:, None], out=self._gaps)
        distance_lower_bounds = (
            np.abs(self._gaps, out=self._gaps).max(axis=0).astype(float) * self._reach
        )
        tolerance = _PRUNING_TOLERANCE * (self._reach + distances.max()) ** 2
        return (
            distances[0] ** 2 + self._squared_lengths - distance_lower_bounds**2
        ) / 2 + tolerance

    @cached_property
    def _singles(self) -> np.ndarray:
        return self._vectors.astype(np.float32)

    def _scores(
        self, row_indices: np.ndarray, query: np.ndarray, query_norm: float
    ) -> np.ndarray:
        """Compute inner products in the cheapest exact dtype; the product of the norms bounds every partial sum."""
        is_integral = query.dtype == np.int64
        max_magnitude = query_norm * self._reach
        if is_integral and max_magnitude < _FLOAT32_MAX_EXACT_INT:
            return np.einsum(
                "ij,j",
                self._singles.take(row_indices, axis=0),
                query.astype(np.float32),
            ).astype(np.int64)
        if is_integral and max_magnitude > _INT64_INFO.max / 2:
            exact_scores = self._vectors[row_indices].astype(object) @ query.astype(
                object
            )
            return exact_scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        return self._vectors[row_indices] @ query


def _clean_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
    )
    valid_vectors = typed_vectors.where(
        isnotnull("vec_id")
        & forall("embedding", lambda x: F.abs(x.cast("double")) < np.inf)
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _sample_vectors(vectors: MaterializedTable, dim: int) -> np.ndarray:
    num_buckets = ceil(vectors.figures["size"] / PIVOT_SAMPLE_ROWS) or 1
    sampled = vectors.rows.where(pmod(xxhash64("vec_id"), lit(num_buckets)) == 0).limit(
        PIVOT_SAMPLE_ROWS
    )
    return list_array_to_matrix(sampled.toArrow()["embedding"].combine_chunks(), dim)


def _with_pivot_distances(
    vectors: DataFrame, pivots: np.ndarray, element_type: str
) -> DataFrame:
    def append_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            distances = compute_pivot_distances(
                list_array_to_matrix(batch["embedding"], pivots.shape[1]), pivots
            )
            yield batch.append_column("distances", matrix_to_list_array(distances))

    return map_batches(
        vectors,
        append_distances,
        f"vec_id long, embedding array<{element_type}>, distances array<double>",
    )


def _replicate_to_tiles(
    df: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each row into a block and replicate it once per block of the other input."""
    return df.withColumns(
        {
            "is_query": lit(block_col == "query_block"),
            block_col: pmod(F.hash("vec_id"), lit(num_blocks)),
            other_block_col: explode(sequence(lit(0), lit(num_other_blocks - 1))),
        }
    )


def _search_tile(tile: pa.RecordBatch, k: int, dim: int) -> Columns:
    is_query = tile["is_query"].to_numpy(zero_copy_only=False)
    ids = tile["vec_id"].to_numpy()
    vectors = list_array_to_matrix(tile["embedding"], dim)
    distances = list_array_to_matrix(tile["distances"], len(tile["distances"][0]))
    table = PivotTable(ids[~is_query], vectors[~is_query], distances[~is_query])
    columns = {"query_id": [], "vec_id": [], "score": []}
    for row in np.flatnonzero(is_query):
        result = table.search(ids[row], vectors[row], distances[row], k)
        columns["query_id"] += [ids[row]] * len(result.ids)
        columns["vec_id"] += result.ids.tolist()
        columns["score"] += result.scores.tolist()
    return columns
