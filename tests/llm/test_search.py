import math

import numpy as np
import pyarrow as pa
import pytest

from girowatch.llm.search import (
    PivotTable,
    choose_pivots,
    compute_pivot_distances,
    quantize_embeddings,
    find_top_inner_products,
)
from tests.support import assert_rows, rows

LONG_LIMIT = 2**63


def table(spark, records):
    ids = [record[0] for record in records]
    vectors = [record[1] for record in records]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(
        pa.table({**columns, "score": columns["vec_id"], "rank": columns["vec_id"]})
    )


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        inner_products = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        scores = {
            vec_id: min(max(value, -LONG_LIMIT), LONG_LIMIT - 1)
            for vec_id, value in inner_products.items()
        }
        top_ids = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def test_integer_search_matches_brute_force_with_ties_and_edge_cases(spark):
    rng = np.random.default_rng(3)
    valid_vectors = dict(
        enumerate((rng.normal(size=(400, 6)) * rng.uniform(0.1, 2, (400, 1))).tolist())
    )
    valid_vectors |= {vec_id: valid_vectors[0] for vec_id in range(400, 600)} | {
        600: [],
        610: [1.0, -1.0],
        620: [0.0] * 6,
        -10: [0.5] * 9,
    }
    valid_vectors |= {630: [2.0**30] * 6, 631: [2.0**31] * 6}
    invalid_records = [
        (640, None),
        (650, [1.0, None]),
        (660, [math.nan]),
        (670, [-math.inf]),
        (None, [9.0] * 6),
    ]
    vectors_df = quantize_embeddings(
        table(spark, [*valid_vectors.items(), *invalid_records, (7, valid_vectors[7])])
    )
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid_vectors.items()
    }
    actual_df = find_top_inner_products(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, block_rows=50
    )
    assert actual_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows(
        actual_df,
        brute_force_top_k(
            quantized, [vec_id for vec_id in quantized if vec_id % 10 == 0], 5
        ),
    )


def test_search_supports_doubles_and_fewer_than_k_vectors(spark):
    vectors = {1: [0.5, 0.25], 2: [-1.5, 2.0], 3: [4.0, 0.125]}
    assert_rows(
        find_top_inner_products(*[table(spark, vectors.items())] * 2),
        brute_force_top_k(vectors, vectors, 5),
    )


@pytest.mark.parametrize(
    "queries, vectors", [([], []), ([(1, [1.0])], []), ([], [(1, [1.0])])]
)
def test_empty_queries_or_vectors_return_no_rows(spark, queries, vectors):
    assert (
        rows(find_top_inner_products(table(spark, queries), table(spark, vectors)))
        == []
    )


def test_bounds_prune_most_candidates_when_each_cluster_has_a_pivot():
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(50, 32))[rng.integers(50, size=5000)] * 100).astype(
        np.int64
    )
    vectors += rng.integers(-5, 6, vectors.shape)
    distances = compute_pivot_distances(vectors, choose_pivots(vectors[:500], 64))
    result = PivotTable(np.arange(5000), vectors, distances).search(
        0, vectors[0], distances[0], 5
    )
    assert result.scores.tolist() == sorted(vectors[1:] @ vectors[0], reverse=True)[:5]
    assert result.evaluated < 1000


@pytest.mark.parametrize("size", [0, 3, 900, 1100, 1 << 25])
def test_nearly_tied_integer_scores_are_exact_across_magnitudes(size):
    vectors = size + np.random.default_rng(5).integers(-1, 2, (2000, 16))
    distances = compute_pivot_distances(vectors, choose_pivots(vectors, 32))
    index = PivotTable(np.arange(2000), vectors, distances)
    for query_id in range(20):
        scores = vectors @ vectors[query_id]
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:5]
        result = index.search(query_id, vectors[query_id], distances[query_id], 5)
        assert (result.ids.tolist(), result.scores.tolist()) == (
            expected_ids,
            scores[expected_ids].tolist(),
        )


@pytest.mark.parametrize(
    "scale, query_scale", [(1e-60, 1e-60), (1e60, 1e60), (1e-30, 1e30), (1e30, 1e-30)]
)
def test_bounds_hold_for_doubles_beyond_single_precision(scale, query_scale):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1000, 3)) * scale
    query = rng.normal(size=3) * query_scale
    pivots = choose_pivots(vectors, 8)
    index = PivotTable(
        np.arange(1000), vectors, compute_pivot_distances(vectors, pivots)
    )
    result = index.search(-1, query, compute_pivot_distances(query[None], pivots)[0], 5)
    assert result.ids.tolist() == np.argsort(-(vectors @ query))[:5].tolist()
