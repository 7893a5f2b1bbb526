import random

import numpy as np
import pyarrow as pa
import pytest

from girowatch.llm import near_duplicates
from girowatch.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from girowatch.llm.shingles import (
    compute_half_keys,
    symmetric_difference_lower_bounds,
    build_parity_bitmaps,
    build_shingle_sets,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    ODD_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_words,
)
from tests.support import assert_rows, rows


@pytest.fixture(scope="module")
def texts() -> list:
    """Build variants above and below the similarity threshold, a chain of edits, a shared passage and edge cases."""
    rng = random.Random(5)
    original = generate_words(rng, 200)
    passage = generate_words(rng, 120)
    edit_chain = [generate_words(rng, 150)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    variants = [
        apply_random_edits(rng, original, rng.randrange(16)) for _ in range(150)
    ]
    shared_passage_docs = [
        passage + generate_words(rng, rng.randrange(8, 60)) for _ in range(60)
    ]
    long_doc = generate_words(rng, 30_000)
    word_lists = [
        *edit_chain,
        *variants,
        *shared_passage_docs,
        long_doc,
        apply_random_edits(rng, long_doc, 300),
        ["Short", "ONE"],
        ["short", "one"],
    ]
    texts = [*(" ".join(words) for words in word_lists), *ODD_TEXTS, *ODD_TEXTS]
    rng.shuffle(texts)
    return texts


def test_bigram_shingle_groups_match_brute_force(spark, texts):
    grouped_df = group_near_duplicates(
        create_documents_df(spark, enumerate(texts)), SimilarityConfig(shingle_words=2)
    )
    assert_rows(
        grouped_df.drop("text_key"), brute_force.near_duplicate_groups(texts, 2)
    )


def test_tiled_comparison_recovers_dropped_candidate_pairs(
    spark, texts, monkeypatch, without_broadcasts
):
    original_proposals = near_duplicates._proposals
    monkeypatch.setattr(
        near_duplicates,
        "_proposals",
        lambda collisions_df: original_proposals(collisions_df).where("src % 4 = 0"),
    )
    grouped_df = group_near_duplicates(
        create_documents_df(spark, enumerate(texts)), SimilarityConfig(tile_rows=16)
    )
    assert_rows(
        grouped_df.drop("text_key"), brute_force.near_duplicate_groups(texts, 5)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    threshold_cases = [
        (8, "a b c d e f g h"),
        (9, "a b c d e f g h i"),
        (10, "a b c d e f g"),
    ]
    edge_cases = [
        (1, "same text"),
        (1, "same text"),
        (2, "SAME  text"),
        (None, "same text"),
        (3, None),
        (4, None),
        (5, ""),
    ]
    docs = create_documents_df(spark, [*threshold_cases, *edge_cases])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id"), [(1,), (None,), (3,), (4,), (5,), (8,), (10,)]
    )


def test_empty_input_returns_no_groups(spark):
    assert rows(group_near_duplicates(create_documents_df(spark, []))) == []


def test_half_key_collision_rate_is_consistent_with_jaccard_similarity():
    word_lists = [
        [f"w{pair}_{position}" for position in range(100)] for pair in range(2000)
    ]
    sides = (
        pa.array([" ".join(words[word_slice]) for words in word_lists])
        for word_slice in (slice(90), slice(10, 100))
    )
    left, right = (
        compute_half_keys(
            build_shingle_sets(side, 1), SimilarityConfig().collections, 4
        )
        for side in sides
    )
    collision_counts = (left == right).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(28 * 0.8**4, rel=0.02)
    assert collision_counts.var() == pytest.approx(28 * 0.8**4 * (1 - 0.8**4), rel=0.1)
    assert collision_counts.min() >= 2


def test_parity_bitmaps_give_lower_bound_on_symmetric_difference(texts):
    shingle_sets = [brute_force.shingles(text, 2) for text in texts[:80]]
    left, right = np.triu_indices(len(shingle_sets), 1)
    bounds = symmetric_difference_lower_bounds(
        build_parity_bitmaps(build_shingle_sets(pa.array(texts[:80]), 2)), left, right
    )
    differences = np.array(
        [len(shingle_sets[i] ^ shingle_sets[j]) for i, j in zip(left, right)]
    )
    assert (bounds <= differences).all()
    assert bounds[differences < 50].sum() > 0.85 * differences[differences < 50].sum()
