import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from girowatch.llm import language_model
from girowatch.llm.language_model import score_language
from girowatch.llm.seating import (
    Chance,
    sample_table_counts,
    concentration_log_likelihood,
)
from girowatch.llm.totals import pack_arrays, unpack
from tests.llm.brute_force import assert_unigram_scores, unigram_scores
from tests.llm.corpus import ODD_TEXTS, create_documents_df
from tests.support import rows

NUM_SAMPLES = 40_000


def table_count_distribution(
    customers: int, new_table_weight: float, discount: float
) -> np.ndarray:
    """Compute the exact Chinese restaurant process table count distribution, adding one customer at a time."""
    weights = np.array([1.0])
    for num_seated in range(1, customers):
        existing_table_weights = weights * (
            num_seated - discount * np.arange(1, num_seated + 1)
        )
        weights = np.append(existing_table_weights, 0) + np.append(
            0, weights * new_table_weight
        )
        weights /= weights.sum()
    return weights


def generate_markov_text(rng: random.Random) -> str:
    """Generate text from a noisy first-order Markov chain."""
    words = [rng.randrange(200)]
    for _ in range(rng.randrange(20, 80)):
        words.append(
            (7 * words[-1] + rng.randrange(3)) % 200
            if rng.random() < 0.9
            else rng.randrange(2000)
        )
    return " ".join(f"W{word}" for word in words)


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    rng = random.Random(13)
    texts = [*(generate_markov_text(rng) for _ in range(300)), *ODD_TEXTS, "w1 " * 4000]
    return [*enumerate(texts), (2, texts[2]), (None, "w1 w7"), (-5, "w7 w49")]


def scores(spark, records, **options) -> list[tuple]:
    docs = create_documents_df(spark, records, options.pop("partitions", 1))
    return sorted(
        rows(
            score_language(
                docs, col("doc_id") % 5 == 1, burn_in=2, samples=2, **options
            )
        ),
        key=str,
    )


@pytest.fixture(scope="module")
def scored(spark, records) -> list[tuple]:
    return scores(spark, records)


def test_counts_and_unigram_scores_match_brute_force(records, scored):
    assert_unigram_scores(
        scored,
        unigram_scores(records, lambda doc_id: doc_id is not None and doc_id % 5 == 1),
    )


def test_held_out_perplexity_is_well_below_unigram_baseline(scored):
    num_tokens, unigram_score, model_score = np.sum(
        [(row[2], row[5], row[6]) for row in scored if row[1]], axis=0
    )
    assert 10 ** (-model_score / num_tokens) < 0.2 * 10 ** (-unigram_score / num_tokens)
    assert all(
        row[6] < 0 and row[7] == pytest.approx(10 ** (-row[6] / row[2]))
        for row in scored
    )


def test_scores_are_independent_of_partitioning_chunk_size_and_fan_out(
    spark, records, scored
):
    rescored = scores(spark, records, partitions=3, chunk_bytes=12_000, fan_out=4)
    assert [row[:5] for row in rescored] == [row[:5] for row in scored]
    assert [row[6] for row in rescored] == pytest.approx([row[6] for row in scored])


def test_all_tokens_are_unknown_without_training_data(spark):
    options = {"held_out": lit(True), "burn_in": 0, "samples": 1}
    assert rows(
        score_language(create_documents_df(spark, [(1, "a b")]), **options)
    ) == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert rows(score_language(create_documents_df(spark, []), **options)) == []


def test_probabilities_sum_to_one_over_vocabulary_and_unknown_token():
    seating = language_model._Seating(
        *np.array([[3, 2, 2, 0], [4, 2, 1, 0], [2, 1, 1, 0]])
    )
    counts = np.array([9, 4, 2, 0])
    state = language_model._SamplerState(
        0, 1, 0.7, 2.0, 0.4, tokens=15, known_words=3, root_customers=7, root_tables=4
    )
    bigrams = language_model._Dishes(
        np.zeros(4, int), np.arange(4), np.array([6, 3, 0, 0])
    )
    assert state.predict(
        bigrams, np.array([2, 1, 0, 0]), seating, counts
    ).sum() == pytest.approx(1)


@pytest.mark.parametrize(
    "customers, appeal, discount",
    [(2, 0.3, 0.8), (9, 2.0, 0.5), (64, 30.0, 0.9), (64, 1e9, 0.9)],
)
def test_table_counts_match_exact_distribution_for_few_customers(
    customers, appeal, discount
):
    tables = sample_table_counts(
        np.full(NUM_SAMPLES, customers),
        np.full(NUM_SAMPLES, appeal),
        discount,
        Chance(np.arange(NUM_SAMPLES)),
    )
    frequencies = np.bincount(tables, minlength=customers + 1)[1:] / NUM_SAMPLES
    assert frequencies == pytest.approx(
        table_count_distribution(customers, appeal, discount), abs=0.01
    )


@pytest.mark.parametrize(
    "customers, appeal, discount",
    [(100, 0.05, 0.8), (500, 40.0, 0.5), (300, 2000.0, 0.85)],
)
def test_table_counts_approximate_exact_moments_for_many_customers(
    customers, appeal, discount
):
    tables = sample_table_counts(
        np.full(NUM_SAMPLES, customers),
        np.full(NUM_SAMPLES, appeal),
        discount,
        Chance(np.arange(NUM_SAMPLES)),
    )
    exact_pmf = table_count_distribution(customers, appeal, discount)
    counts = np.arange(1, customers + 1)
    assert tables.mean() == pytest.approx(exact_pmf @ counts, rel=0.02, abs=0.1)
    assert tables.std() == pytest.approx(
        np.sqrt(exact_pmf @ counts**2 - (exact_pmf @ counts) ** 2), rel=0.05, abs=0.1
    )


@pytest.mark.parametrize("shape", [0.2, 1.0, 50.0])
def test_gamma_samples_have_expected_mean_and_variance(shape):
    samples = Chance(np.arange(NUM_SAMPLES), 1).gamma(np.full(NUM_SAMPLES, shape))
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.06)


def test_log_likelihood_peaks_at_true_concentration():
    rng = np.random.default_rng(14)
    tables = np.ones(2000, int)
    for num_seated in range(1, 200):
        tables += rng.random(2000) < (16 + 0.5 * tables) / (16 + num_seated)
    log_likelihood = concentration_log_likelihood(
        np.full(2000, 200), tables, 0.5, language_model.CONCENTRATION_GRID
    )
    assert language_model.CONCENTRATION_GRID[log_likelihood.argmax()] == 16


@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)), max_size=4
    )
)
def test_pack_unpack_round_trip(arrays):
    assert [
        values.tolist()
        for values in unpack(
            pack_arrays([np.array(values, np.int64) for values in arrays])
        )
    ] == arrays
