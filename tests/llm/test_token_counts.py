import random
from math import ceil

import pytest

from girowatch.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from tests.llm.corpus import ODD_TEXTS, create_documents_df, generate_words
from tests.support import assert_rows


@pytest.fixture(scope="module")
def corpus(spark, tokenizer):
    rng = random.Random(2)
    texts = [
        *ODD_TEXTS,
        *(" ".join(generate_words(rng, rng.randrange(40))) for _ in range(90)),
    ]
    records = [
        *enumerate(texts),
        (None, "long " * 9000),
        (3, "longer " * 30_000),
        (3, "longer " * 30_000),
    ]
    lengths = sorted(len(tokenizer.encode(text or "").ids) for _, text in records)
    return compute_length_histogram(create_documents_df(spark, records)), lengths


def test_histogram_and_cumulative_totals_are_exact(corpus):
    histogram_df, lengths = corpus

    def build_expected_row(length: int) -> tuple:
        tail_lengths = [doc_length for doc_length in lengths if doc_length >= length]
        quantile = sum(doc_length <= length for doc_length in lengths) / len(lengths)
        retained_tokens = sum(min(doc_length, length) for doc_length in lengths)
        return (
            length,
            lengths.count(length),
            len(tail_lengths),
            sum(tail_lengths),
            len(lengths),
            sum(lengths),
            quantile,
            retained_tokens,
        )

    assert_rows(histogram_df, map(build_expected_row, set(lengths)))


def test_truncation_totals_are_exact_for_arbitrary_context_limits(corpus):
    histogram_df, lengths = corpus

    def build_expected_row(limit: int) -> tuple:
        retained_tokens = sum(min(length, limit) for length in lengths)
        return (
            limit,
            sum(length > limit for length in lengths),
            retained_tokens,
            sum(lengths) - retained_tokens,
        )

    limits = [*range(100), 4096, 8192, 10**6]
    assert_rows(
        compute_truncation_totals(histogram_df, limits), map(build_expected_row, limits)
    )


def test_quantiles_are_exact(corpus):
    histogram_df, lengths = corpus
    expected = [
        (percent / 100, lengths[max(ceil(percent * len(lengths) / 100), 1) - 1])
        for percent in range(101)
    ]
    assert_rows(
        compute_length_quantiles(
            histogram_df, [probability for probability, _ in expected]
        ),
        expected,
    )


def test_empty_input_returns_empty_histogram(spark):
    assert compute_length_histogram(create_documents_df(spark, [])).isEmpty()
