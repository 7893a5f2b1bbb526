"""The spoilt texts here are made up for the test."""

import random

import numpy as np
import pytest

from girowatch.llm.quality import drop_low_quality, fit_quality, score_quality
from tests.llm.corpus import ODD_TEXTS, create_documents_df, generate_words
from tests.support import rows

TEXT_CORRUPTIONS = (
    lambda words: " ".join(words).upper(),
    lambda words: " ## ".join(words),
    lambda words: " ".join(words[:3] * (len(words) // 3)),
)


def is_good(doc_id: int) -> bool:
    return doc_id % 10 < 7


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    formatters = (
        " ".join if is_good(doc_id) else rng.choice(TEXT_CORRUPTIONS)
        for doc_id in range(3000)
    )
    return create_documents_df(
        spark,
        enumerate(
            formatter(generate_words(rng, rng.randrange(30, 200)))
            for formatter in formatters
        ),
    )


@pytest.fixture(scope="module")
def trusted(spark):
    return create_documents_df(
        spark, [(doc_id, "") for doc_id in [*filter(is_good, range(1500)), 0, None, -1]]
    )


@pytest.fixture(scope="module")
def model(docs, trusted):
    return fit_quality(docs, trusted, sample_rows=2000)


def test_detects_low_quality_text_without_negative_labels(docs, model):
    assert model.prior == pytest.approx(0.7, abs=0.05)
    filtered_df = drop_low_quality(docs.where("doc_id >= 1500"), model)
    assert filtered_df.columns == docs.columns
    misclassified_ids = {row[0] for row in rows(filtered_df)} ^ set(
        filter(is_good, range(1500, 3000))
    )
    assert len(misclassified_ids) <= 15


def test_model_is_independent_of_partitioning(docs, trusted, model):
    assert np.array_equal(
        fit_quality(docs.repartition(7), trusted, sample_rows=2000).weights,
        model.weights,
    )


def test_edge_case_rows_are_scored_by_text_only(spark, model):
    records = [
        *enumerate(ODD_TEXTS),
        (20, "long " * 200_000),
        (None, "one"),
        (3, "one"),
    ]
    scored = rows(score_quality(create_documents_df(spark, records), model))
    assert len(scored) == len(records) and all(0 <= score <= 1 for _, score in scored)
    assert dict(scored)[0] == dict(scored)[1] and dict(scored)[None] == dict(scored)[3]


def test_rejects_nothing_without_trusted_documents(spark, trusted):
    small_df = create_documents_df(spark, [(1, "a"), (2, None)])
    empty_df = create_documents_df(spark, [])
    assert [
        score
        for _, score in rows(score_quality(small_df, fit_quality(small_df, empty_df)))
    ] == pytest.approx([0.5, 0.5])
    assert rows(score_quality(empty_df, fit_quality(empty_df, trusted))) == []
