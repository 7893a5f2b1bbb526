"""Text quality classifier trained without negatives, using positive-unlabelled (PU) learning (Kiryo et al., 2017).

Unlabelled text is a mixture of positives (high quality) and negatives. Its risk when labelled negative, minus the
class prior times the same risk on the trusted positives, is therefore an unbiased estimate of the negative-class
risk. True risk is non-negative, so a negative estimate indicates overfitting and triggers a corrective gradient step.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from math import log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from girowatch.llm.arrays import (
    slice_by_bytes,
    matrix_to_list_array,
    list_array_to_matrix,
)
from girowatch.llm.frames import (
    Columns,
    broadcast_if_small,
    limit_arrow_batch_size,
    materialize_with_size,
    map_texts,
    select_texts,
)
from girowatch.llm.text_features import FEATURE_COUNT, extract_text_features

MIN_SCORE = 0.3

_SAMPLING_BUCKETS = 1 << 40
_STEPS, _LEARNING_RATE = 400, 0.05
# Probability that the sampling error in the prior estimate exceeds the confidence margin.
_PRIOR_CONFIDENCE_DELTA = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Piecewise-linear scoring model over standardized text features, with the estimated positive-class prior."""

    means: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: intercept, standardized features, and hinge terms at +/-1 standard deviation."""
        z_scores = (features - self.means) / self.spreads
        return np.hstack(
            [
                np.ones((len(features), 1)),
                z_scores,
                (z_scores - 1).clip(0),
                (-z_scores - 1).clip(0),
            ]
        )

    def score(self, text: Column) -> Column:
        """Score text from 0 to 1, where higher is more similar to the trusted set. Depends only on the full text."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            logits = [
                (self.inputs(extract_text_features(texts[rows])) * self.weights).sum(1)
                for rows in slice_by_bytes(texts)
            ]
            return pa.array(_sigmoid(np.concatenate([[], *logits])))

        return quality(text.cast("string"))


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    sample_rows: int = 20_000,
) -> QualityModel:
    """Fit a model using documents whose ``doc_id`` is in ``trusted`` as positives and the whole corpus as unlabelled.

    Training uses at most ``sample_rows`` trusted and ``sample_rows`` unlabelled documents, sampled by id hash.
    ``prior`` is the fraction of high-quality documents in the corpus; by default it is estimated from the two samples.

    Null, duplicate and unmatched ids in ``trusted`` are tolerated. If there are no trusted documents, returns an
    untrained model that scores everything 0.5.
    """
    positives, unlabelled = _sample_features(docs, trusted, sample_rows)
    untrained = QualityModel(
        np.zeros(FEATURE_COUNT),
        np.ones(FEATURE_COUNT),
        np.zeros(3 * FEATURE_COUNT + 1),
        1.0,
    )
    if not len(positives) or not len(unlabelled):
        return untrained
    model = replace(
        untrained, means=unlabelled.mean(axis=0), spreads=unlabelled.std(axis=0) + 1e-3
    )
    positives = model.inputs(positives)
    unlabelled = model.inputs(unlabelled)
    prior = estimate_prior(positives, unlabelled) if prior is None else prior
    return replace(
        model, weights=_minimize_pu_risk(positives, unlabelled, prior), prior=prior
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each ``doc_id`` with its quality ``score``, in one pass without a shuffle.

    Null texts are scored as empty, long texts are not truncated, and identical texts get identical scores. Returns one
    row per input row, including duplicates and rows with a null id. Other columns are ignored, and empty input
    produces empty output.
    """
    return limit_arrow_batch_size(docs).select(
        "doc_id", model.score(col("text")).alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text scores at least ``min_score``, preserving all columns."""
    return limit_arrow_batch_size(docs).where(model.score(col("text")) >= min_score)


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled sample using best-bin estimation (Garg et al., 2021).

    Half of each sample trains a positive-vs-unlabelled classifier. Its top score bin is assumed to contain only
    positives, so the prior is the ratio of the held-out unlabelled and positive fractions in that bin. The bin
    threshold is chosen to minimize the upper confidence bound.
    """
    if min(len(positives), len(unlabelled)) < 2:
        return 1.0
    pos_train = positives[::2].copy()
    unl_train = unlabelled[::2].copy()

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return _sigmoid(unl_train @ weights) @ unl_train / len(unl_train) - _sigmoid(
            -(pos_train @ weights)
        ) @ pos_train / len(pos_train)

    weights = _run_adam(compute_gradient, positives.shape[1], decay=0.1)
    pos_scores = np.sort(positives[1::2] @ weights)
    unl_scores = np.sort(unlabelled[1::2] @ weights)
    pos_frac_above, unl_frac_above = (
        1 - np.searchsorted(scores, pos_scores) / len(scores)
        for scores in (pos_scores, unl_scores)
    )
    margin = sum(
        sqrt(log(4 / _PRIOR_CONFIDENCE_DELTA) / (2 * len(scores)))
        for scores in (pos_scores, unl_scores)
    )
    best_index = np.argmin((unl_frac_above + margin) / pos_frac_above)
    return float(unl_frac_above[best_index] / pos_frac_above[best_index])


def _minimize_pu_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimize the non-negative PU risk under the sigmoid loss."""

    def mean_score_and_grad(
        inputs: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        scores = _sigmoid(inputs @ weights)
        return scores.mean(), (scores * (1 - scores)) @ inputs / len(inputs)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        (pos_mean, pos_grad), (unl_mean, unl_grad) = mean_score_and_grad(
            positives, weights
        ), mean_score_and_grad(unlabelled, weights)
        neg_risk = unl_mean - prior * pos_mean
        neg_grad = unl_grad - prior * pos_grad
        return neg_grad - prior * pos_grad if neg_risk >= 0 else -neg_grad

    return _run_adam(compute_gradient, positives.shape[1], decay=1 / len(positives))


def _run_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray], n_weights: int, decay: float
) -> np.ndarray:
    """Run Adam with a learning rate that decays linearly to zero and an L2 penalty on all weights but the intercept."""
    weights, first_moment, second_moment = np.zeros((3, n_weights))
    for step in range(1, _STEPS + 1):
        grad = grad_fn(weights) + decay * np.append(0, weights[1:])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.999 * second_moment + 0.001 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights -= _LEARNING_RATE * (1 - step / _STEPS) * direction
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _sample_features(
    docs: DataFrame, trusted: DataFrame, sample_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature matrices for the trusted and unlabelled samples. Features are extracted only for sampled texts."""
    hash_bucket = pmod(xxhash64("doc_id"), lit(_SAMPLING_BUCKETS))

    def is_sampled(total_rows: int) -> Column:
        return hash_bucket < _SAMPLING_BUCKETS * sample_rows // max(
            total_rows, sample_rows
        )

    def add_features(chunk: pa.RecordBatch) -> Columns:
        return chunk.append_column(
            "features", matrix_to_list_array(extract_text_features(chunk["text"]))
        )

    trusted_ids = trusted.select(
        col("doc_id").cast("long"), lit(True).alias("is_trusted")
    )
    sampled_ids = broadcast_if_small(
        materialize_with_size(
            trusted_ids.where(is_sampled(trusted_ids.count())).distinct()
        )
    )
    flagged = (
        select_texts(docs)
        .join(sampled_ids, "doc_id", "left")
        .withColumn("is_unlabelled", is_sampled(docs.count()))
    )
    schema = (
        "doc_id long, is_trusted boolean, is_unlabelled boolean, features array<double>"
    )
    sample = materialize_with_size(
        map_texts(flagged.where("is_trusted OR is_unlabelled"), add_features, schema)
    )
    positives, unlabelled = (
        sample.rows.where(flag)
        .orderBy(hash_bucket, "features")
        .limit(sample_rows)
        .toArrow()["features"]
        .combine_chunks()
        for flag in ("is_trusted", "is_unlabelled")
    )
    sample.discard()
    return list_array_to_matrix(positives, FEATURE_COUNT), list_array_to_matrix(
        unlabelled, FEATURE_COUNT
    )
