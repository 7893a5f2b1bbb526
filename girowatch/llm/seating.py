"""Gibbs sampling routines for a Pitman-Yor process in its Chinese restaurant process representation.

Random numbers are derived from a hash of the key being sampled, so draws are deterministic across tasks
and task retries.
"""

from collections.abc import Iterator
from math import lgamma

import numpy as np

from girowatch.llm.arrays import mix64

# Table counts are sampled exactly for dishes with at most this many customers.
MAX_EXACT_CUSTOMERS = 64

_NEWTON_STEPS = 12
# At this weight, exact sampling gives nearly every customer their own table; much larger values would overflow.
_MAX_NEW_TABLE_WEIGHT = 1e6


class Chance:
    """A deterministic random number generator with one stream per key. Different ``seeds`` give independent streams."""

    def __init__(self, keys: np.ndarray, *seeds: int):
        self._states = keys.astype(np.uint64) ^ np.random.SeedSequence(
            seeds
        ).generate_state(1, np.uint64)

    def uniform(self) -> np.ndarray:
        self._states = mix64(self._states + 1)
        return ((self._states >> 12) + 0.5) / (1 << 52)

    def normal(self) -> np.ndarray:
        return np.sqrt(-2 * np.log(self.uniform())) * np.cos(2 * np.pi * self.uniform())

    def gamma(self, shapes: np.ndarray) -> np.ndarray:
        """Sample Gamma(shape) by drawing Gamma(shape + 1) (Marsaglia and Tsang, 2000) and rescaling."""
        shifted_shapes = shapes + 2 / 3
        normal = self.normal()
        root = np.maximum(1 + normal / np.sqrt(9 * shifted_shapes), 1e-100)
        cube = root * root * root
        is_rejected = np.log(self.uniform()) >= normal**2 / 2 + shifted_shapes * (
            1 - cube + np.log(cube)
        )
        samples = shifted_shapes * cube * self.uniform() ** (1 / shapes)
        if is_rejected.any():
            samples[is_rejected] = self[is_rejected].gamma(shapes[is_rejected])
        return np.maximum(samples, 1e-100)

    def __getitem__(self, index: np.ndarray) -> "Chance":
        return Chance(~self._states[index])


def sample_table_counts(
    customer_counts: np.ndarray,
    new_table_weights: np.ndarray,
    discount: float,
    rng: Chance,
) -> np.ndarray:
    """Sample the number of tables for each dish, resampling all of its customers jointly.

    The conditional probability of t tables for c customers is proportional to ``S(c, t) * w**t``, where w is the
    dish's new-table weight and S denotes the generalized Stirling numbers for the discount.
    """
    table_counts = np.minimum(customer_counts, 1)
    uniforms = rng.uniform()
    exact_indices = np.flatnonzero(
        (customer_counts > 1) & (customer_counts <= MAX_EXACT_CUSTOMERS)
    )
    exact_indices = exact_indices[
        np.argsort(customer_counts[exact_indices].astype(np.uint8), kind="stable")
    ]
    table_counts[exact_indices] = _sample_exact_table_counts(
        customer_counts[exact_indices],
        new_table_weights[exact_indices].clip(max=_MAX_NEW_TABLE_WEIGHT),
        discount,
        uniforms[exact_indices],
    )
    approx_indices = np.flatnonzero(customer_counts > MAX_EXACT_CUSTOMERS)
    mean, variance = _approximate_table_moments(
        customer_counts[approx_indices] - 1, new_table_weights[approx_indices], discount
    )
    samples = np.floor(
        mean
        + np.sqrt(variance) * rng[approx_indices].normal()
        + uniforms[approx_indices]
    )
    table_counts[approx_indices] = np.clip(
        1 + samples, 1, customer_counts[approx_indices]
    )
    return table_counts


def _sample_exact_table_counts(
    customer_counts: np.ndarray,
    new_table_weights: np.ndarray,
    discount: float,
    uniforms: np.ndarray,
) -> np.ndarray:
    """Sample by inverse CDF, with weight 1 for a single table. ``customer_counts`` must be sorted ascending."""
    stirling_ratios = np.zeros((MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 1))
    log_stirling = np.zeros(1)
    for num_customers in range(2, MAX_EXACT_CUSTOMERS + 1):
        log_stirling = _next_stirling_row(log_stirling, discount)
        stirling_ratios[2 : num_customers + 1, num_customers] = np.exp(
            np.diff(log_stirling)
        )

    def iter_weights() -> Iterator[tuple[slice, np.ndarray]]:
        """For each table count from 2, yield the slice of dishes with enough customers and their weights."""
        current_weights = np.ones(len(customer_counts))
        for num_tables in range(2, customer_counts.max(initial=0) + 1):
            eligible = slice(np.searchsorted(customer_counts, num_tables), None)
            current_weights[eligible] *= (
                stirling_ratios[num_tables][customer_counts[eligible]]
                * new_table_weights[eligible]
            )
            yield eligible, current_weights[eligible]

    total_weights = np.ones(len(customer_counts))
    table_counts = np.ones(len(customer_counts), np.int64)
    for eligible, weights in iter_weights():
        total_weights[eligible] += weights
    remaining_mass = uniforms * total_weights - 1
    for eligible, weights in iter_weights():
        table_counts[eligible] += remaining_mass[eligible] > 0
        remaining_mass[eligible] -= weights
    return table_counts


def _next_stirling_row(log_stirling: np.ndarray, discount: float) -> np.ndarray:
    """Compute log S(c + 1, 1..c + 1) from log S(c, 1..c) by summing the new-table and existing-table terms."""
    existing_table_terms = log_stirling + np.log(
        len(log_stirling) - discount * np.arange(1, len(log_stirling) + 1)
    )
    return np.logaddexp(
        np.append(-np.inf, log_stirling), np.append(existing_table_terms, -np.inf)
    )


def _approximate_table_moments(
    customer_counts: np.ndarray, new_table_weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the saddle-point approximation of the table count's mean and variance for large customer counts.

    Newton's method solves ``new_table_weights * z * (1 - z)**(discount - 1) = customer_counts`` for the logit of
    the saddle point z.
    """
    logit = log_target = np.log(customer_counts / new_table_weights)
    for _ in range(_NEWTON_STEPS):
        log_z = -np.logaddexp(0, -logit)
        logit = logit - (discount * log_z + (1 - discount) * logit - log_target) / (
            1 - discount * np.exp(log_z)
        )
    log_one_minus_z = -np.logaddexp(0, logit)
    mean = -new_table_weights * np.expm1(discount * log_one_minus_z) / discount
    return mean, np.maximum(
        mean
        - customer_counts
        * np.exp(log_one_minus_z)
        / (1 + discount * np.expm1(log_one_minus_z)),
        0,
    )


def concentration_log_likelihood(
    customer_counts: np.ndarray,
    table_counts: np.ndarray,
    discount: float,
    concentrations: np.ndarray,
) -> np.ndarray:
    """Return each concentration's log likelihood, up to a constant, given per-restaurant customer and table counts."""

    def sum_log_rising_factorials(bases: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values, frequencies = np.unique(counts, return_counts=True)
        log_gamma = np.vectorize(lgamma, otypes=[float])
        return (
            log_gamma(bases[:, None] + values) - log_gamma(bases)[:, None]
        ) @ frequencies

    return sum_log_rising_factorials(
        concentrations / discount, table_counts
    ) - sum_log_rising_factorials(concentrations, customer_counts)
