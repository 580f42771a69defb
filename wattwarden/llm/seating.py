"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Given ``g ~ Gamma(strength / discount + total table count)`` and each dish's probability under the
parent distribution, dishes are independent: ``c`` customers occupy ``t`` tables with probability
proportional to ``S(c, t) * rate ** t``. Here ``rate = discount * g * parent probability``, and
``S`` denotes the generalised Stirling numbers, which sum over seating arrangements (Teh, "A
Bayesian Interpretation of Interpolated Kneser-Ney"). All dishes can thus be resampled in parallel.
"""

from functools import lru_cache
from itertools import pairwise

import numpy as np

from wattwarden.llm.arrays import is_run_start

# Above this customer count, use a saddle-point normal approximation instead of exact sampling.
MAX_TABULATED_CUSTOMERS = 512


@lru_cache(maxsize=4)
def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Return a lookup table of ``log S(c, t)`` for ``c`` and ``t`` up to ``max_customers``."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0
    for c in range(max_customers):
        tables = np.arange(1, c + 1)
        log_s[c + 1, tables] = log_s[c, tables] + np.log(c - discount * tables)
        next_row = log_s[c + 1, 1 : c + 2]
        np.logaddexp(next_row, log_s[c, : c + 1], out=next_row)
    log_s.flags.writeable = False
    return log_s


def table_count_moments(
    customers: np.ndarray, rate: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and variance of the table count for dishes with many customers.

    The number of tables of each size is Poisson, with generating function
    ``rate * (1 - (1 - z) ** d) / d``. ``z`` is found by bisection so that the expected customer
    count equals ``customers``.
    """
    low = np.full(len(rate), -600.0)
    high = np.zeros(len(rate))
    for _ in range(64):
        log_gap = (low + high) / 2
        below_target = (
            -rate * np.expm1(log_gap) * np.exp((discount - 1) * log_gap) < customers
        )
        low = np.where(below_target, low, log_gap)
        high = np.where(below_target, log_gap, high)
    mean = -rate * np.expm1(discount * log_gap) / discount
    size_biased_mean = 1 + (1 - discount) * np.expm1(-log_gap)
    return mean, np.maximum(mean - customers / size_biased_mean, 0)


def sample_table_counts(
    customers: np.ndarray, rate: np.ndarray, discount: float, rng: np.random.Generator
) -> np.ndarray:
    """Sample a table count for each dish, between one and its customer count."""
    rate = np.maximum(rate.astype(np.float64), 1e-300)
    tables = np.ones(len(customers), np.int64)
    small = np.flatnonzero((customers > 1) & (customers <= MAX_TABULATED_CUSTOMERS))
    small = small[np.argsort(customers[small].astype(np.int16), kind="stable")]
    log_s = log_stirling(MAX_TABULATED_CUSTOMERS, discount)
    for start, stop in pairwise(
        [*np.flatnonzero(is_run_start(customers[small])), len(small)]
    ):
        dishes = small[start:stop]
        support = np.arange(1, customers[dishes[0]] + 1)
        log_weights = log_s[support[-1], support, None] + support[:, None] * np.log(
            rate[dishes]
        )
        cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        tables[dishes] += (cum_weights < rng.random(len(dishes)) * cum_weights[-1]).sum(
            axis=0
        )
    large = np.flatnonzero(customers > MAX_TABULATED_CUSTOMERS)
    mean, variance = table_count_moments(customers[large], rate[large], discount)
    tables[large] = np.rint(rng.normal(mean, np.sqrt(variance))).clip(
        1, customers[large]
    )
    return tables
