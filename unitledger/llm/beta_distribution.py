"""Vectorized quantile function for the beta distribution."""

from __future__ import annotations

from itertools import count
from math import lgamma

import numpy as np

_BISECTION_STEPS = 36
_TOLERANCE = 1e-10


def beta_quantile(
    probability: float, alpha: np.ndarray, beta: np.ndarray
) -> np.ndarray:
    """Compute each beta distribution's quantile (inverse CDF) at ``probability`` by bisection."""
    (alpha, beta), inverse_indices = np.unique(
        [alpha, beta], axis=1, return_inverse=True
    )
    log_norm = np.array(
        [
            lgamma(a + b) - lgamma(a) - lgamma(b)
            for a, b in zip(alpha.tolist(), beta.tolist())
        ]
    )
    low = np.zeros(len(alpha))
    for step in 0.5 ** np.arange(1, _BISECTION_STEPS + 1):
        low += step * (_beta_cdf(low + step, alpha, beta, log_norm) < probability)
    return low[inverse_indices.ravel()]


def _beta_cdf(
    x: np.ndarray, a: np.ndarray, b: np.ndarray, log_norm: np.ndarray
) -> np.ndarray:
    """Evaluate the regularized incomplete beta function by continued fraction, using the faster-converging tail."""
    use_upper_tail = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(use_upper_tail, [1 - x, b, a], [x, a, b])
    tail = np.exp(log_norm + a * np.log(x) + b * np.log1p(-x)) / a
    active, numerators, denominators = (
        np.arange(len(x)),
        np.ones(len(x)),
        np.full(len(x), np.inf),
    )
    for n in count(1):
        m = n // 2
        term = (
            (-(a + m) * (a + b + m) if n % 2 else m * (b - m))
            * x
            / ((a + (n - 1)) * (a + n))
        )
        numerators, denominators = 1 + term / numerators, 1 + term / denominators
        tail[active] *= denominators / numerators
        unconverged = np.abs(denominators / numerators - 1) > _TOLERANCE
        if not unconverged.any():
            return np.where(use_upper_tail, 1 - tail, tail)
        active, x, a, b, numerators, denominators = (
            v[unconverged] for v in (active, x, a, b, numerators, denominators)
        )
