"""Exact binomial tails and confidence limits, for columns of counts."""

from __future__ import annotations

import math

import numpy as np

_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def beta_share(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of a beta distribution (a, b) below x: the regularised incomplete
    beta function, by its continued fraction."""
    x, a, b = (np.array(v, float) for v in np.broadcast_arrays(x, a, b))
    # The fraction converges fast below about the mean; mirror the others.
    mirrored = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(mirrored, 1 - x, x), np.where(mirrored, b, a), np.where(mirrored, a, b)
    with np.errstate(divide="ignore"):
        front = np.exp(_log_gamma(a + b) - _log_gamma(a) - _log_gamma(b) + a * np.log(x) + b * np.log1p(-x)) / a
    # Numerators and denominators of the convergents, rescaled as they grow.
    p0, q0, p1, q1 = np.zeros_like(x), np.ones_like(x), np.ones_like(x), np.ones_like(x)
    value = p1 / q1
    for m in range(1, 100_000):
        k = m // 2
        step = k * (b - k) * x / ((a + m - 1) * (a + m)) if m % 2 == 0 else -(a + k) * (a + b + k) * x / ((a + m - 1) * (a + m))
        p0, p1 = p1, p1 + step * p0
        q0, q1 = q1, q1 + step * q0
        size = np.maximum(np.abs(q1), 1e-300)
        p0, q0, p1, q1 = p0 / size, q0 / size, p1 / size, q1 / size
        last, value = value, p1 / q1
        if m > 2 and np.all(np.abs(value - last) <= 1e-15 * np.abs(value)):
            break
    share = front * value
    return np.clip(np.where(mirrored, 1 - share, share), 0, 1)


def tail(hits: np.ndarray, trials: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Probability of at least this many hits."""
    some = np.maximum(hits, 1)
    return np.where(hits < 1, 1.0, beta_share(chance, some, trials - some + 1))


def limits(hits: np.ndarray, trials: np.ndarray, level: float = 0.95) -> tuple[np.ndarray, np.ndarray]:
    """Clopper-Pearson limits of the chance of a hit."""
    def point(share: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        low, high = np.zeros(len(a)), np.ones(len(a))
        for _ in range(60):
            middle = (low + high) / 2
            below = beta_share(middle, a, b) < share
            low, high = np.where(below, middle, low), np.where(below, high, middle)
        return (low + high) / 2

    off = (1 - level) / 2
    lower = np.where(hits == 0, 0.0, point(off, np.maximum(hits, 1), trials - np.maximum(hits, 1) + 1))
    upper = np.where(hits == trials, 1.0, point(1 - off, hits + 1, np.maximum(trials - hits, 1)))
    return lower, upper
