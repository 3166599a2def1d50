"""Exact binomial probabilities."""

from __future__ import annotations

import math


def probability(successes: int, trials: int, rate: float) -> float:
    """Return the probability of exactly ``successes`` successes (the binomial PMF)."""
    failures = trials - successes
    if rate in (0, 1):
        return float(successes == rate * trials)
    log_binomial_coeff = (
        math.lgamma(trials + 1) - math.lgamma(successes + 1) - math.lgamma(failures + 1)
    )
    return math.exp(
        log_binomial_coeff + successes * math.log(rate) + failures * math.log1p(-rate)
    )


def binomial_cdf(successes: int, trials: int, rate: float) -> float:
    """Return the probability of at most ``successes`` successes."""
    total = 0.0
    for count in range(successes, -1, -1):
        term = probability(count, trials, rate)
        if count < rate * trials and total + term == total:
            break
        total += term
    return total


def clopper_pearson_upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the true rate at confidence level ``1 - alpha``."""
    low = successes / trials if trials else 1.0
    high = 1.0
    while high - low > 1e-10:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if binomial_cdf(successes, trials, mid) > alpha else (low, mid)
        )
    return high
