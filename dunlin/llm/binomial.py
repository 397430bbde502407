"""Exact binomial tail probabilities and confidence bounds."""

import numpy as np


def binomial_cdf(max_successes: int, trials: int, p: float) -> np.ndarray:
    """Return P(X <= k) for each k from 0 to `max_successes`, where X ~ Binomial(`trials`, `p`) and 0 < `p` < 1."""
    successes = np.arange(1, max_successes + 1)
    log_pmf_ratios = (
        np.log((trials - successes + 1) / successes) + np.log(p) - np.log1p(-p)
    )
    return np.cumsum(
        np.exp(
            trials * np.log1p(-p) + np.concatenate([[0.0], np.cumsum(log_pmf_ratios)])
        )
    )


def lower_tail_cutoff(trials: int, p: float, alpha: float) -> int:
    """Return the largest k with P(X <= k) <= `alpha`, or -1 if there is none. `alpha` must be below 0.5."""
    return int(np.count_nonzero(binomial_cdf(int(trials * p), trials, p) <= alpha)) - 1


def upper_bound(successes: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the success probability at confidence level 1 - `alpha`."""
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if binomial_cdf(successes, trials, mid)[-1] > alpha
            else (low, mid)
        )
    return high
