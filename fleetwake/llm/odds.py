"""Binomial lower bound on the number of MinHash values that agree for a true match."""

from math import comb


def binomial_lower_bound(trials: int, p: float, max_tail_prob: float) -> int:
    """Return the largest k <= trials with P(X < k) <= max_tail_prob, X ~ Binomial(trials, p)."""
    tail_prob = 0.0
    for k in range(trials):
        tail_prob += comb(trials, k) * p**k * (1 - p) ** (trials - k)
        if tail_prob > max_tail_prob:
            return k
    return trials
