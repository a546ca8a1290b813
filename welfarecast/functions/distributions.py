"""Upper tail probabilities for test statistics (scalars on the Spark driver).

Degrees of freedom are whole numbers here, for which the tails are finite sums.
"""

from __future__ import annotations

import math


def normal_two_sided(z: float) -> float:
    """Two-sided p-value of a standard normal statistic."""
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_upper(stat: float, df: int) -> float:
    """P(X > stat) for a chi-squared X; NaN without a statistic or degrees of freedom.

    The tail of df degrees is that of df - 2 degrees plus one term, starting from
    exp(-stat / 2) for two degrees and from a normal tail for one.
    """
    if stat is None or math.isnan(stat) or df < 1:
        return float("nan")
    if stat <= 0:
        return 1.0
    half = stat / 2.0
    tail = math.erfc(math.sqrt(half)) if df % 2 else math.exp(-half)
    for below in range(1 if df % 2 else 2, int(df), 2):
        tail += math.exp(below / 2 * math.log(half) - half - math.lgamma(below / 2 + 1))
    return min(1.0, tail)


def t_two_sided(t: float, df: int) -> float:
    """Two-sided p-value of Student's t; NaN without a statistic or degrees of freedom.

    With the angle whose tangent is t / sqrt(df), the probability of smaller values is a
    sum of powers of its cosine.
    """
    if t is None or math.isnan(t) or df < 1:
        return float("nan")
    angle = math.atan2(abs(t), math.sqrt(df))
    sine, square = math.sin(angle), math.cos(angle) ** 2
    odd = int(df) % 2
    term, total = (math.cos(angle) if odd else 1.0), 0.0
    for power in range(1 + odd, int(df), 2):
        total += term
        term *= square * power / (power + 1)
    inside = 2 / math.pi * (angle + sine * total) if odd else sine * total
    return min(1.0, max(0.0, 1.0 - inside))
