"""Quantiles of Student's t distribution as a column expression.

The formulas are 26.7.3 to 26.7.5 of Abramowitz and Stegun, Handbook of Mathematical Functions.
"""

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum degrees of freedom for exact quantiles. Above this, the asymptotic expansion is accurate to about nine digits.
EXACT_DEGREES = 100


def _central_probability(angle: float, degrees: int) -> float:
    """Return the probability that |T| is at most ``sqrt(degrees) * tan(angle)``."""
    parity = degrees % 2
    term, series_sum = math.cos(angle) ** parity, 0.0
    for power in range(parity, degrees - 1, 2):
        series_sum += term
        term *= math.cos(angle) ** 2 * (power + 1) / (power + 2)
    series_sum *= math.sin(angle)
    return (angle + series_sum) * 2 / math.pi if parity else series_sum


@cache
def exact_critical_value(level: float, degrees: int) -> float:
    """Find the critical value t such that ``P(|T| <= t) = level`` by bisection."""
    low, high = 0.0, math.pi / 2
    while high - low > 1e-15:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _central_probability(mid, degrees) < level else (low, mid)
        )
    return math.sqrt(degrees) * math.tan(low)


def critical_value(level: float, degrees: Column) -> Column:
    """Return the two-sided t critical value for the given confidence level and degrees of freedom."""
    if not 0 < level < 1:
        raise ValueError(f"level must lie between 0 and 1, not {level}")
    exact_values = F.lit(
        [exact_critical_value(level, n) for n in range(1, EXACT_DEGREES + 1)]
    )
    z = NormalDist().inv_cdf((1 + level) / 2)
    corrections = (
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    expansion = sum(
        (term * F.pow(degrees, -power) for power, term in enumerate(corrections, 1)),
        F.lit(z),
    )
    return F.when(degrees > EXACT_DEGREES, expansion).otherwise(
        F.get(exact_values, (degrees - 1).cast("int"))
    )
