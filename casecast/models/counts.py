"""Poisson regression with a constant annual growth rate per series. Forecasts are always non-negative."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.models.batched import solve_per_series
from casecast.operators.series import collect_series_points
from casecast.schemas import TARGET_YEAR

# Upper bound on the absolute log growth rate of any series of 32-bit counts with at least two positive values.
MAX_RATE = 64.0
BISECTION_STEPS = 60

RESULT_SCHEMA = "n_points bigint, growth_pct double, predicted_cases double"


def _solve(years: np.ndarray, cases: np.ndarray, year: int) -> dict[str, np.ndarray]:
    """Find the maximum-likelihood rate, at which fitted and observed cases have the same total and mean year.

    The fitted mean year increases monotonically with the rate, so bisection is guaranteed to converge.
    """
    peak_year = np.take_along_axis(years, cases.argmax(axis=1)[:, None], axis=1)
    time = years - peak_year
    total = cases.sum(axis=1, keepdims=True)
    centred_time = time - (time * cases).sum(axis=1, keepdims=True) / total

    rate = np.zeros_like(total)
    for step in range(1, BISECTION_STEPS + 1):
        max_exponent = (rate * time).max(axis=1, keepdims=True)
        weights = np.exp(rate * time - max_exponent)
        rate -= (
            np.sign((weights * centred_time).sum(axis=1, keepdims=True))
            * MAX_RATE
            / 2**step
        )

    with np.errstate(over="ignore"):
        predicted = (
            total
            * np.exp(rate * (year - peak_year) - max_exponent)
            / weights.sum(axis=1, keepdims=True)
        )
    return {
        "n_points": np.full(len(cases), cases.shape[1]),
        "growth_pct": 100 * np.expm1(rate[:, 0]),
        "predicted_cases": predicted[:, 0],
    }


def fit_growth_rates(points: DataFrame, year: int = TARGET_YEAR) -> DataFrame:
    """Return each series' maximum-likelihood annual growth rate, in percent, and its forecast.

    Negative placeholder values are filtered out. A series needs at least five points, two of them positive;
    with fewer, the likelihood may have no maximum.
    """
    series = collect_series_points(points.filter(F.col("cases") >= 0), at_least=5)
    estimable = series.filter(F.size(F.array_remove("points.cases", 0)) >= 2)
    return solve_per_series(estimable, partial(_solve, year=year), RESULT_SCHEMA)
