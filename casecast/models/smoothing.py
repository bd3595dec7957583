"""Holt's linear exponential smoothing for series that may have missing years."""

from collections.abc import Sequence
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from casecast.models.batched import solve_per_series
from casecast.models.selection import TIE_TOLERANCE
from casecast.operators.series import collect_series_points
from casecast.schemas import TARGET_YEAR

RESULT_SCHEMA = "alpha double, beta double, rmse double, predicted_cases double"


def _fit_holt(
    years: np.ndarray, cases: np.ndarray, year: int, weights: Sequence[float]
) -> dict[str, np.ndarray]:
    """Grid search (alpha, beta) in a single pass, using state arrays of shape (parameter pairs, series)."""
    param_grid = np.array(list(product(sorted(weights), repeat=2)))
    alpha, beta = param_grid[:, :1], param_grid[:, 1:]
    level, trend, sse = cases[:, 0], 0.0, 0.0
    for gap, actual in zip(np.diff(years).T, cases[:, 1:].T, strict=True):
        expected = level + gap * trend
        error = actual - expected
        level = expected + alpha * error
        trend = trend + alpha * beta * error / gap
        sse = sse + error**2

    rmse = np.sqrt(sse / (cases.shape[1] - 1))
    predicted = np.maximum(level + trend * (year - years[:, -1]), 0)
    best_idx = (rmse <= rmse.min(axis=0) + TIE_TOLERANCE).argmax(axis=0)
    series_idx = np.arange(len(cases))
    return {
        "alpha": param_grid[best_idx, 0],
        "beta": param_grid[best_idx, 1],
        "rmse": rmse[best_idx, series_idx],
        "predicted_cases": predicted[best_idx, series_idx],
    }


def smooth(
    points: DataFrame,
    year: int = TARGET_YEAR,
    weights: Sequence[float] = (0.2, 0.5, 0.8),
) -> DataFrame:
    """Forecast each series with at least five points, using the smoothing parameters with the lowest RMSE.

    ``alpha`` is the level smoothing factor and ``beta`` is the trend smoothing factor.
    Ties are broken by the smallest (alpha, beta) pair.
    """
    return solve_per_series(
        collect_series_points(points, at_least=5),
        partial(_fit_holt, year=year, weights=weights),
        RESULT_SCHEMA,
    )
