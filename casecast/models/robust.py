"""Per-series Huber regression, robust to outliers such as digit errors and placeholder values."""

import numpy as np
from pyspark.sql import DataFrame

from casecast.functions.numbers import at_least_zero
from casecast.functions.regression import predict_at_year
from casecast.models.batched import solve_per_series, weighted_least_squares
from casecast.models.line import own_line
from casecast.operators.series import collect_series_points
from casecast.schemas import TARGET_YEAR

# Multipliers for an outlier's reweighted curvature. 1 gives an IRLS step, which always descends but can be slow;
# near 0 gives a Newton step, which reaches the minimum once the inliers are correctly identified.
OUTLIER_CURVATURES = (1.0, 1e-2, 1e-9)


def _huber_loss(residuals: np.ndarray, delta: np.ndarray) -> np.ndarray:
    clipped = np.minimum(np.abs(residuals), delta)
    return (clipped * (np.abs(residuals) - clipped / 2)).sum(axis=1)


def _fit_huber(years: np.ndarray, cases: np.ndarray) -> dict[str, np.ndarray]:
    mean_year = years.mean(axis=1)
    design = np.stack([np.ones_like(years), years - mean_year[:, None]], axis=2)
    coefs = weighted_least_squares(design, cases, np.ones_like(cases), ridge=0)
    residuals = cases - np.einsum("spr,sr->sp", design, coefs)
    delta = np.maximum(2 * np.median(np.abs(residuals), axis=1, keepdims=True), 1)
    loss = _huber_loss(residuals, delta)

    active = np.arange(len(cases))
    while active.size:
        previous_loss = loss[active]
        for outlier_curvature in OUTLIER_CURVATURES:
            resid = residuals[active]
            threshold = delta[active]
            curvature = np.where(
                np.abs(resid) <= threshold,
                1,
                outlier_curvature * threshold / np.maximum(np.abs(resid), threshold),
            )
            step = weighted_least_squares(
                design[active],
                np.clip(resid, -threshold, threshold) / curvature,
                curvature,
            )
            resid = resid - np.einsum("spr,sr->sp", design[active], step)
            candidate_loss = _huber_loss(resid, threshold)
            improved = candidate_loss < loss[active]
            coefs[active[improved]] += step[improved]
            residuals[active[improved]], loss[active[improved]] = (
                resid[improved],
                candidate_loss[improved],
            )
        active = active[loss[active] < previous_loss * (1 - 1e-14)]
    return {
        "delta": delta[:, 0],
        "loss": loss,
        "slope": coefs[:, 1],
        "intercept": coefs[:, 0] - coefs[:, 1] * mean_year,
    }


def fit_robust_lines(points: DataFrame, year: int = TARGET_YEAR) -> DataFrame:
    """Fit a line minimizing the Huber ``loss`` and forecast ``year`` for each series with at least five points.

    The loss is quadratic for residuals up to ``delta`` and linear beyond. ``delta`` is twice the median absolute
    residual of the least-squares fit, with a minimum of 1.
    """
    models = solve_per_series(
        collect_series_points(points, at_least=5),
        _fit_huber,
        "delta double, loss double, slope double, intercept double",
    )
    return models.withColumn(
        "predicted_cases", at_least_zero(predict_at_year(own_line(), year))
    )
