"""Autoregressive forecasts for series whose deviations from trend are autocorrelated.

Candidates are ARIMA(p, 0, 0) with a linear trend and up to three lags (transient shocks), and ARIMA(p, 1, 0) with
up to two lags (permanent shocks). Each is evaluated on the counts under several Box-Cox transforms.
All are fitted by least squares and scored on the same years, so their AICc values are comparable.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.models.batched import (
    INSUFFICIENT_POINTS,
    solve_per_series,
    weighted_least_squares,
)
from casecast.models.line import OK
from casecast.operators.series import collect_weighted_points
from casecast.schemas import TARGET_YEAR


class ModelSpec(NamedTuple):
    """ARIMA model specification. In a differenced model, the trend is a constant drift."""

    differences: int
    ar_order: int
    has_trend: bool

    @property
    def n_coefficients(self) -> int:
        return self.ar_order + self.has_trend + 1 - self.differences


MIN_POINTS = 2
LAGS = 3
LINEAR_BASELINE = ModelSpec(differences=0, ar_order=0, has_trend=True)
CANDIDATES = (
    *(ModelSpec(0, order, True) for order in range(LAGS + 1)),
    *(
        ModelSpec(1, order, has_trend)
        for order in range(LAGS)
        for has_trend in (False, True)
    ),
)

# Box-Cox powers. Roots stabilise variance that grows with the counts, without compounding growth as logarithms would.
POWERS = (1.0, 0.5, 0.25)

# A model with a characteristic root of at least this magnitude is treated as unstable: its shocks decay too slowly.
MAX_ROOT = 0.98

RESULT_SCHEMA = """
    power double, differences int, ar_order int, has_trend boolean, aicc double,
    predicted_cases double, std_error double
"""


def _box_cox(cases: np.ndarray, power: float) -> np.ndarray:
    return ((cases + 1) ** power - 1) / power


def _inverse_box_cox(values: np.ndarray, power: float) -> np.ndarray:
    """Invert ``_box_cox``, clipping negative counts to 0."""
    return (np.maximum(values, 0) * power + 1) ** (1 / power) - 1


def _interpolate(
    years: np.ndarray, values: np.ndarray, target_years: np.ndarray
) -> np.ndarray:
    """Return each series' values at ``target_years``, interpolating linearly across gaps."""
    shift = np.arange(len(years))[:, None] * (np.ptp(years) + 1)
    return np.interp(
        np.maximum(target_years, years[:, :1]) + shift,
        (years + shift).ravel(),
        values.ravel(),
    )


def _fit(
    candidate: ModelSpec,
    regressors: np.ndarray,
    values: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a candidate and return its coefficients for all regressors (constant, time, lags) and a stability flag."""
    constant, time, lags = np.split(np.eye(2 + LAGS), [1, 2])
    order = candidate.ar_order
    n_trends = int(candidate.has_trend)
    if candidate.differences:
        fixed = lags[0]
        free = np.vstack([constant[:n_trends], lags[:order] - lags[1 : order + 1]])
    else:
        fixed = np.zeros(2 + LAGS)
        free = np.vstack([constant, time[:n_trends], lags[:order]])
    estimates = weighted_least_squares(
        regressors @ free.T, values - regressors @ fixed, weights
    )
    companion = np.tile(np.eye(order, k=-1), (len(values), 1, 1))
    companion[:, :1] = estimates[:, None, len(free) - order :]
    return fixed + estimates @ free, (
        np.abs(np.linalg.eigvals(companion)) < MAX_ROOT
    ).all(axis=1)


def _forecast_ahead(
    coefficients: np.ndarray, recent: np.ndarray, horizon: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forecast ``horizon`` years ahead and its variance as a multiple of the one-step variance.

    The transition matrix advances the state by one year. Exponentiation by squaring keeps long horizons cheap.
    """
    identity = np.eye(2 + LAGS)
    constant, time, lags = np.split(identity, [1, 2])
    transition = np.tile(
        np.vstack([constant, time + constant, lags[:1], lags[:-1]]), (len(recent), 1, 1)
    )
    transition[:, 2] = coefficients
    state = np.column_stack([np.ones((len(recent), 2)), recent])[..., None]
    state_cov = np.zeros_like(identity)
    noise_cov = np.diag(lags[0])
    for bit in range(int(horizon.max()).bit_length()):
        is_bit_set = horizon[:, None, None] // 2**bit % 2 == 1
        state = np.where(is_bit_set, transition @ state, state)
        state_cov = np.where(
            is_bit_set, transition @ state_cov @ transition.mT + noise_cov, state_cov
        )
        transition, noise_cov = (
            transition @ transition,
            transition @ noise_cov @ transition.mT + noise_cov,
        )
    return state[:, 2, 0], state_cov[:, 2, 2]


def _evaluate_candidates(
    time: np.ndarray,
    cases: np.ndarray,
    weights: np.ndarray,
    horizon: np.ndarray,
    power: float,
) -> Iterator[dict]:
    """Yield each candidate's results for one Box-Cox power. ``time`` is in years from each series' last point."""
    level = _box_cox(cases, power).mean(axis=1)
    values = _box_cox(cases, power) - level[:, None]
    lagged = [_interpolate(time, values, time - lag) for lag in range(1, LAGS + 1)]
    regressors = np.stack([np.ones_like(time), time, *lagged], axis=2)
    recent = _interpolate(time, values, time[:, -1:] - np.arange(LAGS))

    is_scored = (np.diff(time, prepend=-np.inf) == 1) & (time - time[:, :1] >= LAGS)
    n = np.where(is_scored.any(axis=1), is_scored.sum(axis=1), np.nan)
    # The Box-Cox Jacobian makes AICc comparable across powers. It also scales the rounding variance of integer
    # counts (1/12) into a floor on the SSE, so the simplest model is selected among perfect fits.
    jacobian = (cases + 1) ** (power - 1)
    jacobian_term = -2 * (is_scored * np.log(jacobian)).sum(axis=1)
    min_sse = (is_scored * jacobian**2).sum(axis=1) / 12

    for candidate in CANDIDATES:
        coefficients, is_stable = _fit(
            candidate,
            regressors,
            values,
            weights * (is_scored | (candidate == LINEAR_BASELINE)),
        )
        residuals = values - np.einsum("spr,sr->sp", regressors, coefficients)
        sse = np.maximum((is_scored * residuals**2).sum(axis=1), min_sse)
        forecast, variance_factor = _forecast_ahead(
            coefficients * is_stable[:, None], recent, horizon
        )
        predicted = _inverse_box_cox(level + forecast, power)
        k = candidate.n_coefficients
        dof = np.where(is_stable & (n > k + 2), n - k, np.nan)
        yield candidate._asdict() | {
            "power": power,
            "aicc": n * np.log(sse / n) + jacobian_term + 2 * (k + 1) * n / (dof - 2),
            "predicted_cases": predicted,
            "std_error": np.sqrt(variance_factor * sse / dof)
            * (predicted + 1) ** (1 - power),
            "worst_error": np.abs(residuals).max(axis=1),
        }


def _solve(
    years: np.ndarray, cases: np.ndarray, weights: np.ndarray, year: int
) -> dict[str, np.ndarray]:
    """Select the lowest-AICc model, or the linear baseline (index 0) if it fits exactly or no model can be scored."""
    time = years - years[:, -1:]
    horizon = year - years[:, -1]
    series_ids = np.arange(len(cases))
    trials = [
        trial
        for power in POWERS
        for trial in _evaluate_candidates(time, cases, weights, horizon, power)
    ]
    results = {
        name: np.array([np.broadcast_to(trial[name], len(cases)) for trial in trials])
        for name in trials[0]
    }
    best = np.where(
        results["worst_error"][0] < 0.5,
        0,
        np.nan_to_num(results["aicc"], nan=np.inf).argmin(axis=0),
    )
    return {name: values[best, series_ids] for name, values in results.items()}


def forecast_autoregressive(
    points: DataFrame, year: int = TARGET_YEAR, doubt_slips: bool = True
) -> DataFrame:
    """Return each series' ``status`` and, given at least two counts before ``year``, its best stable model's forecast.

    All counts before ``year`` are used; ``doubt_slips`` downweights suspected digit errors. ``std_error`` covers future
    shocks but not coefficient uncertainty. A series with too few consecutive years to score any candidate falls back
    to the linear baseline, with null ``aicc`` and ``std_error``.
    """
    status = F.when(F.col("n_points") < MIN_POINTS, INSUFFICIENT_POINTS).otherwise(OK)
    series = collect_weighted_points(points, doubt_slips, before_yr=year).withColumn(
        "status", status
    )
    return solve_per_series(
        series, partial(_solve, year=year), RESULT_SCHEMA, MIN_POINTS
    )
