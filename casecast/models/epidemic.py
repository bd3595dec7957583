"""Fit an epidemic curve to each series, modelled as an asymmetric Gaussian on a constant background.

    cases(t) = background + height * exp(-((t - peak) / width)**2 / 2)

Separate widths are fitted before and after the peak.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.models.batched import (
    IMPLAUSIBLE_YEARS,
    INSUFFICIENT_POINTS,
    NOT_CONVERGED,
    solve_per_series,
    weighted_least_squares,
)
from casecast.models.line import OK
from casecast.operators.series import collect_weighted_points
from casecast.schemas import SERIES_KEYS, TARGET_YEAR

MIN_POINTS = 7
MAX_HORIZON = 200
MAX_STEP = 2.0

# A fit converges when the relative loss reduction is below TOLERANCE, or no step reduces the loss up to MAX_DAMPING.
TOLERANCE = 1e-5
MAX_DAMPING = 1e6
MAX_STEPS = 500

# Epsilon added before taking square roots to keep the derivative finite at 0.
ROOT_FLOOR = 1e-6

# Parameter bounds that keep the fit plausible when only one side of the wave is observed. The peak margin and
# widths are in years; the height is a multiple of the maximum case count.
PEAK_MARGIN = 10.0
WIDTH_LIMITS = (1.0, 200.0)
MAX_HEIGHT = 10.0

# A rise or decline is significant if it exceeds this fraction of the curve's maximum and this multiple of the RMSE.
MIN_SWING = 0.1
MIN_SWING_ERRORS = 2.0

RESULTS = """
    converged boolean, first_yr int, last_yr int, background_cases double, height double, peak double,
    rise_years double, decline_years double, rmse double
"""


def _sqrt_curve_and_jacobian(
    parameters: np.ndarray, years: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the curve's square root and its Jacobian with respect to background, height, peak and log widths."""
    background, height, peak, log_rise, log_decline = parameters.T[..., None]
    rising = years < peak
    width = np.exp(np.where(rising, log_rise, log_decline))
    z = (years - peak) / width
    gaussian = np.exp(-(z**2) / 2)
    sqrt_curve = np.sqrt(background + height * gaussian + ROOT_FLOOR)
    d_log_width = height * gaussian * z**2
    partials = [
        np.ones_like(gaussian),
        gaussian,
        height * gaussian * z / width,
        d_log_width * rising,
        d_log_width * ~rising,
    ]
    return sqrt_curve, np.stack(partials, axis=2) / (2 * sqrt_curve[..., None])


def _stack_parameters(*parameters: np.ndarray | float) -> np.ndarray:
    return np.column_stack(np.broadcast_arrays(*parameters))


def _parameter_bounds(years: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    min_log_width, max_log_width = np.log(WIDTH_LIMITS)
    lower_bounds = _stack_parameters(
        0, 0, years[:, 0] - PEAK_MARGIN, min_log_width, min_log_width
    )
    return lower_bounds, _stack_parameters(
        1, MAX_HEIGHT, years[:, -1] + PEAK_MARGIN, max_log_width, max_log_width
    )


def _initial_parameters(years: np.ndarray, scaled_cases: np.ndarray) -> np.ndarray:
    """Return the initial guess: a symmetric wave that peaks at the maximum count and spans the reported years."""
    peak_year = np.take_along_axis(years, scaled_cases.argmax(axis=1)[:, None], axis=1)[
        :, 0
    ]
    background = scaled_cases.min(axis=1) / 2
    log_width = np.log(np.ptp(years, axis=1) / 3 + 1)
    return _stack_parameters(
        background,
        scaled_cases.max(axis=1) - background,
        peak_year,
        log_width,
        log_width,
    )


def _levenberg_marquardt(
    years: np.ndarray, scaled_cases: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Levenberg-Marquardt on the square-root scale, which stabilizes the variance of the counts.

    Parameters at an active bound are held fixed so that they do not stall the others. Returns the fitted
    parameters and a convergence flag for each series.
    """
    lower_bounds, upper_bounds = _parameter_bounds(years)
    parameters = np.clip(
        _initial_parameters(years, scaled_cases), lower_bounds, upper_bounds
    )
    target = np.sqrt(scaled_cases + ROOT_FLOOR)
    damping = np.full(len(scaled_cases), 0.1)
    converged = np.zeros(len(scaled_cases), bool)
    for _ in range(MAX_STEPS):
        active = np.flatnonzero(~converged)
        if not active.size:
            break
        current = parameters[active]
        lower = lower_bounds[active]
        upper = upper_bounds[active]
        active_weights = weights[active]
        sqrt_curve, jacobian = _sqrt_curve_and_jacobian(current, years[active])
        residuals = target[active] - sqrt_curve
        is_free = np.where(
            np.einsum("spr,sp->sr", jacobian, active_weights * residuals) < 0,
            current > lower,
            current < upper,
        )
        step = weighted_least_squares(
            jacobian * is_free[:, None], residuals, active_weights, damping[active]
        )
        candidate = np.clip(current + np.clip(step, -MAX_STEP, MAX_STEP), lower, upper)
        loss = (active_weights * residuals**2).sum(axis=1)
        gain = loss - (
            active_weights
            * (target[active] - _sqrt_curve_and_jacobian(candidate, years[active])[0])
            ** 2
        ).sum(axis=1)
        parameters[active[gain > 0]] = candidate[gain > 0]
        damping[active] = np.maximum(
            damping[active] * np.where(gain > 0, 1 / 3, 4), 1e-9
        )
        converged[active] = np.where(
            gain > 0,
            gain < TOLERANCE * (loss + ROOT_FLOOR),
            damping[active] > MAX_DAMPING,
        )
    return parameters, converged


def _solve(
    years: np.ndarray, cases: np.ndarray, weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Fit a batch of series, scaling each by its maximum so that the same bounds and step sizes apply to all."""
    scale = np.maximum(cases.max(axis=1), 1)
    scaled_cases = cases / scale[:, None]
    first_yr, last_yr = years[:, 0], years[:, -1]
    parameters, converged = _levenberg_marquardt(years, scaled_cases, weights)
    background, height, peak, log_rise, log_decline = parameters.T
    # The decline cannot be estimated from less than two years past the peak, so assume a symmetric wave.
    log_decline = np.where(last_yr - peak < 2, log_rise, log_decline)
    sqrt_curve, _ = _sqrt_curve_and_jacobian(
        _stack_parameters(background, height, peak, log_rise, log_decline), years
    )
    return {
        "converged": converged,
        "first_yr": first_yr,
        "last_yr": last_yr,
        "background_cases": background * scale,
        "height": height * scale,
        "peak": peak,
        "rise_years": np.exp(log_rise),
        "decline_years": np.exp(log_decline),
        "rmse": scale
        * np.sqrt(((scaled_cases + ROOT_FLOOR - sqrt_curve**2) ** 2).mean(axis=1)),
    }


def _curve(yr: Column) -> Column:
    peak = F.col("peak")
    width = F.when(yr < peak, F.col("rise_years")).otherwise(F.col("decline_years"))
    return F.col("background_cases") + F.col("height") * F.exp(
        -(((yr - peak) / width) ** 2) / 2
    )


def _phase() -> Column:
    """Classify the wave as peaked, rising, declining or flat over the reported years."""
    first_yr = F.col("first_yr")
    last_yr = F.col("last_yr")
    curve_max = _curve(F.least(F.greatest("peak", first_yr), last_yr))
    threshold = F.greatest(MIN_SWING * curve_max, MIN_SWING_ERRORS * F.col("rmse"))
    has_rise = curve_max - _curve(first_yr) > threshold
    has_decline = curve_max - _curve(last_yr) > threshold
    return (
        F.when(has_rise & has_decline, "peaked")
        .when(has_rise, "rising")
        .when(has_decline, "declining")
        .otherwise("flat")
    )


def fit_waves(
    points: DataFrame, year: int = TARGET_YEAR, doubt_slips: bool = True
) -> DataFrame:
    """Return each series' ``status`` and, given enough points, its fitted wave, peak and forecast up to ``year``.

    All counts are used; ``doubt_slips`` downweights suspected digit errors. ``phase`` indicates how reliable the
    peak is: observed if ``peaked``, extrapolated from one side if ``rising`` or ``declining``, and null if
    ``flat``. ``course`` holds the forecast for every year after the last report; it is null if the horizon
    exceeds ``MAX_HORIZON``.
    """
    has_fit = F.col("n_points") >= MIN_POINTS
    horizon = year - F.col("last_yr").cast("long")
    status = (
        F.when(~has_fit, INSUFFICIENT_POINTS)
        .when(F.abs(horizon) > MAX_HORIZON, IMPLAUSIBLE_YEARS)
        .when(F.col("converged"), OK)
        .otherwise(NOT_CONVERGED)
    )
    waves = solve_per_series(
        collect_weighted_points(points, doubt_slips), _solve, RESULTS, MIN_POINTS
    )
    has_peak = F.col("phase") != "flat"
    forecast_years = F.when(horizon <= 0, F.array()).when(
        horizon <= MAX_HORIZON, F.sequence(F.col("last_yr") + 1, F.lit(year))
    )
    return waves.withColumn("phase", F.when(has_fit, _phase())).select(
        *SERIES_KEYS,
        status.alias("status"),
        "n_points",
        "n_slips",
        "n_unused",
        "last_yr",
        "phase",
        F.when(has_peak, F.col("peak")).alias("peak_yr"),
        F.when(has_peak, _curve(F.col("peak"))).alias("peak_cases"),
        "background_cases",
        "rise_years",
        "decline_years",
        "rmse",
        F.transform(forecast_years, _curve).alias("course"),
        _curve(F.lit(year)).alias("predicted_cases"),
    )
