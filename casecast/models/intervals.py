"""Prediction intervals for the linear model, with coverage backtests and surge detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.functions.numbers import at_least_zero, percent_of
from casecast.functions.regression import (
    prediction_variance_factor,
    extrapolate,
    fit_line,
    predict_at_year,
    moments_over,
)
from casecast.functions.student_t import critical_value
from casecast.models.line import with_residuals
from casecast.operators.ordering import exact_quantile
from casecast.operators.series import preceding_points_window, series_window
from casecast.schemas import (
    LAST_REPORTED_YEAR,
    SERIES_KEYS,
    SERIES_YEAR_KEYS,
    TARGET_YEAR,
)
from casecast.sources.files import materialize

# Counts are integers, so even a perfect fit can be off by this much.
ROUNDING_TOLERANCE = 0.5


def _standard_errors(points: DataFrame, year: int) -> DataFrame:
    """Return the point forecast ``centre`` and its ``std_error`` for each series with at least three points."""
    n = F.col("n_points")
    return (
        with_residuals(points)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("n_points"),
            predict_at_year(fit_line(), year).alias("centre"),
            F.sum(F.col("residual") ** 2).alias("squares"),
            F.try_divide((year - F.avg("yr")) ** 2, F.regr_sxx("cases", "yr")).alias(
                "remoteness"
            ),
        )
        .filter(n >= 3)
        .withColumn(
            "std_error",
            F.sqrt(F.try_divide("squares", n - 2) * (1 + 1 / n + F.col("remoteness"))),
        )
    )


def _interval_bounds(margin: Column) -> list[Column]:
    centre = F.col("centre")
    return [
        at_least_zero(centre - margin).alias("low_cases"),
        at_least_zero(centre + margin).alias("high_cases"),
    ]


def prediction_intervals(
    points: DataFrame, year: int = TARGET_YEAR, level: float = 0.95
) -> DataFrame:
    """Return the forecast, standard error and Student's t prediction interval per series with at least three points."""
    margin = critical_value(level, F.col("n_points") - 2) * F.col("std_error")
    predicted = at_least_zero(F.col("centre")).alias("predicted_cases")
    return _standard_errors(points, year).select(
        *SERIES_KEYS, "n_points", predicted, "std_error", *_interval_bounds(margin)
    )


def calibrated_intervals(
    points: DataFrame,
    year: int = TARGET_YEAR,
    level: float = 0.95,
    last_yr: int = LAST_REPORTED_YEAR,
) -> DataFrame:
    """Return the forecast and a backtest-calibrated interval for each series with at least three points.

    Student's t intervals are too narrow for nonlinear trends, so each model is first backtested on ``last_yr`` at
    a horizon of ``year - last_yr``. As in conformal prediction, ``width_factor`` is the ``level`` quantile of the
    absolute backtest errors scaled by their standard errors; it is null if no series could be backtested.
    """
    points = materialize(points, "points")
    error_scale = F.col("std_error") + ROUNDING_TOLERANCE
    actuals = points.filter((F.col("yr") == last_yr) & (F.col("cases") >= 0))
    backtests = _standard_errors(
        points.filter(F.col("yr") <= 2 * last_yr - year), last_yr
    ).join(actuals, list(SERIES_KEYS))
    scaled_errors = backtests.select(
        (F.abs(F.col("cases") - F.col("centre")) / error_scale).alias("miss")
    )
    factor = F.col("width_factor")
    return (
        _standard_errors(points, year)
        .withColumn(
            "width_factor",
            exact_quantile(scaled_errors, "miss", level, "width_factor").scalar(),
        )
        .select(
            *SERIES_KEYS,
            at_least_zero(F.col("centre")).alias("predicted_cases"),
            *_interval_bounds(factor * error_scale),
            factor
        )
    )


def with_backtest_intervals(
    points: DataFrame, level: float, min_train: int
) -> DataFrame:
    """Add expanding-window intervals, ``expected`` +/- ``margin``, dropping each series' first ``min_train`` points."""
    moments, yr = F.col("past"), F.col("yr")
    history_stats = {
        "past": moments_over(preceding_points_window()),
        "variance": F.var_pop("cases").over(preceding_points_window()),
    }
    sse = moments.n * at_least_zero(
        F.col("variance") - moments.slope**2 * moments.yr_variance
    )
    std_error = F.sqrt(
        F.try_divide(sse, moments.n - 2) * prediction_variance_factor(moments, yr)
    )
    margin = critical_value(level, moments.n - 2) * std_error + ROUNDING_TOLERANCE
    return (
        points.withColumns(history_stats)
        .filter(moments.n >= min_train)
        .select(
            *points.columns,
            extrapolate(moments, yr).alias("expected"),
            margin.alias("margin")
        )
    )


def interval_coverage(
    points: DataFrame, level: float = 0.95, min_train: int = 5
) -> DataFrame:
    """Return each year's backtest interval coverage and the number of points below and above their intervals.

    With linear trends and independent errors, ``coverage_pct`` is close to the nominal level.
    """
    error = F.col("cases") - F.col("expected")
    margin = F.col("margin")
    return (
        with_backtest_intervals(points, level, min_train)
        .groupBy("yr")
        .agg(
            F.count("*").alias("n_tests"),
            F.count_if(error < -margin).alias("n_below"),
            F.count_if(error > margin).alias("n_above"),
            percent_of(F.count_if(F.abs(error) <= margin), F.count("*")).alias(
                "coverage_pct"
            ),
        )
    )


def find_surges(
    points: DataFrame, level: float = 0.99, n_baseline: int = 7, min_excess: int = 5
) -> DataFrame:
    """Find series whose latest count exceeds the prediction interval from the previous ``n_baseline`` points.

    The count must also exceed the expected value by more than ``min_excess``; otherwise the first case in a
    low-incidence series would trigger an alert. Negative placeholders are excluded.
    """
    recency_rank = F.row_number().over(series_window().orderBy(F.desc("yr"))) - 1
    recent_points = (
        points.filter(F.col("cases") >= 0)
        .withColumn("age", recency_rank)
        .filter(F.col("age") <= n_baseline)
    )
    expected = at_least_zero(F.col("expected"))
    threshold = expected + F.greatest("margin", F.lit(min_excess + ROUNDING_TOLERANCE))
    return (
        with_backtest_intervals(recent_points, level, min_train=n_baseline)
        .select(
            *SERIES_YEAR_KEYS,
            "cases",
            expected.alias("expected_cases"),
            threshold.alias("alert_limit")
        )
        .filter(F.col("cases") > F.col("alert_limit"))
    )
