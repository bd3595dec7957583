"""Piecewise linear regression with one breakpoint per series."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casecast.functions.numbers import at_least_zero
from casecast.functions.regression import (
    prediction_variance_factor,
    extrapolate,
    moments_over,
)
from casecast.operators.series import preceding_points_window, series_window
from casecast.schemas import SERIES_KEYS, TARGET_YEAR


def _squared_recursive_residual(moments: Column) -> Column:
    """Return the increase in SSE from adding the current point to the fit summarised by ``moments``.

    Summing these squared recursive residuals (Brown, Durbin and Evans, 1975) scores every breakpoint in one pass.
    It also avoids the catastrophic cancellation of subtracting large sums when a line fits perfectly.
    """
    error = F.col("cases") - extrapolate(moments, F.col("yr"))
    return F.coalesce(
        error**2 / prediction_variance_factor(moments, F.col("yr")), F.lit(0.0)
    )


def _score_breakpoints(points: DataFrame) -> DataFrame:
    """Add the ``before`` and ``after`` moments and the combined ``rmse`` for a breakpoint just before each point."""
    desc_window = series_window().orderBy(F.desc("yr"))
    later_window, current_and_later_window = (
        desc_window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    sse = F.col("before_squares") + F.col("after_squares")
    return (
        points.withColumn("before", moments_over(preceding_points_window()))
        .withColumn(
            "before_squares",
            F.sum(_squared_recursive_residual(F.col("before"))).over(
                preceding_points_window()
            ),
        )
        .withColumn("later", moments_over(later_window))
        .withColumn(
            "after_squares",
            F.sum(_squared_recursive_residual(F.col("later"))).over(
                current_and_later_window
            ),
        )
        .withColumn("after", F.lead("later").over(desc_window))
        .withColumn("rmse", F.sqrt(sse / (F.col("before.n") + F.col("after.n"))))
    )


def find_breaks(
    points: DataFrame,
    year: int = TARGET_YEAR,
    min_side: int = 5,
    tolerance: float = 0.01,
) -> DataFrame:
    """Find each series' earliest break within ``tolerance`` of the best RMSE and forecast from the second segment."""
    results = {
        "break_yr": F.col("yr"),
        "slope_before": F.col("before.slope"),
        "slope_after": F.col("after.slope"),
        "rmse": F.col("rmse"),
        "predicted_cases": at_least_zero(extrapolate(F.col("after"), year)),
    }
    return (
        _score_breakpoints(points)
        .filter((F.col("before.n") >= min_side) & (F.col("after.n") >= min_side))
        .withColumn("least", F.min("rmse").over(series_window()))
        .filter(F.col("rmse") <= F.col("least") + tolerance)
        .groupBy(*SERIES_KEYS)
        .agg(*(F.min_by(value, "yr").alias(name) for name, value in results.items()))
    )
