"""Least-squares linear regression of ``cases`` on ``yr``, and error metrics.

A fitted line is a struct of ``slope`` and ``intercept``. If all points share one year, it is constant at
their mean; with no points, both fields are null. Sums are accumulated as central moments for numerical
stability, because years are large values with a small spread.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def _line_struct(slope: Column, mean_yr: Column, mean_cases: Column) -> Column:
    return F.struct(
        slope.alias("slope"), (mean_cases - slope * mean_yr).alias("intercept")
    )


def _coordinates(where: Column | None) -> tuple[Column, Column]:
    """Return ``yr`` and ``cases`` as doubles, or two nulls unless both are non-null and ``where`` is satisfied."""
    is_included = F.col("yr").isNotNull() & F.col("cases").isNotNull()
    if where is not None:
        is_included &= where
    return F.when(is_included, F.col("yr").cast("double")), F.when(
        is_included, F.col("cases").cast("double")
    )


def fit_line(where: Column | None = None) -> Column:
    """Fit a line to a group's rows that have non-null ``yr`` and ``cases`` and satisfy ``where``.

    This aggregate supports partial aggregation before the shuffle and can be kept as streaming state.
    """
    yr, cases = _coordinates(where)
    # Merging partial aggregates can leave a tiny non-zero variance for constant data, so compare min and max.
    has_variance = (F.min(yr) < F.max(yr)) & (F.min(cases) < F.max(cases))
    slope = F.when(has_variance, F.regr_slope(cases, yr)).when(~has_variance, 0.0)
    return _line_struct(slope, F.avg(yr), F.avg(cases))


def fitted_value_over(window: WindowSpec, where: Column | None = None) -> Column:
    """Fit a line to the window's rows that satisfy ``where`` and evaluate it at the current row's year.

    Spark recomputes a window expression at each use, so assign the result to a column before reusing it.
    """
    yr, cases = _coordinates(where)
    slope = F.coalesce(F.regr_slope(cases, yr).over(window), F.lit(0.0))
    return F.avg(cases).over(window) + slope * (F.col("yr") - F.avg(yr).over(window))


def moments_over(window: WindowSpec) -> Column:
    """Return a struct of ``n``, ``mean_yr``, ``mean_cases``, ``yr_variance`` and ``slope`` over a window.

    ``slope`` is null for fewer than two points.
    """
    moments = {
        "n": F.count("*"),
        "mean_yr": F.avg("yr"),
        "mean_cases": F.avg("cases"),
        "yr_variance": F.var_pop("yr"),
        "slope": F.regr_slope("cases", "yr"),
    }
    return F.struct(
        *(moment.over(window).alias(name) for name, moment in moments.items())
    )


def extrapolate(moments: Column, yr: Column | int) -> Column:
    """Evaluate the line defined by ``moments`` at the given year."""
    return moments.mean_cases + moments.slope * (yr - moments.mean_yr)


def prediction_variance_factor(moments: Column, yr: Column | int) -> Column:
    """Return the prediction variance for a new observation at ``yr`` as a multiple of the error variance."""
    return 1 + F.try_divide(
        1 + F.try_divide((yr - moments.mean_yr) ** 2, moments.yr_variance), moments.n
    )


def fit_line_from_summaries(summaries: Column) -> Column:
    """Fit a line to an array of yearly summaries with the fields ``yr``, ``n_cases`` and ``mean_cases``.

    The result is equivalent to fitting the underlying rows, regardless of their number.
    """

    def merge(acc: Column, summary: Column) -> Column:
        weight = acc.weight + summary.n_cases
        weight_ratio = summary.n_cases / weight
        dx = summary.yr - acc.x
        dy = summary.mean_cases - acc.y
        return F.struct(
            weight.alias("weight"),
            (acc.x + weight_ratio * dx).alias("x"),
            (acc.y + weight_ratio * dy).alias("y"),
            (acc.xx + acc.weight * weight_ratio * dx * dx).alias("xx"),
            (acc.xy + acc.weight * weight_ratio * dx * dy).alias("xy"),
        )

    def finish(acc: Column) -> Column:
        return _line_struct(
            F.when(acc.xx > 0, acc.xy / acc.xx).when(acc.weight > 0, 0.0), acc.x, acc.y
        )

    initial_value = F.struct(
        *(F.lit(0.0).alias(name) for name in ("weight", "x", "y", "xx", "xy"))
    )
    return F.aggregate(summaries, initial_value, merge, finish)


def predict_at_year(line: Column, yr: Column | int) -> Column:
    """Evaluate the fitted line at the given year."""
    return line.intercept + line.slope * yr


def root_mean_square(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error, ignoring nulls."""
    return F.sqrt(F.avg(error * error))


def error_metrics(error: Column) -> list[Column]:
    """Return aggregate expressions for ``bias`` (mean error), ``mae`` (mean absolute error) and ``rmse``."""
    return [
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        root_mean_square(error).alias("rmse"),
    ]


def r_squared(error: Column, actual: Column) -> Column:
    """Return an aggregate expression for R-squared, which is null if the actual values are constant."""
    return F.when(
        F.min(actual) < F.max(actual), 1 - F.avg(error * error) / F.var_pop(actual)
    )
