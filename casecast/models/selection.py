"""Per-series model selection by backtesting simple forecasters on the most recent years."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.functions.numbers import at_least_zero
from casecast.functions.regression import fit_line, fitted_value_over, predict_at_year
from casecast.operators.series import with_position, series_window
from casecast.schemas import SERIES_KEYS, TARGET_YEAR

# Scores within this tolerance are treated as ties, so floating-point noise cannot affect the selection.
TIE_TOLERANCE = 1e-6


def _mean_cases(condition: Column) -> Column:
    return F.avg(F.when(condition, F.col("cases")))


def _backtest_predictions(recency_rank: Column, recent: int) -> dict[str, Column]:
    """Return a window expression per forecaster that predicts each row's year from rows with ``recency_rank >= 0``."""
    return {
        "line": fitted_value_over(series_window(), recency_rank >= 0),
        "recent_line": fitted_value_over(
            series_window(), recency_rank.between(0, recent - 1)
        ),
        "last": _mean_cases(recency_rank == 0).over(series_window()),
        "mean": _mean_cases(recency_rank >= 0).over(series_window()),
    }


def _candidate_forecasts(
    recency_rank: Column, recent: int, year: int
) -> dict[str, Column]:
    """Return an aggregate expression per forecaster, in tie-break order, that predicts ``year`` from all points."""
    return {
        "line": predict_at_year(fit_line(), year),
        "recent_line": predict_at_year(fit_line(recency_rank < recent), year),
        "last": _mean_cases(recency_rank == 0),
        "mean": F.avg("cases"),
    }


def select_models(
    points: DataFrame, year: int = TARGET_YEAR, n_test: int = 5, recent: int = 10
) -> DataFrame:
    """Select the forecaster with the lowest mean absolute error on each series' last ``n_test`` points.

    The candidates are the full linear trend, the trend of the last ``recent`` points, the last value and the
    mean. The best model is refitted on all points to forecast ``year``.
    """
    recency_rank = F.col("n_points") - F.col("position")
    test_actuals = F.when(recency_rank < n_test, F.col("cases"))
    candidates = (
        F.struct(
            F.lit(name).alias("model"),
            F.avg(F.abs(at_least_zero(F.col(name)) - test_actuals)).alias("mae"),
            forecast.alias("forecast"),
        )
        for name, forecast in _candidate_forecasts(recency_rank, recent, year).items()
    )
    best_candidates = F.filter(
        "candidates",
        lambda candidate: candidate.mae
        <= F.array_min("candidates.mae") + TIE_TOLERANCE,
    )
    return (
        with_position(points, at_least=2 * n_test)
        .withColumns(_backtest_predictions(recency_rank - n_test, recent))
        .groupBy(*SERIES_KEYS)
        .agg(F.array(*candidates).alias("candidates"))
        .withColumn("best", best_candidates[0])
        .select(
            *SERIES_KEYS,
            "best.model",
            "best.mae",
            F.col("candidates")[0].mae.alias("line_mae"),
            at_least_zero(F.col("best.forecast")).alias("predicted_cases"),
        )
    )
