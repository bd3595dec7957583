"""Run all per-series forecasters and combine them into a median ensemble."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.functions.numbers import at_least_zero
from casecast.models import (
    autoregressive,
    breaks,
    counts,
    epidemic,
    line,
    robust,
    selection,
    smoothing,
)
from casecast.schemas import SERIES_KEYS, TARGET_YEAR
from casecast.session import shuffle_partitions
from casecast.sources.files import materialize


def _forecast_naive(points: DataFrame, year: int) -> DataFrame:
    """Return the naive baseline forecast: the latest observed count, regardless of ``year``."""
    latest = at_least_zero(F.max_by("cases", "yr")).alias("predicted_cases")
    return (
        points.groupBy(*SERIES_KEYS)
        .agg(latest, F.count("*").alias("n_points"))
        .filter(F.col("n_points") >= line.MIN_ROWS)
    )


def _forecast_linear(points: DataFrame, year: int) -> DataFrame:
    return line.forecast(line.fit_lines(points), [year])


# Each forecaster takes points and a year, and returns at most one ``predicted_cases`` value per series.
FORECASTERS = {
    "last": _forecast_naive,
    "line": _forecast_linear,
    "robust": robust.fit_robust_lines,
    "growth": counts.fit_growth_rates,
    "break": breaks.find_breaks,
    "smoothed": smoothing.smooth,
    "selected": selection.select_models,
    "wave": epidemic.fit_waves,
    "autoregressive": autoregressive.forecast_autoregressive,
}


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep the rows whose ``status`` is OK, or all rows if there is no ``status`` column."""
    return (
        forecasts.filter(F.col("status") == line.OK)
        if "status" in forecasts.columns
        else forecasts
    )


def run_all_forecasters(points: DataFrame, year: int) -> DataFrame:
    """Return one row per series and ``model`` with a valid forecast. ``points`` is scanned multiple times."""
    # Forecasters with the same input reuse this shuffle. Set the partition count explicitly, or AQE would coalesce
    # partitions by data size, which is a poor proxy for their compute cost.
    by_series = points.repartition(
        shuffle_partitions(points.sparkSession), *SERIES_KEYS
    )
    forecasts = (
        filter_valid_forecasts(forecaster(by_series, year)).select(
            *SERIES_KEYS, F.lit(name).alias("model"), "predicted_cases"
        )
        for name, forecaster in FORECASTERS.items()
    )
    return reduce(DataFrame.unionByName, forecasts)


def forecast_by_consensus(points: DataFrame, year: int = TARGET_YEAR) -> DataFrame:
    """Return the median and range of each series' ``n_models`` forecasts. The median is robust to an outlier model."""
    return (
        run_all_forecasters(materialize(points, "points"), year)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("n_models"),
            F.median("predicted_cases").alias("predicted_cases"),
            F.min("predicted_cases").alias("lowest_cases"),
            F.max("predicted_cases").alias("highest_cases"),
        )
    )
