"""Approximate queries that accept a bounded error to avoid sorting or shuffling the data."""

from pyspark.sql import DataFrame, SparkSession

from casecast.operators import sketches
from casecast.operators.cleaning import filter_mappable_rows
from casecast.operators.panels import SCALE_QUANTILE
from casecast.plans.inputs import load_display_forecasts
from casecast.sources.dataset import load


def approx_map_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the map's colour scale maximum per target year, with a rank error of at most 0.001."""
    mappable_forecasts = filter_mappable_rows(
        load_display_forecasts(spark, data_dir, year=None)
    )
    return sketches.yearly_quantiles(
        mappable_forecasts,
        "predicted_cases",
        {"scale_max": SCALE_QUANTILE},
        rank_error=0.001,
    )


def approx_yearly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 0.95 quantile of reported cases per year, with a rank error of at most 0.005."""
    quantiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    return sketches.yearly_quantiles(
        load(spark, data_dir, "observations"), "cases", quantiles, rank_error=0.005
    )


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative counts of active series, for sizing model refits."""
    return sketches.count_active_series(load(spark, data_dir, "observations"))


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter series whose replayed reports make up a disproportionate share of the archive."""
    return sketches.find_heavy_hitters(load(spark, data_dir, "observations"))
