"""Build one table per dashboard panel from the forecast and history tables."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casecast.functions.places import country_code
from casecast.operators import panels
from casecast.operators.cleaning import (
    prepare_display_forecasts,
    prepare_display_history,
)
from casecast.schemas import TARGET_YEAR
from casecast.sources import files
from casecast.sources.stores import read_forecasts, read_history
from casecast.sources.tables import SNAPSHOT, VersionLog

log = logging.getLogger(__name__)


def _materialize_with_counts(
    df: DataFrame, purpose: str, **counts: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize ``df`` to a scratch table, collecting ``n_rows`` and any extra counts during the write."""
    observation = Observation()
    metrics = (count.alias(name) for name, count in counts.items())
    return (
        files.materialize(
            df.observe(observation, F.count("*").alias("n_rows"), *metrics), purpose
        ),
        observation.get,
    )


def _panel_builders(
    forecasts_df: DataFrame, history_df: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return panel builders for display-ready forecasts and history. Panels with no data are skipped with a warning."""
    display_df, forecast_counts = _materialize_with_counts(
        forecasts_df, "forecasts", n_mapped=F.count(country_code(F.col("code")))
    )
    if not forecast_counts["n_rows"]:
        log.warning("there are no forecasts to show, so all panels are skipped")
        return {}
    builders = {
        "headline": partial(panels.headline, display_df),
        "options": partial(panels.entity_options, display_df),
        "histogram": partial(panels.histogram, display_df),
    }
    if forecast_counts["n_mapped"]:
        builders["map"] = partial(panels.map_rows, display_df)
    else:
        log.warning("no forecast has a country code, so the map is skipped")

    top_history_df, history_counts = _materialize_with_counts(
        panels.get_top_entity_history(display_df, history_df), "history"
    )
    if not history_counts["n_rows"] and history_df.isEmpty():
        log.warning(
            "there is no history at all, so the series and the top 20 are skipped"
        )
        return builders
    builders["series"] = partial(panels.default_series, display_df, top_history_df)
    if history_counts["n_rows"]:
        builders["top20"] = partial(panels.compare_top, display_df, top_history_df)
        builders["top20_table"] = lambda: panels.comparison_table(
            panels.compare_top(display_df, top_history_df)
        )
    else:
        log.warning(
            "there is no history of the leading places, so the top 20 is skipped"
        )
    return builders


def refresh_dashboard(
    spark: SparkSession,
    forecasts_path: str,
    history_path: str,
    dashboard_path: str,
    year: int = TARGET_YEAR,
) -> None:
    """Write all panels for a target year under ``dashboard_path``.

    Each input is read once so that all panels reflect the same snapshot, and the new panels replace the old
    ones atomically. The series and top 20 panels are skipped if the history is empty.
    """
    forecasts_df = prepare_display_forecasts(
        read_forecasts(spark, forecasts_path), year
    )
    builders = _panel_builders(
        forecasts_df, prepare_display_history(read_history(spark, history_path))
    )
    with VersionLog(spark, dashboard_path).writing(
        SNAPSHOT
    ) as version_dir, ThreadPoolExecutor() as pool:

        def write_panel(name: str) -> None:
            builders[name]().write.parquet(f"{version_dir}/{name}")

        # Most panels end in a single-task stage, so write them concurrently to improve cluster utilization.
        for future in [
            pool.submit(inheritable_thread_target(spark)(write_panel), name)
            for name in builders
        ]:
            future.result()


def read_panels(spark: SparkSession, dashboard_path: str) -> dict[str, DataFrame]:
    """Read the panels from the latest completed refresh, keyed by name."""
    return {
        panel_dir.rpartition("/")[2]: spark.read.parquet(panel_dir)
        for version_dir in VersionLog(spark, dashboard_path).current()
        for panel_dir in files.glob_descending(spark, f"{version_dir}/[a-z]*")
    }
