"""Full and incremental forecast jobs that read the topic and write to the forecast table."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.models import line
from casecast.models.ensemble import (
    FORECASTERS,
    forecast_by_consensus,
    filter_valid_forecasts,
)
from casecast.models.holdout import HoldoutConfig, fit_and_evaluate
from casecast.operators.series import get_latest_points
from casecast.schemas import SERIES_KEYS, SERIES_YEAR_KEYS, TARGET_YEAR
from casecast.session import with_file_scan_tuning
from casecast.sources import cassandra
from casecast.sources.files import materialize
from casecast.sources.messages import decode, decode_leniently
from casecast.sources.stores import forecast_table, model_table, written_now
from casecast.sources.tables import KeyedTable
from casecast.sources.topic import open_topic
from casecast.streaming.runner import cached, start_stream

log = logging.getLogger(__name__)

MODELS = FORECASTERS | {"consensus": forecast_by_consensus}

# Relative tolerance for treating forecasts as equal, since summation order causes floating-point differences.
FORECAST_TOLERANCE = 1e-9


def _decode_reports(messages_df: DataFrame, lenient: bool = False) -> DataFrame:
    return (
        decode_leniently(messages_df)
        if lenient
        else decode(messages_df).filter("NOT malformed")
    )


def _log_statuses(models_df: DataFrame, path: str) -> None:
    for status, n_series in sorted(models_df.groupBy("status").count().collect()):
        level = logging.INFO if status == line.OK else logging.WARNING
        log.log(
            level,
            "%d series have the status %s; they are listed in %s",
            n_series,
            status,
            path,
        )


def _upsert_changes(
    table: KeyedTable,
    forecasts_df: DataFrame,
    before_commit: Callable[[], None] | None = None,
) -> None:
    """Upsert only new or changed forecasts, skipping those already written by a previous run."""
    existing_df = table.read().filter(F.col("written_at").isNotNull())
    previous_df = existing_df.select(
        *SERIES_YEAR_KEYS, F.col("predicted_cases").alias("earlier")
    )
    is_close = F.abs(
        F.col("predicted_cases") - F.col("earlier")
    ) <= FORECAST_TOLERANCE * (1 + F.col("predicted_cases"))
    key_conditions = [
        forecasts_df[name].eqNullSafe(previous_df[name]) for name in SERIES_YEAR_KEYS
    ]
    changes_df = materialize(
        forecasts_df.join(previous_df, [*key_conditions, is_close], "anti"), "changes"
    )
    if not (changes_df.isEmpty() and table.versions.exist()):
        table.upsert(written_now(changes_df), before_commit=before_commit)


def run_forecast(
    spark: SparkSession,
    topic: str,
    forecasts_path: str,
    models_path: str,
    *,
    years: Sequence[int] = (TARGET_YEAR,),
    holdout: HoldoutConfig = HoldoutConfig(),
    lenient: bool = False,
    require_code: bool = True,
    before_commit: Callable[[], None] | None = None,
) -> None:
    """Fit and evaluate a linear model per series on the full topic, and upsert the forecasts for ``years``.

    ``forecasts_path`` is either a forecast table, which receives only changed forecasts, or a ``cassandra://`` URI,
    which receives exactly this run's forecasts. The table at ``models_path`` is overwritten with one row per series,
    holding its metrics or the reason it could not be fitted. Nothing is written if the topic is empty. Writes to a
    forecast table commit atomically after ``before_commit``, which can abort the run by raising. A run interrupted
    at any point is safe to retry.
    """
    messages_df = open_topic(spark, topic).read()
    if messages_df.isEmpty():
        log.warning("the topic %s is empty, so nothing is forecast", topic)
        return
    reports_df = _decode_reports(messages_df, lenient)
    keys = SERIES_KEYS if require_code else ["entity"]
    model_store = model_table(spark, models_path)
    with with_file_scan_tuning(spark):
        model_store.replace(
            fit_and_evaluate(reports_df, holdout, keys)
            if holdout.share
            else line.fit_lines(reports_df, keys)
        )
    models_df = model_store.read()
    _log_statuses(models_df, models_path)
    if forecasts_path.startswith(cassandra.PREFIX):
        cassandra.write_forecasts(line.forecast(models_df, years), forecasts_path)
    else:
        _upsert_changes(
            forecast_table(spark, forecasts_path),
            line.forecast(models_df, years),
            before_commit,
        )


def forecast_with(
    spark: SparkSession,
    model: str,
    topic: str,
    forecasts_path: str,
    year: int = TARGET_YEAR,
) -> None:
    """Fit one of the ``MODELS`` on the latest count per series and year, and upsert the forecasts.

    Series with too few points for the model keep their existing forecasts.
    """
    points_df = get_latest_points(
        _decode_reports(open_topic(spark, topic).read()), arrival="msg_offset"
    )
    forecasts_df = filter_valid_forecasts(MODELS[model](points_df, year)).select(
        *SERIES_KEYS, F.lit(year).alias("yr"), "predicted_cases"
    )
    _upsert_changes(forecast_table(spark, forecasts_path), forecasts_df)


def update_forecast(
    spark: SparkSession,
    topic: str,
    forecasts_path: str,
    models_path: str,
    checkpoint_path: str,
    years: Sequence[int] = (TARGET_YEAR,),
) -> None:
    """Incrementally update models and forecasts from messages added since the last run.

    ``checkpoint_path`` stores the topic offsets and each series' running aggregates, so the models match
    those from a full run without a holdout. Only series with new messages are written.
    """
    model_store = model_table(spark, models_path)
    forecast_store = forecast_table(spark, forecasts_path)

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            model_store.upsert(batch_df, label)
            forecast_store.upsert(written_now(line.forecast(batch_df, years)), label)

    models_df = line.fit_lines(_decode_reports(open_topic(spark, topic).read_stream()))
    start_stream(
        models_df,
        upsert_batch,
        checkpoint_path,
        done=forecast_store.versions.include,
        catch_up=True,
    ).awaitTermination()
