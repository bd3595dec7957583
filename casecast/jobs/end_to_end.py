"""End-to-end pipeline: ingestion, forecasting and comparison."""

from pyspark.sql import DataFrame, SparkSession

from casecast.jobs.forecast import run_forecast
from casecast.jobs.ingest import publish_uploads
from casecast.models.holdout import HoldoutConfig
from casecast.operators.cleaning import (
    prepare_display_forecasts,
    prepare_display_history,
)
from casecast.operators.panels import compare_top
from casecast.operators.series import not_null
from casecast.schemas import TARGET_YEAR
from casecast.sources.stores import forecast_table, read_history


def run_pipeline(
    spark: SparkSession,
    uploads_path: str,
    topic: str,
    forecasts_path: str,
    models_path: str,
    history_path: str,
    year: int = TARGET_YEAR,
) -> DataFrame:
    """Publish the uploads, forecast from the topic, and compare the top forecasts with the history.

    Models are fitted without a holdout, and entities without a code are included. Each stage reads the previous
    stage's output. A failed stage raises, so downstream stages do not run.
    """
    publish_uploads(spark, uploads_path, topic)
    run_forecast(
        spark,
        topic,
        forecasts_path,
        models_path,
        years=[year],
        holdout=HoldoutConfig(share=0),
        require_code=False,
    )
    history_df = prepare_display_history(read_history(spark, history_path)).filter(
        not_null("yr")
    )
    return compare_top(
        prepare_display_forecasts(forecast_table(spark, forecasts_path).read(), year),
        history_df,
    )
