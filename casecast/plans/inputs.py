"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from casecast.operators.cleaning import (
    prepare_display_forecasts,
    prepare_display_history,
)
from casecast.operators.series import get_latest_points
from casecast.schemas import TARGET_YEAR
from casecast.sources.dataset import load, get_table_path
from casecast.sources.topic import open_topic


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all raw messages from the topic."""
    return open_topic(spark, get_table_path(data_dir, "topic_messages")).read()


def load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived reports, including duplicates."""
    return load(spark, data_dir, "observations").drop("reported_at")


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest case count for each series and year."""
    return get_latest_points(load_reports(spark, data_dir))


def load_display_forecasts(
    spark: SparkSession, data_dir: str, year: int | None = TARGET_YEAR
) -> DataFrame:
    """Load the stored forecasts, cleaned for dashboard display."""
    return prepare_display_forecasts(load(spark, data_dir, "stored_forecasts"), year)


def load_display_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the case history, cleaned for dashboard display."""
    return prepare_display_history(load(spark, data_dir, "case_history"))
