"""Definitions and readers for the tables shared between jobs."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.functions.places import clean_code
from casecast.schemas import (
    CASE_HISTORY,
    FORECAST_WRITES,
    SERIES_KEYS,
    SERIES_YEAR_KEYS,
    STORED_FORECASTS,
)
from casecast.sources import cassandra
from casecast.sources.tables import KeyedTable, read_table_or_parquet

# Ordering columns that determine the latest write of a forecast.
WRITE_ORDER = ("written_at", "write_id")


def forecast_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the forecast table, keyed by series and target year. The last write wins, regardless of arrival order.

    It is partitioned by year because the dashboard reads a single year. Rows with a null ``written_at`` are treated
    as the oldest. ``n_years`` and ``slope`` are optional model metadata supplied by the writer.
    """
    schema = f"{STORED_FORECASTS}, n_years bigint, slope double, written_at timestamp_ntz, write_id bigint"
    return KeyedTable(
        spark,
        location,
        schema,
        key=SERIES_YEAR_KEYS,
        precedence=WRITE_ORDER,
        partition_by=["yr"],
    )


def rejects_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of rejected forecast writes, deduplicated by ``write_id``."""
    return KeyedTable(spark, location, FORECAST_WRITES, key=["write_id"])


class HistoryTable(KeyedTable):
    """Case history that tolerates imported raw codes and duplicate keys. Upserts replace all rows per cleaned key."""

    def _under_upserts(self, snapshot: DataFrame) -> DataFrame:
        return snapshot.withColumn("code", clean_code(F.col("code")))


def history_table(spark: SparkSession, location: str) -> HistoryTable:
    """Return the history table, which stores case counts as strings with their source file name, if any."""
    return HistoryTable(
        spark, location, f"{CASE_HISTORY}, file_name string", key=SERIES_YEAR_KEYS
    )


def model_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the model table: one row per series with its fit status and any coefficients and holdout metrics."""
    schema = """
        entity string, code string, status string, n_rows bigint, n_train bigint, last_yr int,
        mean_cases double, slope double, intercept double, held_years array<int>, rmse double, r2 double
    """
    return KeyedTable(spark, location, schema, key=SERIES_KEYS)


def read_forecasts(spark: SparkSession, location: str) -> DataFrame:
    """Read forecasts from a forecast table, plain Parquet files or Cassandra."""
    if location.startswith(cassandra.PREFIX):
        return cassandra.read_forecasts(spark, location)
    return read_table_or_parquet(forecast_table(spark, location))


def read_history(spark: SparkSession, location: str) -> DataFrame:
    """Read case history from a history table, plain Parquet files or Cassandra."""
    if location.startswith(cassandra.PREFIX):
        return cassandra.read_history(spark, location)
    return read_table_or_parquet(history_table(spark, location))


def utc_now() -> Column:
    """Return the current UTC timestamp as a literal, regardless of the session time zone."""
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def written_now(forecasts: DataFrame) -> DataFrame:
    """Set ``written_at`` to the current time so the forecasts supersede all earlier writes for their keys."""
    return forecasts.withColumn("written_at", utc_now())
