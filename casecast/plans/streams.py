"""Queries that replay a table through a streaming job, stopping and resuming it, and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.plans import shared_sql as sql
from casecast.plans.inputs import topic_messages
from casecast.schemas import (
    FORECAST_WRITES,
    OBSERVATIONS,
    SERIES_KEYS,
    SERIES_YEAR_KEYS,
)
from casecast.sources.dataset import load, get_table_path
from casecast.sources.files import create_folder
from casecast.sources.messages import decode
from casecast.sources.stores import forecast_table, model_table
from casecast.sources.topic import open_topic, read_parquet_stream
from casecast.streaming import forecasting, intake, serving
from casecast.streaming.replay import Replay


def _replay_topic(spark: SparkSession, data_dir: str) -> Replay:
    return Replay.in_order(topic_messages(spark, data_dir), "msg_offset")


def _replay_reports(spark: SparkSession, data_dir: str) -> tuple[Replay, DataFrame]:
    replay = Replay.in_order(load(spark, data_dir, "observations"), "obs_id")
    return replay, read_parquet_stream(spark, replay.inbox, OBSERVATIONS)


def _replay_writes(spark: SparkSession, data_dir: str) -> tuple[Replay, DataFrame]:
    replay = Replay.in_order(load(spark, data_dir, "forecast_writes"), "write_id")
    return replay, read_parquet_stream(spark, replay.inbox, FORECAST_WRITES)


def stream_publish_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish CSV files to the topic as they arrive and return a summary of the messages per file."""
    replay = Replay.of_uploads(load(spark, data_dir, "csv_lines"))
    topic_path = f"{replay.folder}/topic"
    create_folder(spark, topic_path)
    replay.play(intake.start_publishing, spark, replay.inbox, topic_path)
    published_messages = decode(open_topic(spark, topic_path).read())
    return published_messages.groupBy(F.col("origin").alias("file_name")).agg(
        F.count("*").alias("n_messages"),
        F.min("yr").alias("first_yr"),
        F.max("yr").alias("last_yr"),
        F.sum("cases").alias("total_cases"),
    )


STREAM_PUBLISH_CSV_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT file_name, count(*) AS n_messages, min(yr) AS first_yr, max(yr) AS last_yr, sum(cases)::BIGINT AS total_cases
FROM records GROUP BY file_name
"""


def stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic as a stream and return the union of accepted and quarantined messages."""
    replay = _replay_topic(spark, data_dir)
    decoded_path = f"{replay.folder}/decoded"
    quarantine_path = f"{replay.folder}/quarantine"
    replay.play(
        intake.start_decoding, spark, replay.inbox, decoded_path, quarantine_path
    )
    quarantined_messages = (
        intake.quarantine_table(spark, quarantine_path).read().drop("payload")
    )
    return (
        intake.decoded_table(spark, decoded_path)
        .read()
        .unionByName(quarantined_messages)
        .drop("sent_at")
    )


STREAM_DECODE_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT msg_offset,
       CASE WHEN malformed THEN 'malformed'
            WHEN entity IS NULL OR code IS NULL THEN 'no_key'
            ELSE 'accepted' END AS route,
       entity, code, yr, cases
FROM decoded
"""


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the report stream, keeping the first report received for each series and year."""
    replay, reports = _replay_reports(spark, data_dir)
    first_reports_path = f"{replay.folder}/first_reports"
    replay.play(intake.start_deduplicating, reports, first_reports_path)
    return intake.first_reports_table(spark, first_reports_path).read()


STREAM_DEDUP_SQL = f"""
WITH {sql.REPORTS_CTE}
SELECT entity, code, yr, obs_id, cases FROM reports WHERE yr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entity, code, yr ORDER BY obs_id) = 1
"""


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stream's reports, valid reports and their distinct series per hour of event time."""
    replay, reports = _replay_reports(spark, data_dir)
    hourly_path = f"{replay.folder}/hourly"
    replay.play(intake.start_counting_hours, reports, hourly_path)
    return intake.hourly_table(spark, hourly_path).read()


STREAM_HOURLY_INTAKE_SQL = f"""
SELECT date_trunc('hour', reported_at) AS hour_start, count(*) AS n_rows, count(*) FILTER ({sql.IS_COMPLETE}) AS n_usable,
       count(DISTINCT (entity, code)) FILTER ({sql.IS_COMPLETE}) AS n_series
FROM observations WHERE reported_at IS NOT NULL GROUP BY hour_start
"""


def stream_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally fit a linear trend per series as reports arrive and return the final models."""
    replay, reports = _replay_reports(spark, data_dir)
    models_path = f"{replay.folder}/models"
    replay.play(forecasting.start_trend_lines, reports, models_path)
    return (
        model_table(spark, models_path)
        .read()
        .select(*SERIES_KEYS, "n_rows", "last_yr", "mean_cases", "slope", "intercept")
    )


STREAM_TREND_SQL = f"""
SELECT entity, code, count(*) AS n_rows, max(yr) AS last_yr, avg(cases) AS mean_cases, {sql.LINE_COEFFICIENTS}
FROM observations WHERE {sql.IS_COMPLETE} GROUP BY entity, code HAVING count(*) >= 2
"""


def stream_forecast_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume and deduplicate the topic, upsert each series' 2026 forecast and return the final table."""
    replay = _replay_topic(spark, data_dir)
    forecasts_path = f"{replay.folder}/forecasts"
    replay.play(forecasting.start_topic_forecasts, spark, replay.inbox, forecasts_path)
    return (
        forecast_table(spark, forecasts_path)
        .read()
        .select(*SERIES_YEAR_KEYS, "n_years", "predicted_cases")
    )


STREAM_FORECAST_FROM_TOPIC_SQL = f"""
WITH {sql.DECODED_CTE},
firsts AS (SELECT entity, code, yr, arg_min(cases, msg_offset) AS cases FROM decoded WHERE {sql.IS_COMPLETE} GROUP BY ALL)
SELECT entity, code, 2026 AS yr, n_years, {sql.CLIPPED_FORECAST_2026} AS predicted_cases
FROM (SELECT entity, code, count(*) AS n_years, {sql.LINE_COEFFICIENTS} FROM firsts GROUP BY entity, code) WHERE n_years >= 2
"""


def stream_corrected_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the 2026 forecasts as corrections replace earlier case counts and return the final forecasts."""
    replay, reports = _replay_reports(spark, data_dir)
    forecasts_path = f"{replay.folder}/forecasts"
    replay.play(forecasting.start_corrected_forecasts, reports, forecasts_path)
    return (
        forecast_table(spark, forecasts_path)
        .read()
        .select(*SERIES_KEYS, "n_years", "slope", "predicted_cases")
    )


STREAM_CORRECTED_FORECAST_SQL = f"""
WITH figures AS (
    SELECT * FROM observations WHERE {sql.IS_COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY entity, code, yr ORDER BY reported_at DESC NULLS LAST, obs_id DESC) = 1
)
SELECT entity, code, n_years, slope, {sql.CLIPPED_FORECAST_2026} AS predicted_cases
FROM (SELECT entity, code, count(*) AS n_years, {sql.LINE_COEFFICIENTS} FROM figures GROUP BY entity, code) WHERE n_years >= 2
"""


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each micro-batch of writes into a copy of the forecast table and return the final table."""
    replay, writes = _replay_writes(spark, data_dir)
    forecasts_path = f"{replay.folder}/forecasts"
    rejects_path = f"{replay.folder}/rejects"
    table = forecast_table(spark, forecasts_path)
    table.replace(load(spark, data_dir, "stored_forecasts"))
    replay.play(serving.start_applying_writes, writes, forecasts_path, rejects_path)
    return table.read().select(*SERIES_YEAR_KEYS, "predicted_cases", "write_id")


STREAM_UPSERT_SQL = f"""
WITH {sql.LAST_WRITES_CTE}
SELECT entity, code, yr, predicted_cases, write_id FROM last_writes
UNION ALL SELECT *, NULL FROM stored_forecasts ANTI JOIN last_writes USING (entity, code, yr)
"""


def stream_top_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the top 20 forecasts and the overall total as writes arrive and return the final ranking."""
    replay, writes = _replay_writes(spark, data_dir)
    forecasts_path = f"{replay.folder}/forecasts"
    ranking_path = f"{replay.folder}/ranking"
    replay.play(serving.start_ranking, writes, forecasts_path, ranking_path)
    return serving.ranking_table(spark, ranking_path).read()


STREAM_TOP_FORECASTS_SQL = f"""
WITH {sql.LAST_WRITES_CTE}
SELECT row_number() OVER (ORDER BY amount DESC, entity, code)::INTEGER AS rank_no, entity, code,
       amount AS predicted_cases, sum(amount) OVER () AS total_cases
FROM (SELECT *, {sql.DISPLAY_VALUE} AS amount FROM last_writes WHERE yr = 2026 AND {sql.IS_NOT_AGGREGATE})
QUALIFY rank_no <= 20
"""


def stream_actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join incoming reports to the stored forecasts on series and year and return the forecast errors."""
    replay, reports = _replay_reports(spark, data_dir)
    forecast_errors_path = f"{replay.folder}/misses"
    replay.play(
        serving.start_comparing,
        reports,
        get_table_path(data_dir, "stored_forecasts"),
        forecast_errors_path,
    )
    return serving.forecast_errors_table(spark, forecast_errors_path).read()


STREAM_ACTUAL_VS_FORECAST_SQL = """
SELECT obs_id, entity, code, yr, cases, predicted_cases, cases - predicted_cases AS miss_cases,
       100 * miss_cases / nullif(predicted_cases, 0) AS miss_pct
FROM observations JOIN stored_forecasts USING (entity, code, yr) WHERE cases IS NOT NULL AND isfinite(predicted_cases)
"""
