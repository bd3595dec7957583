"""Queries that run the forecast jobs or audit their writes. Jobs work on a copy of the stored forecasts."""

import logging
from urllib.parse import urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.functions.numbers import at_least_zero
from casecast.functions.regression import predict_at_year
from casecast.jobs.end_to_end import run_pipeline
from casecast.jobs.forecast import run_forecast, update_forecast
from casecast.jobs.writes import apply_writes, label_upsert_outcomes
from casecast.models import line
from casecast.models.holdout import SPLIT_STATUSES, HoldoutConfig
from casecast.operators import revisions
from casecast.plans import shared_sql as sql
from casecast.plans.inputs import topic_messages
from casecast.schemas import SERIES_KEYS, SERIES_YEAR_KEYS, TARGET_YEAR
from casecast.sources.dataset import load, get_table_path
from casecast.sources.files import create_folder, create_scratch_folder
from casecast.sources.stores import forecast_table, model_table
from casecast.sources.uploads import restore_uploads
from casecast.streaming.replay import Replay

log = logging.getLogger(__name__)

KEYED_MESSAGES = f"{sql.DECODED_CTE}, keyed AS (SELECT * FROM decoded WHERE entity IS NOT NULL AND code IS NOT NULL)"


class RunStopped(Exception):
    """Raised when a run is aborted before its forecasts are committed."""


def _stop_run() -> None:
    raise RunStopped


def forecast_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job on an 80/20 train/test split and return each series' 2026 forecast and holdout metrics."""
    work_dir = create_scratch_folder(spark, "forecast")
    forecast_table(spark, f"{work_dir}/forecasts").replace(
        load(spark, data_dir, "stored_forecasts")
    )
    run_forecast(
        spark,
        get_table_path(data_dir, "topic_messages"),
        f"{work_dir}/forecasts",
        f"{work_dir}/models",
    )
    predicted_cases = at_least_zero(
        predict_at_year(line.own_line(), TARGET_YEAR)
    ).alias("predicted_cases")
    evaluated_models = (
        model_table(spark, f"{work_dir}/models")
        .read()
        .filter(F.col("status").isin(*SPLIT_STATUSES))
    )
    return evaluated_models.select(
        *SERIES_KEYS,
        F.lit(TARGET_YEAR).alias("yr"),
        "n_rows",
        "held_years",
        predicted_cases,
        "rmse",
        "r2",
    )


def forecast_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the forecast job against a database and return its writes, flagging those that overwrite a stored row."""
    work_dir = create_scratch_folder(spark, "database")
    create_folder(spark, f"{work_dir}/sent")
    database_url = f"cassandra://localhost:9042/cases/forecasts?{urlencode({'dry_run': f'{work_dir}/sent'})}"
    run_forecast(
        spark,
        get_table_path(data_dir, "topic_messages"),
        database_url,
        f"{work_dir}/models",
        holdout=HoldoutConfig(share=0),
    )
    writes = spark.read.schema(
        "entity string, code string, year int, predicted_cases double"
    ).parquet(f"{work_dir}/sent")
    existing_keys = load(spark, data_dir, "stored_forecasts").select(
        *SERIES_YEAR_KEYS, F.lit(True).alias("replaced")
    )
    return (
        writes.withColumnRenamed("year", "yr")
        .join(existing_keys, list(SERIES_YEAR_KEYS), "left")
        .fillna({"replaced": False})
    )


FORECAST_TO_DATABASE_SQL = f"""
WITH {KEYED_MESSAGES},
fresh AS (SELECT entity, code, 2026 AS yr, {sql.CLIPPED_FORECAST_2026} AS predicted_cases FROM {sql.fitted_lines("keyed")})
SELECT fresh.*, old.yr IS NOT NULL AS replaced FROM fresh LEFT JOIN stored_forecasts AS old USING (entity, code, yr)
"""


def forecast_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abort the forecast job before it commits, rerun it and return the resulting forecast table."""
    work_dir = create_scratch_folder(spark, "resume")
    paths = (
        get_table_path(data_dir, "topic_messages"),
        f"{work_dir}/forecasts",
        f"{work_dir}/models",
    )
    table = forecast_table(spark, f"{work_dir}/forecasts")
    table.replace(load(spark, data_dir, "stored_forecasts"))
    try:
        run_forecast(
            spark, *paths, holdout=HoldoutConfig(share=0), before_commit=_stop_run
        )
    except RunStopped:
        log.warning(
            "the run was stopped while storing; the table still shows its %d rows",
            table.read().count(),
        )
    run_forecast(spark, *paths, holdout=HoldoutConfig(share=0))
    return table.read().select(
        *SERIES_YEAR_KEYS,
        "predicted_cases",
        F.col("written_at").isNotNull().alias("refreshed"),
    )


FORECAST_RESUME_AFTER_STOP_SQL = f"""
WITH {KEYED_MESSAGES},
fresh AS (SELECT entity, code, 2026 AS yr, {sql.CLIPPED_FORECAST_2026} AS predicted_cases FROM {sql.fitted_lines("keyed")})
SELECT *, true AS refreshed FROM fresh
UNION ALL SELECT *, false FROM stored_forecasts ANTI JOIN fresh USING (entity, code, yr)
"""


def forecast_incremental_run(
    spark: SparkSession, data_dir: str, second_run_from: str = "2025-03-01"
) -> DataFrame:
    """Return each series' forecasts from an initial run on earlier messages and an incremental run on later ones."""
    is_second_run = F.col("sent_at") >= F.lit(second_run_from).cast("timestamp_ntz")
    replay = Replay.of_rows(topic_messages(spark, data_dir), is_second_run.cast("int"))
    forecasts_path = f"{replay.folder}/forecasts"
    models_path = f"{replay.folder}/models"

    def run_batch(batch_index: int) -> DataFrame:
        replay.feed(
            batch_index,
            lambda: update_forecast(
                spark, replay.inbox, forecasts_path, models_path, replay.progress
            ),
        )
        stored_forecasts = (
            forecast_table(spark, forecasts_path)
            .read()
            .select(*SERIES_KEYS, "predicted_cases")
        )
        return (
            model_table(spark, models_path)
            .read()
            .join(stored_forecasts, list(SERIES_KEYS), "left")
        )

    first_run = run_batch(0).selectExpr(
        *SERIES_KEYS, "n_rows AS n_before", "predicted_cases AS predicted_before"
    )
    joined_runs = line.filter_valid_models(run_batch(1)).join(
        first_run, list(SERIES_KEYS), "left"
    )
    n_new = F.col("n_rows") - F.coalesce("n_before", F.lit(0))
    return joined_runs.select(
        *SERIES_KEYS,
        "n_rows",
        n_new.alias("n_new"),
        "predicted_before",
        "predicted_cases",
    )


FORECAST_INCREMENTAL_RUN_SQL = f"""
WITH {KEYED_MESSAGES},
earlier AS (SELECT * FROM keyed WHERE sent_at < TIMESTAMP '2025-03-01')
SELECT entity, code, n_rows, n_rows - coalesce(n_before, 0) AS n_new, predicted_before,
       {sql.CLIPPED_FORECAST_2026} AS predicted_cases
FROM {sql.fitted_lines("keyed")}
LEFT JOIN (SELECT entity, code, count(*) AS n_before FROM earlier GROUP BY entity, code) USING (entity, code)
LEFT JOIN (
    SELECT entity, code, {sql.CLIPPED_FORECAST_2026} AS predicted_before FROM {sql.fitted_lines("earlier")}
) USING (entity, code)
"""


def csv_to_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, forecasting and serving end to end, and compare the top 20 new forecasts with the history."""
    work_dir = create_scratch_folder(spark, "end-to-end")
    uploads_path, topic_path, forecasts_path, models_path = (
        f"{work_dir}/{name}" for name in ("uploads", "topic", "forecasts", "models")
    )
    restore_uploads(load(spark, data_dir, "csv_lines"), uploads_path)
    comparison = run_pipeline(
        spark,
        uploads_path,
        topic_path,
        forecasts_path,
        models_path,
        get_table_path(data_dir, "case_history"),
    )
    return comparison.drop("evolution_text", "label_y")


CSV_TO_COMPARISON_SQL = f"""
WITH {sql.RECORDS_CTE}, {sql.LATEST_CTE},
forecasts AS (
    SELECT entity, {sql.CLIPPED_FORECAST_2026} AS predicted_cases,
           row_number() OVER (ORDER BY predicted_cases DESC, entity)::INTEGER AS rank_no
    FROM {sql.fitted_lines("records")} WHERE {sql.IS_NOT_AGGREGATE}
)
SELECT rank_no, entity, predicted_cases, latest_yr, latest_cases,
       {sql.percent_change("predicted_cases", "latest_cases")} AS evolution_pct
FROM forecasts JOIN latest USING (entity) WHERE rank_no <= 20
"""


def upsert_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all logged writes into the forecast table and return the table with each key's upsert outcome."""
    work_dir = create_scratch_folder(spark, "upsert")
    table = forecast_table(spark, f"{work_dir}/forecasts")
    table.replace(load(spark, data_dir, "stored_forecasts"))
    initial_snapshot = table.read()
    apply_writes(
        load(spark, data_dir, "forecast_writes"),
        f"{work_dir}/forecasts",
        f"{work_dir}/rejects",
        label="log",
    )
    return label_upsert_outcomes(initial_snapshot, table.written("log"), table.read())


UPSERT_FORECASTS_SQL = f"""
WITH {sql.LAST_WRITES_CTE}
SELECT entity, code, yr, if(write_id IS NULL, old.predicted_cases, last_writes.predicted_cases) AS predicted_cases,
       CASE WHEN write_id IS NULL THEN 'kept' WHEN old.yr IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM stored_forecasts AS old FULL JOIN last_writes USING (entity, code, yr)
"""


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each forecast between consecutive runs."""
    return revisions.trace_revisions(load(spark, data_dir, "forecast_writes"))


FORECAST_REVISIONS_SQL = f"""
WITH {sql.KEYED_WRITES_CTE},
runs AS (
    SELECT entity, code, yr, run_id, if(isfinite(predicted_cases), predicted_cases, NULL) AS predicted_cases
    FROM keyed_writes
    QUALIFY row_number() OVER (PARTITION BY entity, code, yr, run_id ORDER BY written_at DESC, write_id DESC) = 1
)
SELECT *, {sql.percent_change("predicted_cases", "previous_cases")} AS change_pct
FROM (
    SELECT *, lag(run_id) OVER in_order AS previous_run_id, lag(predicted_cases) OVER in_order AS previous_cases
    FROM runs WINDOW in_order AS (PARTITION BY entity, code, yr ORDER BY run_id)
)
"""


def headlines_after_each_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's summary metrics as of each forecast run."""
    stored_forecasts = load(spark, data_dir, "stored_forecasts")
    return revisions.headlines_by_run(
        stored_forecasts, load(spark, data_dir, "forecast_writes")
    )


HEADLINES_AFTER_EACH_RUN_SQL = f"""
WITH {sql.KEYED_WRITES_CTE},
shown AS (
    SELECT runs.run_id, entity, {sql.DISPLAY_VALUE} AS amount
    FROM (SELECT DISTINCT run_id FROM forecast_writes) AS runs
    JOIN (SELECT * FROM keyed_writes UNION ALL BY NAME SELECT * FROM stored_forecasts) AS known
      ON coalesce(known.run_id <= runs.run_id, true)
    WHERE yr = 2026 AND {sql.IS_NOT_AGGREGATE}
    QUALIFY row_number() OVER (
        PARTITION BY runs.run_id, entity, code ORDER BY written_at DESC NULLS LAST, write_id DESC
    ) = 1
)
SELECT run_id, count(*) AS n_forecasts, sum(amount) AS total_cases, avg(amount) AS mean_cases,
       max(amount) AS max_cases, first(entity ORDER BY amount DESC, entity) AS top_entity
FROM shown GROUP BY run_id
"""
