"""Queries for dashboard panels and user requests."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casecast.jobs.dashboard import read_panels, refresh_dashboard
from casecast.operators import panels, requests
from casecast.operators.cleaning import with_clean_code
from casecast.operators.series import not_null
from casecast.plans import shared_sql as sql
from casecast.plans.inputs import load_display_forecasts, load_display_history
from casecast.schemas import TARGET_YEAR
from casecast.sources.dataset import load, get_table_path
from casecast.sources.files import create_scratch_folder

AMOUNT_SCHEMA = "panel string, entity string, slot int, amount double"

# Maps each dashboard metric to its source panel and select expressions.
AMOUNTS = {
    "total": ("headline", ["total_cases AS amount"]),
    "mean": ("headline", ["mean_cases AS amount"]),
    "max": ("headline", ["top_entity AS entity", "max_cases AS amount"]),
    "top20": ("top20", ["entity", "predicted_cases AS amount"]),
    "series": ("series", ["entity", "yr AS slot", "cases AS amount"]),
    "map": ("map", ["entity", "predicted_cases AS amount"]),
    "histogram": ("histogram", ["bin_no AS slot", "n_forecasts AS amount"]),
}


def dashboard_refresh(
    spark: SparkSession, data_dir: str, year: int = TARGET_YEAR
) -> DataFrame:
    """Write all dashboard panels and return their metrics as one long-format table."""
    dashboard_dir = create_scratch_folder(spark, "dashboard")
    refresh_dashboard(
        spark,
        get_table_path(data_dir, "stored_forecasts"),
        get_table_path(data_dir, "case_history"),
        dashboard_dir,
        year,
    )
    written_panels = read_panels(spark, dashboard_dir)
    schema = StructType.fromDDL(AMOUNT_SCHEMA)
    metric_dfs = [
        written_panels[panel]
        .selectExpr(*columns)
        .withColumn("panel", F.lit(name))
        .to(schema)
        for name, (panel, columns) in AMOUNTS.items()
        if panel in written_panels
    ]
    return (
        reduce(DataFrame.union, metric_dfs)
        if metric_dfs
        else spark.createDataFrame([], schema)
    )


DASHBOARD_REFRESH_SQL = f"""
WITH {sql.TIMELINE_CTE}, {sql.HISTOGRAM_CTE}
SELECT 'total' AS panel, NULL::VARCHAR AS entity, NULL::INTEGER AS slot, sum(predicted_cases) AS amount
FROM forecasts HAVING count(*) > 0
UNION ALL SELECT 'mean', NULL, NULL, avg(predicted_cases) FROM forecasts HAVING count(*) > 0
UNION ALL SELECT 'max', entity, NULL, predicted_cases FROM forecasts WHERE rank_no = 1
UNION ALL SELECT 'top20', entity, NULL, predicted_cases
FROM forecasts SEMI JOIN history USING (entity) WHERE rank_no <= 20
UNION ALL SELECT 'series', entity, yr, cases
FROM timeline WHERE entity IN (SELECT entity FROM forecasts WHERE rank_no <= 3) AND EXISTS (FROM history)
UNION ALL SELECT 'map', entity, NULL, predicted_cases FROM forecasts WHERE {sql.COUNTRY_CODE} IS NOT NULL
UNION ALL SELECT 'histogram', NULL, bin_no, n_forecasts FROM bins
"""


def clean_forecasts(
    spark: SparkSession, data_dir: str, year: int = TARGET_YEAR
) -> DataFrame:
    """Return a target year's forecasts for display, with cleaned values and codes and no aggregate regions."""
    return with_clean_code(load_display_forecasts(spark, data_dir, year))


CLEAN_FORECASTS_SQL = f"""
WITH {sql.FORECASTS_CTE} SELECT entity, {sql.CLEAN_CODE} AS code, yr, predicted_cases FROM forecasts
"""


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the case history for display, with counts parsed as numbers and codes cleaned."""
    return with_clean_code(load_display_history(spark, data_dir))


CLEAN_HISTORY_SQL = f"WITH {sql.HISTORY_CTE} SELECT entity, {sql.CLEAN_CODE} AS code, yr, cases FROM history"


def headline_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and mean forecast and the top entity, as raw values and formatted text."""
    return panels.headline(load_display_forecasts(spark, data_dir))


HEADLINE_FIGURES_SQL = f"""
WITH {sql.FORECASTS_CTE}
SELECT count(*) AS n_forecasts, sum(predicted_cases) AS total_cases, avg(predicted_cases) AS mean_cases,
       max(predicted_cases) AS max_cases, arg_min(entity, rank_no) AS top_entity,
       format('{{:,.0f}}', total_cases) AS total_text, format('{{:,.0f}}', mean_cases) AS mean_text,
       format('{{}} ({{:,.0f}})', top_entity, max_cases) AS top_text
FROM forecasts HAVING count(*) > 0
"""


def top_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 entities by predicted cases."""
    return with_clean_code(
        panels.top_forecasts(load_display_forecasts(spark, data_dir))
    ).drop("yr")


TOP_FORECASTS_SQL = f"""
WITH {sql.FORECASTS_CTE}
SELECT rank_no::INTEGER AS rank_no, entity, {sql.CLEAN_CODE} AS code, predicted_cases FROM forecasts WHERE rank_no <= 20
"""


def latest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest recorded case count for each entity."""
    return panels.get_latest_cases(
        load_display_history(spark, data_dir).filter(not_null("yr"))
    )


LATEST_HISTORY_SQL = f"WITH {sql.LATEST_CTE} SELECT * FROM latest"


def compare_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the top 20 forecasts with each entity's latest recorded case count."""
    return panels.compare_top(
        load_display_forecasts(spark, data_dir),
        load_display_history(spark, data_dir).filter(not_null("yr")),
    )


COMPARE_TOP20_SQL = f"""
WITH {sql.FORECASTS_CTE}, {sql.LATEST_CTE}
SELECT rank_no::INTEGER AS rank_no, entity, predicted_cases, latest_yr, latest_cases,
       {sql.percent_change("predicted_cases", "latest_cases")} AS evolution_pct,
       format('{{:.1f}}%', evolution_pct) AS evolution_text, greatest(predicted_cases, latest_cases) AS label_y
FROM forecasts JOIN latest USING (entity) WHERE rank_no <= 20
"""


def top20_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the top-20 comparison for the table below its chart, sorted by rank."""
    return panels.comparison_table(compare_top20(spark, data_dir))


TOP20_TABLE_SQL = f"""
SELECT rank_no, entity, format('{{:,.0f}}', predicted_cases) AS predicted_text, latest_yr,
       format('{{:,.0f}}', latest_cases) AS latest_text, evolution_text
FROM ({COMPARE_TOP20_SQL}) ORDER BY rank_no
"""


def map_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts with a valid country code, on a colour scale capped at the 0.95 quantile."""
    return panels.map_rows(load_display_forecasts(spark, data_dir))


MAP_ROWS_SQL = f"""
WITH {sql.FORECASTS_CTE}
SELECT *, quantile_cont(predicted_cases, 0.95) OVER () AS scale_max,
       least(predicted_cases, scale_max) / nullif(scale_max, 0) AS shade
FROM (SELECT {sql.COUNTRY_CODE} AS code, entity, yr, predicted_cases FROM forecasts) WHERE code IS NOT NULL
"""


def map_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum forecasts by country code, on a colour scale capped at the 0.95 quantile."""
    return panels.aggregate_by_country(load_display_forecasts(spark, data_dir))


MAP_BY_COUNTRY_SQL = f"""
SELECT *, quantile_cont(total_cases, 0.95) OVER () AS scale_max,
       least(total_cases, scale_max) / nullif(scale_max, 0) AS shade
FROM (
    SELECT code, yr, count(*) AS n_forecasts, sum(predicted_cases) AS total_cases,
           first(entity ORDER BY predicted_cases DESC, entity) AS top_entity
    FROM ({MAP_ROWS_SQL}) GROUP BY code, yr
)
"""


def forecast_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram of predicted cases."""
    return panels.histogram(load_display_forecasts(spark, data_dir))


FORECAST_HISTOGRAM_SQL = (
    f"WITH {sql.FORECASTS_CTE}, {sql.HISTOGRAM_CTE} SELECT * FROM bins"
)


def entity_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the entities a dashboard user can select, flagging the defaults."""
    return panels.entity_options(load_display_forecasts(spark, data_dir))


ENTITY_OPTIONS_SQL = f"""
WITH {sql.FORECASTS_CTE}
SELECT entity, count(*) AS n_forecasts, min(rank_no) <= 3 AS is_default FROM forecasts GROUP BY entity
"""


def default_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine history and forecasts into time series for the top three entities, sorted by entity and year."""
    return panels.default_series(
        load_display_forecasts(spark, data_dir), load_display_history(spark, data_dir)
    )


DEFAULT_SERIES_SQL = f"""
WITH {sql.TIMELINE_CTE}
SELECT entity, {sql.CLEAN_CODE} AS code, yr, cases, kind
FROM timeline WHERE entity IN (SELECT entity FROM forecasts WHERE rank_no <= 3) ORDER BY entity, yr
"""


def requested_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history and forecasts matching each dashboard request's entities and year range."""
    view_requests = load(spark, data_dir, "view_requests")
    return requests.requested_series(
        view_requests,
        load_display_forecasts(spark, data_dir),
        load_display_history(spark, data_dir),
    )


CHOICES = "choices AS (SELECT DISTINCT request_id, unnest(entities) AS entity, from_yr, to_yr FROM view_requests)"
IN_PERIOD = "yr IS NOT NULL AND (from_yr IS NULL OR yr >= from_yr) AND (to_yr IS NULL OR yr <= to_yr)"

REQUESTED_SERIES_SQL = f"""
WITH {sql.TIMELINE_CTE}, {CHOICES}
SELECT request_id, entity, yr, cases, kind FROM choices JOIN timeline USING (entity) WHERE {IN_PERIOD}
"""


def requested_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend per dashboard request and entity, using only the requested year range."""
    return requests.requested_trends(
        load(spark, data_dir, "view_requests"), load_display_history(spark, data_dir)
    )


REQUESTED_TRENDS_SQL = f"""
WITH {sql.HISTORY_CTE}, {CHOICES}
SELECT request_id, entity, n_rows, slope, {sql.CLIPPED_FORECAST_2026} AS predicted_cases
FROM (
    SELECT request_id, entity, count(*) AS n_rows, {sql.LINE_COEFFICIENTS}
    FROM choices JOIN history USING (entity) WHERE cases IS NOT NULL AND {IN_PERIOD}
    GROUP BY request_id, entity HAVING min(yr) < max(yr)
)
"""
