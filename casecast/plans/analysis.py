"""Analytical queries beyond the dashboard panels: forecast-to-history comparisons and historical trends."""

from pyspark.sql import DataFrame, SparkSession

from casecast.operators import comparison, history
from casecast.plans import shared_sql as sql
from casecast.plans.inputs import load_display_forecasts, load_display_history
from casecast.sources.dataset import load

FIGURES = f"""{sql.HISTORY_CTE},
figures AS (
    SELECT entity, yr, max(cases) AS cases FROM history WHERE yr IS NOT NULL AND cases IS NOT NULL GROUP BY entity, yr
)"""


def compare_all_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forecast with its entity's latest case count and rank by expected growth."""
    return comparison.rank_by_growth(
        load_display_forecasts(spark, data_dir), load_display_history(spark, data_dir)
    )


COMPARE_ALL_ENTITIES_SQL = f"""
WITH {sql.FORECASTS_CTE}, {sql.LATEST_CTE}
SELECT entity, code, predicted_cases, latest_yr, latest_cases, predicted_cases - latest_cases AS change_cases,
       {sql.percent_change("predicted_cases", "latest_cases")} AS evolution_pct,
       if(change_cases IS NULL, NULL, rank() OVER (ORDER BY change_cases DESC NULLS LAST)) AS growth_rank
FROM forecasts LEFT JOIN latest USING (entity)
"""


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for past forecasts against actuals, per target year."""
    return comparison.accuracy(
        load(spark, data_dir, "stored_forecasts"), load(spark, data_dir, "case_history")
    )


FORECAST_ACCURACY_SQL = f"""
WITH actuals AS (
    SELECT entity, yr, avg(try_cast({sql.STRIPPED_CASES} AS DOUBLE)) AS actual FROM case_history GROUP BY entity, yr
)
SELECT yr, count(*) AS n_pairs, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse,
       100 * sum(abs(miss)) / nullif(sum(actual), 0) AS wape_pct
FROM (SELECT *, predicted_cases - actual AS miss FROM stored_forecasts JOIN actuals USING (entity, yr))
WHERE isfinite(miss) AND {sql.IS_NOT_AGGREGATE} GROUP BY yr
"""


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each entity by whether it has history, a forecast, or both."""
    return comparison.coverage(
        load_display_forecasts(spark, data_dir), load_display_history(spark, data_dir)
    )


FORECAST_COVERAGE_SQL = f"""
SELECT entity, coalesce(recorded.n, 0) AS n_history, coalesce(predicted.n, 0) AS n_forecasts, latest_yr,
       CASE WHEN n_history = 0 THEN 'forecast_only' WHEN n_forecasts = 0 THEN 'history_only' ELSE 'both' END AS coverage
FROM (SELECT entity, count(*) AS n, max(yr) AS latest_yr FROM case_history GROUP BY entity) AS recorded
FULL JOIN (SELECT entity, count(*) AS n FROM stored_forecasts WHERE yr = 2026 GROUP BY entity) AS predicted
USING (entity) WHERE {sql.IS_NOT_AGGREGATE}
"""


def serving_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the forecasts dropped from the map by reason, with their share of cases."""
    return comparison.audit_dropped_forecasts(load(spark, data_dir, "stored_forecasts"))


SERVING_DROP_AUDIT_SQL = f"""
SELECT yr,
       CASE WHEN NOT ({sql.IS_NOT_AGGREGATE}) THEN 'region'
            WHEN {sql.CLEAN_CODE} IS NULL THEN 'no_code'
            WHEN {sql.COUNTRY_CODE} IS NULL THEN 'bad_code'
            ELSE 'mapped' END AS fate,
       count(*) AS n_rows, sum({sql.DISPLAY_VALUE}) AS total_cases,
       100 * total_cases / nullif(sum(total_cases) OVER (PARTITION BY yr), 0) AS share_pct
FROM stored_forecasts GROUP BY yr, fate
"""


def forecast_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all forecasts and compute their individual and cumulative shares of total cases."""
    return comparison.concentration(load_display_forecasts(spark, data_dir))


FORECAST_CONCENTRATION_SQL = f"""
WITH {sql.FORECASTS_CTE}
SELECT *, sum(share_pct) OVER (ORDER BY rank_no) AS cumulative_pct
FROM (
    SELECT rank_no, entity, code, predicted_cases,
           100 * predicted_cases / nullif(sum(predicted_cases) OVER (), 0) AS share_pct
    FROM forecasts
)
"""


def trend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each entity's historical trend: year range, slope, direction and peak."""
    return history.summarize_trends(load_display_history(spark, data_dir))


TREND_SUMMARY_SQL = f"""
WITH {sql.HISTORY_CTE}
SELECT entity, count(*) AS n_rows, min(yr) AS first_yr, max(yr) AS last_yr, {sql.SLOPE} AS slope,
       CASE WHEN slope > 0.000001 THEN 'rising' WHEN slope < -0.000001 THEN 'falling' ELSE 'flat' END AS direction,
       first(yr ORDER BY cases DESC, yr) AS peak_yr, max(cases) AS peak_cases
FROM history WHERE yr IS NOT NULL AND cases IS NOT NULL GROUP BY entity
"""


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's year-over-year change and five-year moving average."""
    return history.year_over_year(load_display_history(spark, data_dir))


YEAR_OVER_YEAR_SQL = f"""
WITH {FIGURES}
SELECT entity, own.yr, own.cases, max(past.cases) FILTER (own.yr::BIGINT - past.yr = 1) AS previous_cases,
       {sql.percent_change("own.cases", "previous_cases")} AS change_pct, avg(past.cases) AS moving_mean
FROM figures own JOIN figures past USING (entity) WHERE own.yr::BIGINT - past.yr BETWEEN 0 AND 4
GROUP BY entity, own.yr, own.cases
"""


def yearly_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline metrics for each historical year."""
    return history.summarize_by_year(load_display_history(spark, data_dir))


YEARLY_HEADLINES_SQL = f"""
WITH {FIGURES}
SELECT yr, count(*) AS n_entities, sum(cases) AS total_cases, avg(cases) AS mean_cases, median(cases) AS median_cases,
       max(cases) AS max_cases, first(entity ORDER BY cases DESC, entity) AS top_entity
FROM figures WHERE {sql.IS_NOT_AGGREGATE} GROUP BY yr
"""


def yearly_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top 20 entities by case count, with their rank in the previous year."""
    return history.get_top_entities_by_year(load_display_history(spark, data_dir))


YEARLY_TOP20_SQL = f"""
WITH {FIGURES},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY yr ORDER BY cases DESC, entity) AS place
    FROM figures WHERE {sql.IS_NOT_AGGREGATE}
)
SELECT own.yr, own.place::INTEGER AS rank_no, own.entity, own.cases, past.place AS previous_rank
FROM ranked own LEFT JOIN ranked past ON past.entity = own.entity AND past.yr = own.yr::BIGINT - 1
WHERE own.place <= 20
"""


def map_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical cases by country code and year, with each country's share of the yearly total."""
    return history.map_by_year(load_display_history(spark, data_dir))


MAP_BY_YEAR_SQL = f"""
WITH {sql.HISTORY_CTE},
places AS (
    SELECT entity, {sql.COUNTRY_CODE} AS country, yr, max(cases) AS cases FROM history
    WHERE {sql.IS_NOT_AGGREGATE} AND yr IS NOT NULL AND cases IS NOT NULL AND country IS NOT NULL
    GROUP BY entity, country, yr
)
SELECT country AS code, yr, count(*) AS n_entities, sum(cases) AS total_cases,
       100 * total_cases / nullif(sum(total_cases) OVER (PARTITION BY yr), 0) AS share_pct
FROM places GROUP BY country, yr
"""
