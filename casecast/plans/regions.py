"""Queries for per-capita rates and regional aggregates."""

from pyspark.sql import DataFrame, SparkSession

from casecast.jobs.regional import reconcile_regions
from casecast.operators import rates
from casecast.operators.history import get_yearly_cases
from casecast.plans import shared_sql as sql
from casecast.plans.inputs import (
    load_reports,
    load_display_forecasts,
    load_display_history,
)
from casecast.sources.dataset import load
from casecast.sources.files import create_scratch_folder

PEOPLED_FIGURES = f"""{sql.HISTORY_CTE},
peopled AS (
    SELECT * FROM (
        SELECT entity, yr, max(cases) AS cases FROM history WHERE yr IS NOT NULL AND cases IS NOT NULL GROUP BY ALL
    ) LEFT JOIN (FROM populations WHERE population > 0) USING (entity, yr)
)"""


def incidence_rate_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build choropleth data from forecast cases per 100,000 people, so populous countries do not dominate the map."""
    return rates.rate_map(
        load_display_forecasts(spark, data_dir), load(spark, data_dir, "populations")
    )


INCIDENCE_RATE_MAP_SQL = f"""
WITH {sql.FORECASTS_CTE},
latest AS (
    SELECT entity, max(yr) AS population_yr, arg_max(population, yr) AS population
    FROM populations WHERE yr <= 2026 AND population > 0 GROUP BY entity
),
rated AS (
    SELECT entity, code, {sql.COUNTRY_CODE} AS map_code, predicted_cases, population_yr, population,
           100000 * predicted_cases / population AS rate_per_100k
    FROM forecasts LEFT JOIN latest USING (entity) WHERE map_code IS NOT NULL
)
SELECT *, quantile_cont(rate_per_100k, 0.95) OVER () AS scale_max,
       if(population IS NULL, NULL, least(rate_per_100k, scale_max) / nullif(scale_max, 0)) AS shade
FROM rated
"""


def growth_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each entity's change in recorded cases into population and incidence rate effects."""
    return rates.decompose_growth(
        get_yearly_cases(load_display_history(spark, data_dir)),
        load(spark, data_dir, "populations"),
    )


GROWTH_DECOMPOSITION_SQL = f"""
WITH {PEOPLED_FIGURES},
usable AS (SELECT *, cases / population AS rate FROM peopled WHERE population IS NOT NULL)
SELECT entity, old.yr AS first_yr, new.yr AS last_yr, new.cases - old.cases AS change_cases,
       (new.population - old.population) * (old.rate + new.rate) / 2 AS population_effect,
       (new.rate - old.rate) * (old.population + new.population) / 2 AS rate_effect
FROM (FROM usable QUALIFY yr = min(yr) OVER (PARTITION BY entity)) AS old
JOIN (FROM usable QUALIFY yr = max(yr) OVER (PARTITION BY entity)) AS new USING (entity)
WHERE old.yr < new.yr
"""


def regional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total cases and incidence rate per region and year, along with the region's reported total."""
    tables = (
        load(spark, data_dir, name)
        for name in ("region_members", "populations", "region_cases")
    )
    return rates.roll_up_by_region(
        get_yearly_cases(load_display_history(spark, data_dir)), *tables
    )


REGIONAL_ROLLUP_SQL = f"""
WITH {PEOPLED_FIGURES},
members AS (
    SELECT region, entity, count(*) OVER (PARTITION BY region) AS n_members
    FROM region_members WHERE region IS NOT NULL AND entity IS NOT NULL GROUP BY region, entity
),
totals AS (
    SELECT region, yr, n_members, count(*) AS n_reporting, sum(cases) AS total_cases,
           sum(population)::BIGINT AS population,
           100000 * sum(cases) FILTER (peopled.population > 0) / sum(peopled.population) AS rate_per_100k
    FROM members JOIN peopled USING (entity) GROUP BY region, yr, n_members
)
SELECT * FROM totals
LEFT JOIN (SELECT region, yr, sum(cases)::BIGINT AS reported_cases FROM region_cases GROUP BY ALL) USING (region, yr)
"""


def regional_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's 2026 forecast with the sum of its members' forecasts and reconcile the two levels."""
    members, region_cases = (
        load(spark, data_dir, name) for name in ("region_members", "region_cases")
    )
    unfitted_path = f"{create_scratch_folder(spark, 'regions')}/unfitted"
    return reconcile_regions(
        load_reports(spark, data_dir), members, region_cases, unfitted_path
    )
