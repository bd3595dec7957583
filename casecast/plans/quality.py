"""Data quality queries that check the reports and case history before downstream processing."""

from pyspark.sql import DataFrame, SparkSession

from casecast.operators import quality, series
from casecast.plans.inputs import load_points, load_reports
from casecast.plans.shared_sql import (
    POINTS_CTE,
    REPORTS_CTE,
    STRIPPED_CASES,
    percent_change,
)
from casecast.sources.dataset import load


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row count, year and case ranges, and null counts of each series."""
    return quality.profile_series(load_reports(spark, data_dir))


SERIES_PROFILE_SQL = """
SELECT entity, code, count(*) AS n_rows, count(*) - count(yr) AS n_null_yr, count(*) - count(cases) AS n_null_cases,
       count(DISTINCT yr) AS n_years, min(yr) AS first_yr, max(yr) AS last_yr,
       min(cases) AS min_cases, max(cases) AS max_cases, count(*) >= 2 AS enough_rows
FROM observations GROUP BY entity, code
"""


def collapse_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent and corrected reports, keeping the latest case count per series and year."""
    return series.deduplicate_reports(load_reports(spark, data_dir))


COLLAPSE_REPLAYS_SQL = f"""
WITH {REPORTS_CTE}
SELECT entity, code, yr, arg_max(cases, obs_id) AS cases, arg_min(cases, obs_id) AS first_cases,
       count(*) AS n_rows, count(DISTINCT cases) AS n_values
FROM reports WHERE yr IS NOT NULL GROUP BY entity, code, yr
"""


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing years within each series."""
    return quality.find_gaps(load_points(spark, data_dir))


SERIES_GAPS_SQL = f"""
WITH {POINTS_CTE}
SELECT entity, code, a.yr + 1 AS gap_from, b.yr - 1 AS gap_to, b.yr::BIGINT - a.yr - 1 AS n_missing
FROM points a JOIN points b USING (entity, code) WHERE b.place = a.place + 1 AND n_missing > 0
"""


def entity_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that refer to the same entity under different spellings or codes."""
    return quality.find_key_conflicts(load_reports(spark, data_dir))


ENTITY_KEY_CONFLICTS_SQL = rf"""
WITH {REPORTS_CTE},
series AS (
    SELECT entity, code, count(*) AS n_rows,
           lower(nfc_normalize(regexp_replace(entity, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))) AS folded_name
    FROM reports GROUP BY entity, code
)
SELECT entity, code, folded_name, count(*) OVER (PARTITION BY folded_name) AS n_series, n_rows,
       row_number() OVER (PARTITION BY folded_name ORDER BY n_rows DESC, entity, code) = 1 AS is_main
FROM series QUALIFY n_series > 1
"""


def history_scrub_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the historical values per year that the dashboard's numeric cleaning zeroes, alters or fails to parse."""
    return quality.audit_history_cleaning(load(spark, data_dir, "case_history"))


HISTORY_SCRUB_AUDIT_SQL = rf"""
SELECT yr,
       CASE WHEN stripped = '' THEN 'zeroed'
            WHEN regexp_matches(stripped, '^\.$|\..*\.') THEN 'unreadable'
            WHEN replace(cases, ',', '') <> stripped THEN 'altered'
            ELSE 'plain' END AS effect,
       count(*) AS n_rows, count(DISTINCT entity) AS n_entities,
       sum(if(stripped = '', 0, try_cast(stripped AS DOUBLE))) AS total_cases
FROM (SELECT *, {STRIPPED_CASES} AS stripped FROM case_history) GROUP BY yr, effect
"""


def suspected_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case counts with a likely extra or missing digit, along with the value expected from nearby years."""
    return (
        series.flag_digit_errors(load_points(spark, data_dir))
        .filter("is_slip")
        .drop("is_slip")
    )


SUSPECTED_SLIPS_SQL = f"""
WITH {POINTS_CTE},
counts AS (
    SELECT *, lag(cases) OVER years AS earlier, lead(cases) OVER years AS later
    FROM points WHERE cases >= 0 WINDOW years AS (PARTITION BY entity, code ORDER BY yr)
),
spikes AS (
    FROM counts WHERE cases > sqrt(5) * earlier AND cases > sqrt(5) * later
       OR sqrt(5) * cases < earlier AND sqrt(5) * cases < later
)
SELECT entity, code, own.yr, own.cases, median(near.cases::DOUBLE) AS expected
FROM spikes own JOIN counts near USING (entity, code)
WHERE abs(own.yr::BIGINT - near.yr) <= 2
GROUP BY entity, code, own.yr, own.cases
HAVING count(*) >= 3 AND abs(own.cases - expected) >= 25
   AND greatest(own.cases, expected) > 5 * least(own.cases, expected)
"""


def correction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the initial reports resent, revised up or revised down per year, with the percent change in total cases."""
    return quality.profile_corrections(collapse_replays(spark, data_dir))


CORRECTION_PROFILE_SQL = f"""
SELECT yr, count(*) AS n_figures, count(*) FILTER (n_rows > 1) AS n_resent,
       count(*) FILTER (cases > first_cases) AS n_raised, count(*) FILTER (cases < first_cases) AS n_lowered,
       {percent_change("sum(cases)", "sum(first_cases)")} AS revision_pct
FROM ({COLLAPSE_REPLAYS_SQL}) WHERE cases IS NOT NULL GROUP BY yr
"""


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late reports a job would miss at watermark delays such as an hour, a day or a week."""
    return quality.profile_delays(load(spark, data_dir, "observations"))


ARRIVAL_DELAYS_SQL = """
WITH delays AS (
    SELECT max(reported_at) OVER (ORDER BY obs_id) - reported_at AS delay
    FROM observations WHERE reported_at IS NOT NULL
)
SELECT wait_hours, count(*) FILTER (delay > to_hours(wait_hours)) AS n_missed, count(*) AS n_reports,
       100 * n_missed / n_reports AS missed_pct
FROM (SELECT *, unnest([0, 1, 6, 24, 168, 720]) AS wait_hours FROM delays) GROUP BY wait_hours
"""
