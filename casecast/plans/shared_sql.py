"""Pieces that the DuckDB statements beside the queries have in common."""

from casecast.schemas import CASES_FIELD

IS_NOT_AGGREGATE = "NOT regexp_matches(entity, 'region|wb', 'i')"
DISPLAY_VALUE = "CASE WHEN isfinite(predicted_cases) THEN predicted_cases ELSE 0 END"
CLEAN_CODE = """nullif(nullif(nullif(replace(code, '"', ''), 'NaN'), 'nan'), '')"""
COUNTRY_CODE = rf"nullif(regexp_extract(upper({CLEAN_CODE}), '^[\s\pZ]*([A-Z]{{3}})[\s\pZ]*$', 1), '')"
STRIPPED_CASES = "regexp_replace(coalesce(cases, ''), '[^0-9.]', '', 'g')"

# Aggregates over rows that all have a year and a count.
SLOPE = "CASE WHEN min(yr) < max(yr) THEN regr_slope(cases, yr) ELSE 0 END"
LINE_COEFFICIENTS = f"{SLOPE} AS slope, avg(cases) - {SLOPE} * avg(yr) AS intercept"
CLIPPED_FORECAST_2026 = "greatest(intercept + slope * 2026, 0)"


def percent_change(new: str, old: str) -> str:
    """The change from one value to another in percent, 0 if the old one is 0."""
    return f"CASE WHEN {old} = 0 THEN 0 * {new} ELSE 100 * ({new} - {old}) / {old} END"


def parse_integer(text: str) -> str:
    """The 32-bit integer that a CSV field spells, or null."""
    return rf"try_cast(regexp_extract(replace({text}, ',', ''), '^([+-]?[0-9]+)(\.0)?$', 1) AS INTEGER)"


def _json_text(field: str) -> str:
    return f"""CASE WHEN (body -> '{field}')::VARCHAR = 'NaN' THEN '"NaN"' ELSE body ->> '{field}' END"""


def _json_integer(token: str) -> str:
    return f"try_cast(regexp_extract({token}, '^-?[0-9]+$') AS INTEGER)"


RECORDS_CTE = f"""
split_lines AS (
    SELECT *, [
        nullif(replace(regexp_replace(field, '^,(?:"((?:[^"]|"")*)"?|(.*))$', '\\1\\2'), '""', '"'), '')
        FOR field IN regexp_extract_all(',' || line_text, ',(?:"(?:[^"]|"")*"?|[^,]*)')
    ] AS fields
    FROM csv_lines
),
records AS (
    SELECT file_name, line_no, fields[1] AS entity, fields[2] AS code,
           {parse_integer("fields[3]")} AS yr, {parse_integer("fields[4]")} AS cases
    FROM split_lines WHERE line_no > 1 AND len(fields) = 4
)"""

DECODED_CTE = f"""
bodies AS MATERIALIZED (
    SELECT msg_offset, sent_at, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body
    FROM (SELECT *, try(decode(payload)) AS text FROM topic_messages)
),
decoded AS (
    SELECT msg_offset, sent_at, body IS NULL AS malformed,
           {_json_text("Entity")} AS entity, {_json_text("Code")} AS code, {_json_text("timestamp")} AS sent_text,
           (body -> 'Year')::VARCHAR AS yr_token, (body -> '$."{CASES_FIELD}"')::VARCHAR AS cases_token,
           {_json_integer("yr_token")} AS yr, {_json_integer("cases_token")} AS cases
    FROM bodies
)"""

RECOVERED_CTE = f"""{DECODED_CTE},
lenient AS (
    SELECT msg_offset, entity, code, yr AS strict_yr, cases AS strict_cases, [
        try_cast(regexp_extract(replace(token, ',', ''), '^"?([0-9.eE+-]+)"?$', 1) AS DOUBLE)
        FOR token IN [yr_token, cases_token]
    ] AS numbers
    FROM decoded WHERE NOT malformed
),
recovered AS (
    SELECT msg_offset, entity, code,
           if(numbers[1] = floor(numbers[1]), try_cast(numbers[1] AS INTEGER), NULL) AS yr,
           if(isfinite(numbers[2]), numbers[2], NULL) AS cases,
           yr IS NOT NULL AND strict_yr IS NULL AS yr_recovered,
           cases IS NOT NULL AND strict_cases IS NULL AS cases_recovered
    FROM lenient
)"""

REPORTS_CTE = "reports AS (SELECT * FROM observations WHERE entity IS NOT NULL AND code IS NOT NULL)"

IS_COMPLETE = (
    "entity IS NOT NULL AND code IS NOT NULL AND yr IS NOT NULL AND cases IS NOT NULL"
)

POINTS_CTE = f"""
points AS (
    SELECT entity, code, yr, arg_max(cases, obs_id) AS cases,
           row_number() OVER (PARTITION BY entity, code ORDER BY yr) AS place,
           count(*) OVER (PARTITION BY entity, code) AS n
    FROM observations WHERE {IS_COMPLETE} GROUP BY entity, code, yr
)"""


def fitted_lines(rows: str) -> str:
    """A subquery with the line of every series that has two rows, no null year and some count."""
    return f"""(
        SELECT entity, code, count(*) AS n_rows, count(cases) AS n_train, {LINE_COEFFICIENTS}
        FROM (SELECT entity, code, cases, yr IS NULL AS undated, if(cases IS NULL, NULL, yr) AS yr FROM {rows})
        GROUP BY entity, code HAVING count(*) >= 2 AND NOT bool_or(undated) AND count(cases) > 0
    )"""


FORECASTS_CTE = f"""
forecasts AS (
    SELECT *, row_number() OVER (ORDER BY predicted_cases DESC, entity, code) AS rank_no
    FROM (
        SELECT entity, code, yr, {DISPLAY_VALUE} AS predicted_cases
        FROM stored_forecasts WHERE yr = 2026 AND {IS_NOT_AGGREGATE}
    )
)"""

HISTORY_CTE = f"""
history AS (
    SELECT entity, code, yr, if({STRIPPED_CASES} = '', 0, try_cast({STRIPPED_CASES} AS DOUBLE)) AS cases
    FROM case_history WHERE entity IS NOT NULL
)"""

LATEST_CTE = f"""{HISTORY_CTE},
latest AS (
    SELECT entity, yr AS latest_yr, cases AS latest_cases FROM history WHERE yr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY yr DESC, code NULLS LAST, cases DESC NULLS LAST) = 1
)"""

TIMELINE_CTE = f"""{FORECASTS_CTE}, {HISTORY_CTE},
timeline AS (
    SELECT *, 'history' AS kind FROM history
    UNION ALL SELECT entity, code, yr, predicted_cases, 'forecast' FROM forecasts
)"""

HISTOGRAM_CTE = """
binned AS (
    SELECT min(predicted_cases) OVER () AS lo, max(predicted_cases) OVER () AS hi,
           if(hi = lo, 0, least(floor(20 * (predicted_cases - lo) / (hi - lo)), 19)) AS own_bin
    FROM forecasts
),
bins AS (
    SELECT bin_no::INTEGER AS bin_no, lo + bin_no * (hi - lo) / 20 AS bin_from,
           lo + (bin_no + 1) * (hi - lo) / 20 AS bin_to, count(*) FILTER (own_bin = bin_no) AS n_forecasts
    FROM (SELECT *, unnest(range(20)) AS bin_no FROM binned) GROUP BY ALL
)"""

KEYED_WRITES_CTE = """
keyed_writes AS (
    SELECT * FROM forecast_writes WHERE entity IS NOT NULL AND code IS NOT NULL AND yr IS NOT NULL
)"""

LAST_WRITES_CTE = f"""{KEYED_WRITES_CTE},
last_writes AS (
    SELECT * FROM keyed_writes
    QUALIFY row_number() OVER (PARTITION BY entity, code, yr ORDER BY written_at DESC, write_id DESC) = 1
)"""
