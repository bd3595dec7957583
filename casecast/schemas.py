"""Key columns, field names and table schemas shared across the library."""

# Default forecast target year and default model evaluation year.
TARGET_YEAR = 2026
LAST_REPORTED_YEAR = 2024

SERIES_KEYS = ("entity", "code")
SERIES_YEAR_KEYS = (*SERIES_KEYS, "yr")

# Source field names used in CSV headers and JSON messages.
ENTITY_FIELD = "Entity"
CODE_FIELD = "Code"
YEAR_FIELD = "Year"
CASES_FIELD = "Incidence - HIV/AIDS - Sex: Both - Age: All Ages (Number)"
RECORD_FIELDS = {
    "entity": ENTITY_FIELD,
    "code": CODE_FIELD,
    "yr": YEAR_FIELD,
    "cases": CASES_FIELD,
}

CSV_LINES = "file_name string, line_no bigint, line_text string"
TOPIC_MESSAGES = "msg_offset bigint, sent_at timestamp_ntz, payload binary"
OBSERVATIONS = "obs_id bigint, entity string, code string, yr int, cases int, reported_at timestamp_ntz"
CASE_HISTORY = "entity string, code string, yr int, cases string"
STORED_FORECASTS = "entity string, code string, yr int, predicted_cases double"
FORECAST_WRITES = (
    f"write_id bigint, run_id bigint, written_at timestamp_ntz, {STORED_FORECASTS}"
)
VIEW_REQUESTS = "request_id bigint, entities array<string>, from_yr int, to_yr int"
REGION_MEMBERS = "region string, entity string, code string"
REGION_CASES = "office_id bigint, region string, yr int, cases bigint"
POPULATIONS = "entity string, yr int, population bigint"
