"""Ingestion queries: publish CSV files to the topic and decode its messages into typed reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.jobs import ingest
from casecast.operators import quality
from casecast.plans.inputs import topic_messages
from casecast.plans.shared_sql import (
    CLEAN_CODE,
    DECODED_CTE,
    RECORDS_CTE,
    RECOVERED_CTE,
    parse_integer,
)
from casecast.schemas import CASES_FIELD, SERIES_YEAR_KEYS
from casecast.sources import messages
from casecast.sources.dataset import load
from casecast.sources.files import create_scratch_folder
from casecast.sources.stores import history_table
from casecast.sources.topic import open_topic
from casecast.sources.uploads import restore_uploads, restore_uploads_with_headers


def publish_csv_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the uploaded CSV files to a new topic and return each message with its decoded record."""
    scratch_dir = create_scratch_folder(spark, "publish")
    restore_uploads(load(spark, data_dir, "csv_lines"), f"{scratch_dir}/uploads")
    ingest.publish_uploads(spark, f"{scratch_dir}/uploads", f"{scratch_dir}/topic")
    published = messages.decode(open_topic(spark, f"{scratch_dir}/topic").read())
    return published.select(
        *SERIES_YEAR_KEYS, "cases", F.col("payload").cast("string").alias("message")
    )


PUBLISH_CSV_TO_TOPIC_SQL = f"""
WITH {RECORDS_CTE}
SELECT entity, code, yr, cases,
       json_object('Entity', entity, 'Code', code, 'Year', yr, '{CASES_FIELD}', cases)::VARCHAR AS message
FROM records
"""


def publish_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish CSV files with columns mapped by header name, and return all messages and rejected lines."""
    scratch_dir = create_scratch_folder(spark, "publish")
    restore_uploads_with_headers(
        load(spark, data_dir, "csv_lines"), f"{scratch_dir}/uploads"
    )
    ingest.publish_by_header(
        spark,
        f"{scratch_dir}/uploads",
        f"{scratch_dir}/topic",
        f"{scratch_dir}/quarantine",
    )
    published = messages.decode(
        open_topic(spark, f"{scratch_dir}/topic").read()
    ).select(
        F.col("origin").alias("file_name"),
        *SERIES_YEAR_KEYS,
        "cases",
        F.col("payload").cast("string").alias("message"),
    )
    return published.unionByName(
        spark.read.parquet(f"{scratch_dir}/quarantine"), allowMissingColumns=True
    )


PUBLISH_CSV_BY_HEADER_SQL = f"""
WITH {RECORDS_CTE.replace("|| line_text", "|| if(line_no = 1, ltrim(line_text, chr(65279)), line_text)")},
headers AS (
    SELECT file_name, [coalesce(field, '') FOR field IN fields] AS names
    FROM split_lines WHERE line_no = 1 AND ltrim(line_text, chr(65279)) <> ''
),
lines AS (
    SELECT file_name, line_text, names, if(len(fields) = len(names), fields, NULL) AS cells
    FROM split_lines LEFT JOIN headers USING (file_name) WHERE line_no > 1 AND line_text <> ''
)
SELECT file_name, cells[list_position(names, 'Entity')] AS entity, cells[list_position(names, 'Code')] AS code,
       {parse_integer("cells[list_position(names, 'Year')]")} AS yr,
       {parse_integer(f"cells[list_position(names, '{CASES_FIELD}')]")} AS cases,
       CASE WHEN cells IS NOT NULL THEN '{{' || array_to_string([
           to_json(names[place]) || ':' || coalesce(
               if(names[place] IN ('Year', '{CASES_FIELD}'), to_json({parse_integer("cells[place]")}),
                  to_json(cells[place])), 'null')
           FOR place IN range(1, len(names) + 1) IF list_position(names, names[place]) = place
       ], ',') || '}}' END AS message,
       if(cells IS NULL, line_text, NULL) AS rejected_text
FROM lines
"""


def load_history_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploaded CSV files into a copy of the history table and return the updated table."""
    scratch_dir = create_scratch_folder(spark, "history")
    restore_uploads(load(spark, data_dir, "csv_lines"), f"{scratch_dir}/uploads")
    table = history_table(spark, f"{scratch_dir}/history")
    table.replace(load(spark, data_dir, "case_history"))
    ingest.load_history(spark, f"{scratch_dir}/uploads", f"{scratch_dir}/history")
    return table.read()


LOAD_HISTORY_FROM_CSV_SQL = f"""
WITH {RECORDS_CTE},
loaded AS (
    SELECT * FROM (SELECT entity, {CLEAN_CODE} AS code, yr, cases, file_name FROM records)
    WHERE entity IS NOT NULL AND yr IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity, code, yr ORDER BY file_name DESC, cases DESC NULLS LAST) = 1
)
SELECT entity, code, yr, cases::VARCHAR AS cases, file_name FROM loaded
UNION ALL
SELECT old.*, NULL FROM (SELECT entity, {CLEAN_CODE} AS code, yr, cases FROM case_history) AS old
ANTI JOIN loaded ON old.entity = loaded.entity AND old.yr = loaded.yr AND old.code IS NOT DISTINCT FROM loaded.code
"""


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines from the uploaded CSV files and return data quality metrics per file."""
    return ingest.validate_uploads(
        load(spark, data_dir, "csv_lines"),
        f"{create_scratch_folder(spark, 'audit')}/quarantine",
    )


CSV_FILE_AUDIT_SQL = rf"""
WITH {RECORDS_CTE},
lines AS (
    SELECT *, line_no > 1 AND len(fields) = 4 AS is_record FROM split_lines LEFT JOIN records USING (file_name, line_no)
)
SELECT file_name,
       bool_or(line_no = 1 AND regexp_matches(line_text, '^\x{{FEFF}}?Entity,Code,Year,')) AS header_ok,
       count(*) FILTER (line_no > 1 AND line_text = '') AS n_empty,
       count(*) FILTER (is_record) AS n_records,
       count(*) FILTER (line_no > 1 AND line_text <> '' AND NOT is_record) AS n_malformed,
       count(*) FILTER (is_record AND entity IS NULL) AS n_no_entity,
       count(*) FILTER (is_record AND code IS NULL) AS n_no_code,
       count(*) FILTER (is_record AND yr IS NULL) AS n_bad_yr,
       count(*) FILTER (is_record AND cases IS NULL) AS n_bad_cases
FROM lines GROUP BY file_name
"""


def decode_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all topic messages into typed columns using the fixed schema."""
    decoded = messages.decode(topic_messages(spark, data_dir))
    return decoded.select(
        "msg_offset", "malformed", *SERIES_YEAR_KEYS, "cases", "sent_text"
    )


DECODE_TOPIC_SQL = f"WITH {DECODED_CTE} SELECT msg_offset, malformed, entity, code, yr, cases, sent_text FROM decoded"


def recover_topic_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode well-formed messages leniently, recovering years and counts that the fixed schema cannot parse."""
    recovered = messages.decode_leniently(topic_messages(spark, data_dir))
    return recovered.select(
        "msg_offset", *SERIES_YEAR_KEYS, "cases", "yr_recovered", "cases_recovered"
    )


RECOVER_TOPIC_VALUES_SQL = f"WITH {RECOVERED_CTE} SELECT * FROM recovered"


def message_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages usable by the forecast job per day, and the unusable ones by reason."""
    return quality.daily_message_health(
        messages.decode(topic_messages(spark, data_dir))
    )


MESSAGE_HEALTH_DAILY_SQL = f"""
WITH {DECODED_CTE}
SELECT sent_at::DATE AS sent_day, count(*) AS n_messages,
       count(*) FILTER (malformed) AS n_malformed,
       count(*) FILTER (NOT malformed AND NOT keyed) AS n_no_key,
       count(*) FILTER (keyed AND yr IS NULL) AS n_no_yr,
       count(*) FILTER (keyed AND yr IS NOT NULL AND cases IS NULL) AS n_no_cases,
       count(*) FILTER (keyed AND yr IS NOT NULL AND cases IS NOT NULL) AS n_usable
FROM (SELECT *, entity IS NOT NULL AND code IS NOT NULL AS keyed FROM decoded) GROUP BY sent_day
"""
