"""Ingest uploaded CSV files into the topic and the history table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.operators.cleaning import with_clean_code
from casecast.operators.quality import audit_uploads
from casecast.operators.series import not_null
from casecast.schemas import SERIES_YEAR_KEYS
from casecast.session import with_file_scan_tuning
from casecast.sources.files import materialize
from casecast.sources.headed_uploads import read_by_header
from casecast.sources.messages import encode
from casecast.sources.stores import history_table
from casecast.sources.topic import open_topic
from casecast.sources.uploads import malformed_lines, parse_lines, read_uploads

log = logging.getLogger(__name__)


def publish_uploads(spark: SparkSession, uploads_path: str, topic: str) -> None:
    """Publish each CSV record in a directory as a JSON message, blocking until all are written."""
    with with_file_scan_tuning(spark):
        open_topic(spark, topic).publish(encode(read_uploads(spark, uploads_path)))


def publish_by_header(
    spark: SparkSession, uploads_path: str, topic: str, quarantine_path: str
) -> DataFrame:
    """Publish CSV files with any schema, using headers as field names, and return per-file counts on completion.

    Lines that do not match their header are written to ``quarantine_path``, which must not already exist.
    """
    with with_file_scan_tuning(spark):
        lines_df = materialize(read_by_header(spark, uploads_path), "messages")
    is_rejected = F.col("message").isNull()
    lines_df.filter(is_rejected).drop("message").write.parquet(quarantine_path)
    payload = F.col("message").cast("binary").alias("payload")
    origin = F.col("file_name").alias("origin")
    open_topic(spark, topic).publish(
        lines_df.filter(~is_rejected).select(payload, origin)
    )
    if n_rejected := lines_df.filter(is_rejected).count():
        log.warning(
            "%d lines do not fit their header; they are listed by file in %s",
            n_rejected,
            quarantine_path,
        )
    counts = [
        F.count("message").alias("n_published"),
        F.count_if(is_rejected).alias("n_rejected"),
    ]
    return lines_df.groupBy("file_name").agg(*counts)


def validate_uploads(lines_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Validate numbered lines, quarantine malformed ones in a new directory, and return a per-file audit."""
    malformed_lines(lines_df).write.parquet(quarantine_path)
    return audit_uploads(parse_lines(lines_df))


def build_history_rows(records_df: DataFrame) -> DataFrame:
    """Deduplicate uploaded records into one history row per entity, cleaned code and year.

    Keeps the record from the latest upload for each key, breaking ties by the highest count. A null code is a
    valid key value, but records with a null entity or year are dropped.
    """
    latest_record = F.max(F.struct("file_name", "cases"))
    return (
        with_clean_code(records_df.filter(not_null("entity", "yr")))
        .groupBy(*SERIES_YEAR_KEYS)
        .agg(
            latest_record.cases.cast("string").alias("cases"),
            latest_record.file_name.alias("file_name"),
        )
    )


def load_history(spark: SparkSession, uploads_path: str, history_path: str) -> None:
    """Upsert a directory of CSV files into the history table. The load is idempotent.

    Only the loaded rows are written, and the table is not read.
    """
    with with_file_scan_tuning(spark):
        history_table(spark, history_path).upsert(
            build_history_rows(read_uploads(spark, uploads_path))
        )
