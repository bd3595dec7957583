"""Streaming jobs that ingest reports from the upload folder into clean tables and track ingestion metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casecast.operators.series import not_null
from casecast.schemas import SERIES_KEYS, SERIES_YEAR_KEYS
from casecast.sources import messages
from casecast.sources.tables import KeyedTable, Table
from casecast.sources.topic import open_topic
from casecast.sources.uploads import read_uploads_stream
from casecast.streaming.runner import (
    cached,
    is_new_group,
    start_stream,
    with_batch_time,
)

DECODED_SCHEMA = "msg_offset bigint, sent_at timestamp_ntz, route string, entity string, code string, yr int, cases int"


def decoded_table(spark: SparkSession, location: str) -> Table:
    """Return the table of decoded messages that have a series key."""
    return Table(spark, location, DECODED_SCHEMA)


def quarantine_table(spark: SparkSession, location: str) -> Table:
    """Return the table of rejected messages, with their raw payload and the rejection reason in ``route``."""
    return Table(spark, location, f"{DECODED_SCHEMA}, payload binary")


def first_reports_table(spark: SparkSession, location: str) -> Table:
    """Return the table holding the first report for each series and year."""
    return Table(
        spark, location, "entity string, code string, yr int, obs_id bigint, cases int"
    )


def hourly_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of counts per event-time hour: reports, complete reports and series with a complete report."""
    schema = "hour_start timestamp_ntz, n_rows bigint, n_usable bigint, n_series bigint"
    return KeyedTable(spark, location, schema, key=["hour_start"])


def start_publishing(
    spark: SparkSession, uploads: str, topic: str, progress: str, catch_up: bool = False
) -> StreamingQuery:
    """Publish the records of each new CSV file in the upload folder, processing each file once."""
    encoded = messages.encode(read_uploads_stream(spark, uploads))
    return start_stream(
        encoded, open_topic(spark, topic).publish, progress, catch_up=catch_up
    )


def start_decoding(
    spark: SparkSession,
    topic: str,
    decoded: str,
    quarantine: str,
    progress: str,
    catch_up: bool = False,
) -> StreamingQuery:
    """Append each message exactly once to either the decoded table or the quarantine table."""
    is_accepted = F.col("route") == messages.ACCEPTED
    sinks = [
        (decoded_table(spark, decoded), is_accepted),
        (quarantine_table(spark, quarantine), ~is_accepted),
    ]

    def write_batch(batch: DataFrame, label: str) -> None:
        with cached(batch):
            for table, condition in sinks:
                if not table.versions.include(label):
                    table.append(batch.filter(condition), label)

    routed = (
        messages.decode(open_topic(spark, topic).read_stream())
        .withColumn("route", messages.classify_message())
        .withColumn("payload", F.when(~is_accepted, F.col("payload")))
        .select("msg_offset", "sent_at", "route", *SERIES_YEAR_KEYS, "cases", "payload")
    )
    return start_stream(routed, write_batch, progress, catch_up=catch_up)


def start_deduplicating(
    reports: DataFrame, first_reports: str, progress: str, catch_up: bool = False
) -> StreamingQuery:
    """Append the first report for each series and year, dropping duplicates no matter how late they arrive."""
    table = first_reports_table(reports.sparkSession, first_reports)
    deduplicated = (
        with_batch_time(reports.filter(not_null(*SERIES_YEAR_KEYS)))
        .groupBy(*SERIES_YEAR_KEYS)
        .agg(
            F.min("obs_id").alias("obs_id"),
            F.min_by("cases", "obs_id").alias("cases"),
            is_new_group().alias("new"),
        )
        .filter("new")
    )
    return start_stream(
        deduplicated,
        table.append,
        progress,
        done=table.versions.include,
        catch_up=catch_up,
    )


def start_counting_hours(
    reports: DataFrame, hourly: str, progress: str, catch_up: bool = False
) -> StreamingQuery:
    """Maintain counts per event-time hour, upserting only the hours affected by each batch.

    Structured Streaming has no exact distinct count, so the state holds one group per hour for the running counts
    and one per hour and series. Each batch increments an hour's series count by its number of new series groups.
    """
    table = hourly_table(reports.sparkSession, hourly)

    def write_batch(batch: DataFrame, label: str) -> None:
        hourly_counts = batch.groupBy("hour_start").agg(
            F.max("n_rows").alias("n_rows"),
            F.max("n_usable").alias("n_usable"),
            F.count_if(F.col("new") & not_null("series")).alias("n_new"),
        )
        existing = table.read().select("hour_start", "n_series")
        n_series = F.coalesce("n_series", F.lit(0)) + F.col("n_new")
        table.upsert(
            hourly_counts.join(existing, "hour_start", "left").withColumn(
                "n_series", n_series
            ),
            label,
        )

    day = F.col("reported_at").cast("date").cast("timestamp_ntz")
    hour = day + F.make_dt_interval(hours=F.hour("reported_at"))
    series = F.when(not_null(*SERIES_YEAR_KEYS, "cases"), F.struct(*SERIES_KEYS))
    group_counts = (
        with_batch_time(reports.filter(not_null("reported_at")))
        .select(
            hour.alias("hour_start"),
            series.alias("series"),
            series.isNotNull().alias("usable"),
            "batch_time",
        )
        .groupingSets(
            [["hour_start"], ["hour_start", "series"]], "hour_start", "series"
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("usable").alias("n_usable"),
            is_new_group().alias("new"),
        )
    )
    return start_stream(
        group_counts,
        write_batch,
        progress,
        done=table.versions.include,
        catch_up=catch_up,
    )
