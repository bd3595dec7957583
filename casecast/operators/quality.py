"""Data quality reports on missing, malformed and duplicate records in the model and dashboard inputs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.functions.numbers import (
    keep_digits_and_dots,
    percent_change,
    percent_of,
    scrubbed_count,
)
from casecast.functions.places import folded_name
from casecast.operators.ordering import running_max
from casecast.operators.series import year_ordered_window, not_null
from casecast.operators.skew import join_lookup
from casecast.schemas import SERIES_KEYS
from casecast.sources import messages
from casecast.sources.files import materialize
from casecast.sources.uploads import HEADER_PREFIX

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def audit_uploads(parsed_lines: DataFrame) -> DataFrame:
    """Validate each file's header and count its lines by kind and its missing or invalid fields."""
    kind, text = F.col("kind"), F.col("line_text")
    is_valid_header = text.startswith(HEADER_PREFIX) | text.startswith(
        BYTE_ORDER_MARK + HEADER_PREFIX
    )
    line_metrics = {
        "n_empty": "empty",
        "n_records": "record",
        "n_malformed": "malformed",
    }
    field_metrics = {
        "n_no_entity": "entity",
        "n_no_code": "code",
        "n_bad_yr": "yr",
        "n_bad_cases": "cases",
    }
    return parsed_lines.groupBy("file_name").agg(
        F.bool_or((kind == "header") & is_valid_header).alias("header_ok"),
        *(
            F.count_if(kind == line_kind).alias(name)
            for name, line_kind in line_metrics.items()
        ),
        *(
            F.count_if((kind == "record") & F.isnull(field)).alias(name)
            for name, field in field_metrics.items()
        ),
    )


def daily_message_health(decoded: DataFrame) -> DataFrame:
    """Count messages per send date, classified as usable for fitting or by their first validation failure."""
    route = messages.classify_message()
    status = (
        F.when(route != messages.ACCEPTED, route)
        .when(F.isnull("yr"), "no_yr")
        .when(F.isnull("cases"), "no_cases")
        .otherwise("usable")
    )
    statuses = (messages.MALFORMED, messages.NO_KEY, "no_yr", "no_cases", "usable")
    return (
        decoded.select(
            F.col("sent_at").cast("date").alias("sent_day"), status.alias("verdict")
        )
        .groupBy("sent_day")
        .agg(
            F.count("*").alias("n_messages"),
            *(
                F.count_if(F.col("verdict") == name).alias(f"n_{name}")
                for name in statuses
            ),
        )
    )


def profile_series(observations: DataFrame, min_rows: int = 2) -> DataFrame:
    """Profile each series' row count, value ranges and null counts. Null keys are grouped like any other key.

    Distinct years are counted with a bitmap per 64-year bucket; ``count_distinct`` would shuffle one row per year.
    """
    bucket_stats = observations.groupBy(
        *SERIES_KEYS, F.shiftright("yr", 6).alias("span")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("yr")).alias("n_null_yr"),
        F.count_if(F.isnull("cases")).alias("n_null_cases"),
        F.coalesce(
            F.bit_count(F.bit_or(F.expr("shiftleft(1L, yr & 63)"))), F.lit(0)
        ).alias("n_years"),
        F.min("yr").alias("first_yr"),
        F.max("yr").alias("last_yr"),
        F.min("cases").alias("min_cases"),
        F.max("cases").alias("max_cases"),
    )
    return bucket_stats.groupBy(*SERIES_KEYS).agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_rows", "n_null_yr", "n_null_cases", "n_years")
        ),
        F.min("first_yr").alias("first_yr"),
        F.max("last_yr").alias("last_yr"),
        F.min("min_cases").alias("min_cases"),
        F.max("max_cases").alias("max_cases"),
        (F.sum("n_rows") >= min_rows).alias("enough_rows"),
    )


def find_gaps(points: DataFrame) -> DataFrame:
    """Return the ranges of missing years between consecutive points in each series."""
    yr = F.col("yr")
    previous_yr = F.col("previous_yr")
    return (
        points.withColumn("previous_yr", F.lag("yr").over(year_ordered_window()))
        .withColumn("n_missing", yr.cast("long") - previous_yr - 1)
        .filter(F.col("n_missing") > 0)
        .select(
            *SERIES_KEYS,
            (previous_yr + 1).alias("gap_from"),
            (yr - 1).alias("gap_to"),
            "n_missing",
        )
    )


def profile_corrections(deduplicated: DataFrame) -> DataFrame:
    """Count resent and revised values per year in the output of ``deduplicate_reports``.

    ``revision_pct`` is the percent change in the yearly total from the first reports to the current ones.
    """
    first = F.col("first_cases")
    current = F.col("cases")
    return (
        deduplicated.filter(not_null("cases"))
        .groupBy("yr")
        .agg(
            F.count("*").alias("n_figures"),
            F.count_if(F.col("n_rows") > 1).alias("n_resent"),
            F.count_if(current > first).alias("n_raised"),
            F.count_if(current < first).alias("n_lowered"),
            percent_change(F.sum(current), F.sum(first)).alias("revision_pct"),
        )
    )


def profile_delays(
    observations: DataFrame, watermark_hours: Sequence[int] = (0, 1, 6, 24, 168, 720)
) -> DataFrame:
    """Count the late reports that each candidate watermark delay would drop.

    As with a watermark, a report's delay is how far its event time lags the maximum event time seen so far.
    """
    timestamped = observations.filter(not_null("reported_at")).select(
        "obs_id", "reported_at"
    )
    delay = F.col("newest") - F.col("reported_at")
    late_counts = (
        F.struct(
            F.lit(hours).alias("wait_hours"),
            F.count_if(delay > timedelta(hours=hours)).alias("n_missed"),
        )
        for hours in watermark_hours
    )
    return (
        running_max(timestamped, ["obs_id"], "reported_at", "newest")
        .agg(F.count("*").alias("n_reports"), F.array(*late_counts).alias("waits"))
        .filter(F.col("n_reports") > 0)
        .select(F.inline("waits"), "n_reports")
        .withColumn("missed_pct", percent_of(F.col("n_missed"), F.col("n_reports")))
    )


def find_key_conflicts(observations: DataFrame) -> DataFrame:
    """Find series that share a normalized name but differ in spelling or code, flagging the largest as ``is_main``."""
    row_counts = (
        observations.filter(not_null(*SERIES_KEYS))
        .groupBy(*SERIES_KEYS)
        .agg(F.count("*").alias("n_rows"))
    )
    series = materialize(
        row_counts.withColumn("folded_name", folded_name(F.col("entity"))), "spellings"
    )
    sort_key = F.struct((-F.col("n_rows")).alias("size"), *SERIES_KEYS)
    name_groups = series.groupBy("folded_name").agg(
        F.count("*").alias("n_series"), F.min(sort_key).alias("main")
    )
    conflicts = join_lookup(
        series, name_groups.filter(F.col("n_series") > 1), ["folded_name"]
    )
    return conflicts.select(
        *SERIES_KEYS,
        "folded_name",
        "n_series",
        "n_rows",
        (sort_key == F.col("main")).alias("is_main"),
    )


def audit_history_cleaning(history: DataFrame) -> DataFrame:
    """Summarize raw count strings by year and display cleaning outcome: zeroed, unreadable, altered or plain."""
    text, value = F.col("cases"), F.col("value")
    effect = (
        F.when(keep_digits_and_dots(text) == "", "zeroed")
        .when(value.isNull(), "unreadable")
        .when(text.rlike("[^0-9.,]"), "altered")
        .otherwise("plain")
    )
    return (
        history.withColumn("value", scrubbed_count(text))
        .groupBy("yr", effect.alias("effect"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("entity").alias("n_entities"),
            F.sum(value).alias("total_cases"),
        )
    )
