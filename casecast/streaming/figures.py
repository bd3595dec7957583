"""Maintain one case count per series and year across micro-batches, allowing new reports to replace old ones.

A streaming aggregate cannot retract a replaced value, so the counts are stored in a keyed table with one row
per series. Each batch reads only the pages that contain its series and writes only those series.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.operators.series import not_null
from casecast.schemas import SERIES_KEYS, SERIES_YEAR_KEYS
from casecast.sources.tables import KeyedTable
from casecast.streaming.runner import cached

CASE_COUNT_SCHEMA = "struct<yr: int, priority: bigint, tiebreak: bigint, cases: int>"


def case_counts_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of case counts per series.

    ``figures`` is sorted by year. ``changed`` indicates whether the batch that wrote the row changed a count.
    """
    return KeyedTable(
        spark,
        location,
        f"entity string, code string, figures array<{CASE_COUNT_SCHEMA}>, changed boolean",
        SERIES_KEYS,
    )


def select_highest_priority_reports(reports: DataFrame) -> DataFrame:
    """Return one row per series, with each year's top-ranked complete report in the ``arrived`` array.

    Reports are ranked by descending ``priority``, then descending ``tiebreak``; both must be non-null integers.
    """
    report = F.struct("yr", "priority", "tiebreak", "cases").cast(CASE_COUNT_SCHEMA)
    top_per_year = (
        reports.filter(not_null(*SERIES_YEAR_KEYS, "cases"))
        .groupBy(*SERIES_YEAR_KEYS)
        .agg(F.max(report).alias("best"))
    )
    return top_per_year.groupBy(*SERIES_KEYS).agg(
        F.collect_list("best").alias("arrived")
    )


def _merge(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Merge incoming reports with the existing counts, keeping the last entry in sort order for each year."""
    old = F.col("old")
    new = F.col("figures")
    candidates = F.col("rivals")
    deduplicated = F.filter(
        candidates,
        lambda report, index: ~report.yr.eqNullSafe(F.get(candidates, index + 1).yr),
    )
    return (
        updates.join(
            existing.select(*SERIES_KEYS, F.col("figures").alias("old")),
            list(SERIES_KEYS),
            "left",
        )
        .withColumn(
            "rivals", F.sort_array(F.concat(F.coalesce(old, F.array()), "arrived"))
        )
        .withColumn("figures", deduplicated)
        .withColumn("changed", ~new.cases.eqNullSafe(old.cases))
    )


def upsert_case_counts(table: KeyedTable, reports: DataFrame, label: str) -> DataFrame:
    """Idempotently upsert a batch of reports and return all data points of the series whose counts changed."""
    if not table.versions.include(label):
        updates = select_highest_priority_reports(reports)
        with cached(updates):
            table.upsert(_merge(updates, table.read(keys=updates)), label)
    return (
        table.written(label)
        .filter("changed")
        .select(*SERIES_KEYS, F.inline("figures"))
        .select(*SERIES_YEAR_KEYS, "cases")
    )
