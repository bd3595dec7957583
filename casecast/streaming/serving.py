"""Streaming jobs that serve the dashboard: upsert forecasts, rank them and compare them with incoming reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casecast.functions.numbers import is_finite, percent_of
from casecast.jobs.writes import apply_writes
from casecast.operators.cleaning import prepare_display_forecasts
from casecast.operators.panels import TOP_PLACES, forecast_rank_order, top_forecasts
from casecast.operators.revisions import get_latest_writes
from casecast.operators.series import not_null
from casecast.operators.skew import join_lookup
from casecast.schemas import SERIES_KEYS, SERIES_YEAR_KEYS, TARGET_YEAR
from casecast.sources.stores import forecast_table, read_forecasts
from casecast.sources.tables import BUCKET, KeyedTable, Table
from casecast.streaming.runner import start_stream


def ranking_table(spark: SparkSession, location: str) -> Table:
    """Return the table of the highest current forecasts, with the total across all forecasts on each row."""
    return Table(
        spark,
        location,
        "rank_no int, entity string, code string, predicted_cases double, total_cases double",
    )


def forecast_errors_table(spark: SparkSession, location: str) -> Table:
    """Return the table of reports and their forecasts, with the error in cases and as a percentage of the forecast."""
    schema = """
        obs_id bigint, entity string, code string, yr int, cases int,
        predicted_cases double, miss_cases double, miss_pct double
    """
    return Table(spark, location, schema)


def start_applying_writes(
    writes: DataFrame,
    forecasts: str,
    rejects: str,
    progress: str,
    catch_up: bool = False,
) -> StreamingQuery:
    """Upsert each batch of writes. The table is last-write-wins, so late and replayed writes are safe."""

    def write_batch(batch: DataFrame, label: str) -> None:
        apply_writes(batch, forecasts, rejects, label)

    is_committed = forecast_table(writes.sparkSession, forecasts).versions.include
    return start_stream(
        writes, write_batch, progress, done=is_committed, catch_up=catch_up
    )


def _summary_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table holding the total and top 20 for each forecast table bucket. The bucket count is fixed."""
    top_forecasts_type = (
        "array<struct<entity: string, code: string, predicted_cases: double>>"
    )
    return KeyedTable(
        spark,
        location,
        f"bucket int, total_cases double, leaders {top_forecasts_type}",
        ["bucket"],
    )


def _update_summaries(summaries: KeyedTable, source: KeyedTable, year: int) -> None:
    """Recompute the summaries of buckets modified by any writer since the last summarized table version."""
    version = source.state()
    changed = source.changed_buckets(summaries.versions.include)
    forecasts = prepare_display_forecasts(
        source.read() if changed is None else changed, year
    ).select("*", source.bucket())
    rank = F.row_number().over(
        Window.partitionBy(BUCKET).orderBy(*forecast_rank_order())
    )
    bucket_summaries = (
        forecasts.withColumn(
            "leader",
            F.when(rank <= TOP_PLACES, F.struct(*SERIES_KEYS, "predicted_cases")),
        )
        .groupBy(F.col(BUCKET).alias("bucket"))
        .agg(
            F.sum("predicted_cases").alias("total_cases"),
            F.collect_list("leader").alias("leaders"),
        )
    )
    if changed is None:
        summaries.replace(bucket_summaries, version)
    else:
        summaries.upsert(bucket_summaries, version)


def start_ranking(
    writes: DataFrame,
    forecasts: str,
    ranking: str,
    progress: str,
    year: int = TARGET_YEAR,
    catch_up: bool = False,
) -> StreamingQuery:
    """Upsert each batch of writes for a year, then publish the top 20 and the total of the table's forecasts.

    A batch reads only the buckets containing its keys. Each bucket's top 20 is recomputed from all its forecasts,
    so the ranking stays exact when a top forecast is revised downward.
    """
    current = forecast_table(writes.sparkSession, forecasts)
    table = ranking_table(writes.sparkSession, ranking)

    def write_batch(batch: DataFrame, label: str) -> None:
        current.upsert(get_latest_writes(batch), label)
        summaries = _summary_table(batch.sparkSession, f"{progress}/summaries")
        _update_summaries(summaries, current, year)
        buckets = summaries.read()
        total = buckets.agg(F.sum("total_cases")).scalar()
        table.replace(
            top_forecasts(buckets.select(F.inline("leaders"))).withColumn(
                "total_cases", total
            ),
            label,
        )

    target_year_writes = writes.filter(F.col("yr") == year)
    return start_stream(
        target_year_writes,
        write_batch,
        progress,
        done=table.versions.include,
        catch_up=catch_up,
    )


def compare_with_forecasts(reports: DataFrame, stored: DataFrame) -> DataFrame:
    """Join reports that have a case count to finite forecasts on series and year, and add the forecast error."""
    predicted = F.col("predicted_cases")
    error = F.col("cases") - predicted
    forecasts = stored.filter(is_finite(predicted)).select(*SERIES_YEAR_KEYS, predicted)
    # Most reports are for years before the earliest forecast, so filter them out before the shuffle.
    recent = reports.filter(
        not_null(*SERIES_YEAR_KEYS, "cases")
        & (F.col("yr") >= stored.agg(F.min("yr")).scalar())
    )
    return join_lookup(recent, forecasts, SERIES_YEAR_KEYS).withColumns(
        {"miss_cases": error, "miss_pct": percent_of(error, predicted)}
    )


def start_comparing(
    reports: DataFrame,
    forecasts: str,
    misses: str,
    progress: str,
    catch_up: bool = False,
) -> StreamingQuery:
    """Compare each incoming report with the forecast stored at processing time and append the result exactly once."""
    table = forecast_errors_table(reports.sparkSession, misses)

    def write_batch(batch: DataFrame, label: str) -> None:
        table.append(
            compare_with_forecasts(
                batch, read_forecasts(batch.sparkSession, forecasts)
            ),
            label,
        )

    return start_stream(
        reports, write_batch, progress, done=table.versions.include, catch_up=catch_up
    )
