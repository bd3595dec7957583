"""Streaming jobs that update trend lines and forecasts as reports arrive. Late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casecast.functions.numbers import at_least_zero
from casecast.functions.regression import fit_line, predict_at_year
from casecast.models import line
from casecast.operators.series import not_null
from casecast.schemas import SERIES_KEYS, SERIES_YEAR_KEYS, TARGET_YEAR
from casecast.sources.messages import decode
from casecast.sources.stores import forecast_table, model_table, written_now
from casecast.sources.topic import open_topic
from casecast.streaming.figures import case_counts_table, upsert_case_counts
from casecast.streaming.runner import start_stream

LOWEST_PRIORITY = -(2**63)


def start_trend_lines(
    reports: DataFrame, models: str, progress: str, catch_up: bool = False
) -> StreamingQuery:
    """Fit a trend line per series to all complete reports, including duplicates, and upsert it into the model table."""
    table = model_table(reports.sparkSession, models)
    trend_lines = line.filter_valid_models(
        line.fit_lines(reports.filter(not_null(*SERIES_YEAR_KEYS, "cases")))
    )
    return start_stream(
        trend_lines,
        table.upsert,
        progress,
        done=table.versions.include,
        catch_up=catch_up,
    )


def _start_forecast_stream(
    reports: DataFrame, forecasts: str, progress: str, year: int, catch_up: bool
) -> StreamingQuery:
    """Forecast from the report with the highest ``priority``, then ``tiebreak``, for each series and year."""
    table = forecast_table(reports.sparkSession, forecasts)

    def write_batch(batch: DataFrame, label: str) -> None:
        points = upsert_case_counts(
            case_counts_table(batch.sparkSession, f"{progress}/figures"), batch, label
        )
        trend_lines = points.groupBy(*SERIES_KEYS).agg(
            F.count("*").alias("n_years"), fit_line().alias("line")
        )
        updated_forecasts = trend_lines.filter(
            F.col("n_years") >= line.MIN_ROWS
        ).select(
            *SERIES_KEYS,
            F.lit(year).alias("yr"),
            "n_years",
            "line.slope",
            at_least_zero(predict_at_year(F.col("line"), year)).alias(
                "predicted_cases"
            ),
        )
        table.upsert(written_now(updated_forecasts), label)

    return start_stream(
        reports, write_batch, progress, done=table.versions.include, catch_up=catch_up
    )


def start_topic_forecasts(
    spark: SparkSession,
    topic: str,
    forecasts: str,
    progress: str,
    year: int = TARGET_YEAR,
    catch_up: bool = False,
) -> StreamingQuery:
    """Forecast from the first complete message of each series and year, ignoring replays and corrections."""
    ranked = decode(open_topic(spark, topic).read_stream()).select(
        *SERIES_YEAR_KEYS,
        "cases",
        F.bitwise_not("msg_offset").alias("priority"),
        F.lit(0).alias("tiebreak"),
    )
    return _start_forecast_stream(ranked, forecasts, progress, year, catch_up)


def start_corrected_forecasts(
    reports: DataFrame,
    forecasts: str,
    progress: str,
    year: int = TARGET_YEAR,
    catch_up: bool = False,
) -> StreamingQuery:
    """Forecast from the latest report by event time for each series and year, even if reports arrive out of order.

    A report with a null ``reported_at`` is treated as the oldest. Ties are resolved by keeping the last to arrive.
    """
    event_micros = (
        F.col("reported_at") - F.lit("1970-01-01").cast("timestamp_ntz")
    ).cast("decimal(19, 6)") * 1_000_000
    priority = F.coalesce(event_micros.cast("long"), F.lit(LOWEST_PRIORITY))
    ranked = reports.select(
        *SERIES_YEAR_KEYS,
        "cases",
        priority.alias("priority"),
        F.col("obs_id").alias("tiebreak"),
    )
    return _start_forecast_stream(ranked, forecasts, progress, year, catch_up)
