"""Sensitivity of the forecasts to how data quality issues in the feed are handled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.functions.numbers import at_least_zero, percent_change
from casecast.functions.regression import (
    fit_line,
    predict_at_year,
    fit_line_from_summaries,
)
from casecast.models import line
from casecast.operators.series import not_null
from casecast.schemas import SERIES_KEYS, SERIES_YEAR_KEYS, TARGET_YEAR


def measure_replay_sensitivity(
    reports: DataFrame, year: int = TARGET_YEAR
) -> DataFrame:
    """Compare forecasts with and without deduplication for each valid series that has duplicate years.

    Fitting on all reports, rather than the latest per year, overweights replayed years and includes superseded values.
    """
    summaries = F.collect_list(
        F.when(not_null("cases"), F.struct("yr", "n_cases", "mean_cases"))
    )
    return (
        reports.filter(not_null(*SERIES_KEYS))
        .groupBy(*SERIES_YEAR_KEYS)
        .agg(
            F.count("cases").alias("n_cases"),
            F.avg("cases").alias("mean_cases"),
            F.max_by("cases", F.when(not_null("cases"), F.col("obs_id"))).alias(
                "cases"
            ),
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.bool_and(not_null("yr")).alias("dated"),
            F.sum("n_cases").alias("n_reports"),
            F.count("cases").alias("n_points"),
            at_least_zero(predict_at_year(fit_line(), year)).alias("predicted_current"),
            at_least_zero(
                predict_at_year(fit_line_from_summaries(summaries), year)
            ).alias("predicted_all"),
        )
        .filter(
            F.col("dated")
            & (F.col("n_points") >= line.MIN_ROWS)
            & (F.col("n_reports") > F.col("n_points"))
        )
        .drop("dated")
        .withColumn(
            "distortion_pct",
            percent_change(F.col("predicted_all"), F.col("predicted_current")),
        )
    )


def measure_decoding_sensitivity(
    decoded_reports: DataFrame, year: int = TARGET_YEAR
) -> DataFrame:
    """Compare forecasts under lenient and strict decoding for each series that is valid under lenient decoding.

    ``predicted_strict`` is null when strict decoding invalidates the series by yielding a null year or no counts.
    """
    strict_forecast = at_least_zero(
        predict_at_year(fit_line(where=~F.col("cases_recovered")), year)
    )
    series = decoded_reports.groupBy(*SERIES_KEYS).agg(
        *line.row_counts(),
        F.count_if(F.col("yr_recovered") | F.col("cases_recovered")).alias(
            "n_recovered"
        ),
        at_least_zero(predict_at_year(fit_line(), year)).alias("predicted_cases"),
        F.when(~F.bool_or("yr_recovered"), strict_forecast).alias("predicted_strict"),
    )
    return series.filter(line.status() == line.OK).drop("n_undated", "n_train")
