"""Per-series linear regression: fitting, forecasting and residual analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.functions.numbers import at_least_zero, percent_of
from casecast.functions.regression import fit_line, fitted_value_over, predict_at_year
from casecast.operators.series import not_null, series_window
from casecast.operators.skew import find_hot_keys, join_lookup
from casecast.schemas import SERIES_KEYS, SERIES_YEAR_KEYS, TARGET_YEAR
from casecast.sources.files import materialize

MIN_ROWS = 2

OK = "ok"
NULL_KEY = "null_key"
INSUFFICIENT_ROWS = "insufficient_rows"
NULL_FEATURE = "null_feature"
EMPTY_TRAIN = "empty_train"
EMPTY_HOLDOUT = "empty_holdout"


def row_counts() -> list[Column]:
    """Return aggregate expressions counting all rows, rows with a null year and rows usable for training."""
    return [
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("yr")).alias("n_undated"),
        F.count_if(not_null("yr", "cases")).alias("n_train"),
    ]


def status(required_keys: Sequence[str] = SERIES_KEYS) -> Column:
    """Return a series' first validation failure, or ``OK``. Requires the ``row_counts`` columns."""
    return (
        F.when(~not_null(*required_keys), NULL_KEY)
        .when(F.col("n_rows") < MIN_ROWS, INSUFFICIENT_ROWS)
        .when(F.col("n_undated") > 0, NULL_FEATURE)
        .when(F.col("n_train") == 0, EMPTY_TRAIN)
        .otherwise(OK)
    )


def fit_lines(
    reports: DataFrame, required_keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return one row per series with its ``status`` and a linear fit of all its reports, including duplicates.

    This is a single aggregation, so it also supports streaming DataFrames. An invalid series gets a
    status other than ``OK`` and does not affect other series.
    """
    series_stats = reports.groupBy(*SERIES_KEYS).agg(
        *row_counts(),
        F.max("yr").alias("last_yr"),
        F.avg("cases").alias("mean_cases"),
        fit_line().alias("line"),
    )
    fit_status = status(required_keys).alias("status")
    return series_stats.select(
        *SERIES_KEYS, fit_status, "n_rows", "n_train", "last_yr", "mean_cases", "line.*"
    )


def filter_valid_models(models: DataFrame) -> DataFrame:
    """Return the models that were fitted successfully."""
    return models.filter(F.col("status") == OK)


def own_line() -> Column:
    """Return a model row's slope and intercept as a struct."""
    return F.struct("slope", "intercept")


def forecast(models: DataFrame, years: Sequence[int] = (TARGET_YEAR,)) -> DataFrame:
    """Return the forecast per valid model and year, as ``raw_cases`` and as ``predicted_cases`` clipped at zero."""
    raw_prediction = predict_at_year(own_line(), F.col("yr"))
    return (
        filter_valid_models(models)
        .withColumn("yr", F.explode(F.lit(sorted(set(years))).cast("array<int>")))
        .select(
            *SERIES_YEAR_KEYS,
            raw_prediction.alias("raw_cases"),
            at_least_zero(raw_prediction).alias("predicted_cases"),
        )
    )


def score_reports(
    reports: DataFrame, models: DataFrame, statuses: Sequence[str] = (OK,)
) -> DataFrame:
    """Add ``fitted`` and ``residual``, keeping reports with a non-null count and a model status in ``statuses``.

    ``models`` must cover every series in ``reports``, because its row counts identify hot keys for the skew join.
    """
    models = materialize(
        models.select(*SERIES_KEYS, "status", "n_rows", "slope", "intercept"), "models"
    )
    coefficients = models.filter(F.col("status").isin(*statuses)).select(
        *SERIES_KEYS, "slope", "intercept"
    )
    hot_keys = find_hot_keys(models, SERIES_KEYS, weight=F.col("n_rows"))
    fitted = predict_at_year(own_line(), F.col("yr"))
    return join_lookup(
        reports.filter(not_null(*SERIES_KEYS, "cases")),
        coefficients,
        SERIES_KEYS,
        hot=hot_keys,
    ).select(
        *reports.columns,
        fitted.alias("fitted"),
        (F.col("cases") - fitted).alias("residual"),
    )


def compare_actual_to_fitted(reports: DataFrame) -> DataFrame:
    """Return actual and fitted counts, with the residual in cases and as a percentage of the actual count."""
    scored = score_reports(reports, fit_lines(reports))
    return scored.withColumn("error_pct", percent_of(F.col("residual"), F.col("cases")))


def with_residuals(points: DataFrame) -> DataFrame:
    """Add ``fitted`` and ``residual`` columns from a linear fit of all points in each series."""
    fitted = points.withColumn("fitted", fitted_value_over(series_window()))
    return fitted.withColumn("residual", F.col("cases") - F.col("fitted"))


def find_outliers(
    points: DataFrame, rmse_multiplier: float = 3.0, min_residual: float = 1.0
) -> DataFrame:
    """Find points whose absolute residual exceeds ``min_residual`` and ``rmse_multiplier`` times the series' RMSE."""
    residual = F.col("residual")
    return (
        with_residuals(points)
        .withColumn(
            "series_rmse", F.sqrt(F.avg(residual * residual).over(series_window()))
        )
        .filter(
            F.abs(residual)
            > F.greatest(F.lit(min_residual), rmse_multiplier * F.col("series_rmse"))
        )
    )
