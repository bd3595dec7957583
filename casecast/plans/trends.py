"""Queries that fit, evaluate and forecast with a linear trend model per series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casecast.models import holdout, intervals, line, sensitivity, validation
from casecast.plans.inputs import load_points, load_reports, topic_messages
from casecast.plans.shared_sql import (
    CLIPPED_FORECAST_2026,
    LINE_COEFFICIENTS,
    POINTS_CTE,
    RECOVERED_CTE,
    REPORTS_CTE,
    fitted_lines,
    percent_change,
)
from casecast.schemas import SERIES_KEYS
from casecast.sources.files import create_scratch_folder
from casecast.sources.messages import decode_leniently
from casecast.sources.stores import model_table


def _fit_and_save_models(spark: SparkSession, data_dir: str) -> DataFrame:
    table = model_table(spark, f"{create_scratch_folder(spark, 'fit')}/models")
    table.replace(line.fit_lines(load_reports(spark, data_dir)))
    return table.read()


def trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per series on all reports, save the models and read back the valid ones."""
    return line.filter_valid_models(_fit_and_save_models(spark, data_dir)).select(
        *SERIES_KEYS, "n_rows", "n_train", "slope", "intercept"
    )


TREND_FIT_SQL = f"WITH {REPORTS_CTE} SELECT * FROM {fitted_lines('reports')}"


def fit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' fit status: ``ok``, or the reason it cannot be fitted."""
    return line.fit_lines(load_reports(spark, data_dir)).select(
        *SERIES_KEYS, "n_rows", "n_train", "status"
    )


FIT_STATUS_SQL = """
SELECT entity, code, count(*) AS n_rows, count(*) FILTER (yr IS NOT NULL AND cases IS NOT NULL) AS n_train,
       CASE WHEN entity IS NULL OR code IS NULL THEN 'null_key'
            WHEN n_rows < 2 THEN 'insufficient_rows'
            WHEN count(yr) < n_rows THEN 'null_feature'
            WHEN n_train = 0 THEN 'empty_train'
            ELSE 'ok' END AS status
FROM observations GROUP BY entity, code
"""


def forecast_horizon(
    spark: SparkSession, data_dir: str, years: Sequence[int] = range(2026, 2031)
) -> DataFrame:
    """Fit and save the models, then forecast the given years from the saved models, clipping at zero."""
    return line.forecast(_fit_and_save_models(spark, data_dir), years)


FORECAST_HORIZON_SQL = f"""
WITH {REPORTS_CTE}
SELECT entity, code, yr, intercept + slope * yr AS raw_cases, greatest(raw_cases, 0) AS predicted_cases
FROM (SELECT *, unnest(range(2026, 2031))::INTEGER AS yr FROM {fitted_lines("reports")})
"""


def actual_vs_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reported case count with its fitted value."""
    return line.compare_actual_to_fitted(load_reports(spark, data_dir))


ACTUAL_VS_FITTED_SQL = f"""
WITH {REPORTS_CTE}
SELECT obs_id, entity, code, yr, cases, intercept + slope * yr AS fitted, cases - fitted AS residual,
       100 * residual / nullif(cases, 0) AS error_pct
FROM reports JOIN {fitted_lines("reports")} USING (entity, code) WHERE cases IS NOT NULL
"""


def residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points with large residuals, which distort their series' forecast."""
    return line.find_outliers(load_points(spark, data_dir))


RESIDUAL_OUTLIERS_SQL = f"""
WITH {POINTS_CTE},
residuals AS (
    SELECT entity, code, yr, cases, intercept + slope * yr AS fitted, cases - fitted AS residual
    FROM points JOIN (SELECT entity, code, {LINE_COEFFICIENTS} FROM points GROUP BY entity, code) USING (entity, code)
)
SELECT *, sqrt(avg(residual ** 2) OVER (PARTITION BY entity, code)) AS series_rmse
FROM residuals QUALIFY abs(residual) > greatest(1, 3 * series_rmse)
"""


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 2026 forecast with its standard error and 95% prediction interval."""
    return intervals.prediction_intervals(load_points(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 80/20 train/test split of the complete reports by series and year."""
    return holdout.split(load_reports(spark, data_dir))


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each case count with the prediction of a model trained on a random 80% of its series' years."""
    return holdout.score_train_and_test(load_reports(spark, data_dir))


def time_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R squared per series, holding out the latest 20% of its years as the test set."""
    return validation.score_latest_years(load_points(spark, data_dir))


TIME_HOLDOUT_METRICS_SQL = f"""
WITH {POINTS_CTE},
lines AS (
    SELECT entity, code, count(*) AS n_train, {LINE_COEFFICIENTS} FROM points WHERE place <= n - ceil(n / 5) GROUP BY entity, code
)
SELECT entity, code, n_train, count(*) AS n_test, sqrt(avg((cases - intercept - slope * yr) ** 2)) AS rmse,
       if(min(cases) < max(cases), 1 - rmse ** 2 / var_pop(cases), NULL) AS r2
FROM points JOIN lines USING (entity, code) WHERE place > n_train GROUP BY entity, code, n_train
"""


def cross_validated_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-fold cross-validation error per series. Each year is tested exactly once."""
    return validation.cross_validate(load_points(spark, data_dir))


CROSS_VALIDATED_ERROR_SQL = f"""
WITH {POINTS_CTE},
dealt AS (SELECT *, (place - 1) % 5 AS fold FROM points WHERE n >= 5),
lines AS (
    SELECT entity, code, left_out AS fold, {LINE_COEFFICIENTS}
    FROM (SELECT *, unnest(range(5)) AS left_out FROM dealt) AS tried
    WHERE tried.fold <> left_out GROUP BY entity, code, left_out
),
errors AS (
    SELECT *, (cases - intercept - slope * yr) ** 2 AS square, avg(square) OVER (PARTITION BY entity, code, fold) AS own
    FROM dealt JOIN lines USING (entity, code, fold)
)
SELECT entity, code, count(*) AS n_points, sqrt(avg(square)) AS cv_rmse, sqrt(max(own)) AS worst_rmse,
       if(min(cases) < max(cases), 1 - avg(square) / var_pop(cases), NULL) AS cv_r2
FROM errors GROUP BY entity, code
"""


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-step-ahead forecasts per series, refitting each year on an expanding window."""
    return validation.backtest(load_points(spark, data_dir))


ROLLING_BACKTEST_SQL = f"""
WITH {POINTS_CTE},
tests AS (SELECT entity, code, yr AS test_yr, cases::DOUBLE AS actual FROM points WHERE place > 5),
errors AS (
    SELECT entity, code, {LINE_COEFFICIENTS}, greatest(intercept + slope * test_yr, 0) - actual AS miss,
           arg_max(cases, yr) - actual AS naive_miss
    FROM tests JOIN points USING (entity, code) WHERE yr < test_yr GROUP BY entity, code, test_yr, actual
)
SELECT entity, code, count(*) AS n_tests, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse,
       avg(abs(naive_miss)) AS naive_mae
FROM errors GROUP BY entity, code
"""


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per year, the coverage of the 95% prediction intervals fitted on prior years."""
    return intervals.interval_coverage(load_points(spark, data_dir))


def _standard_errors(relation: str, year: str) -> str:
    """Build a subquery with each series' prediction for ``year`` (``centre``) and its prediction ``std_error``."""
    return f"""(
        SELECT entity, code, max(intercept + slope * {year}) AS centre, sqrt(
            sum((cases - intercept - slope * yr) ** 2) / (count(*) - 2)
            * (1 + 1 / count(*) + (max({year}) - avg(yr)) ** 2 / (count(*) * var_pop(yr)))
        ) AS std_error
        FROM {relation} JOIN (SELECT entity, code, {LINE_COEFFICIENTS} FROM {relation} GROUP BY entity, code) USING (entity, code)
        GROUP BY entity, code HAVING count(*) >= 3
    )"""


def calibrated_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2026 forecasts with intervals calibrated to cover 95% of 2024 actuals when trained through 2022."""
    return intervals.calibrated_intervals(load_points(spark, data_dir))


CALIBRATED_INTERVALS_SQL = f"""
WITH {POINTS_CTE},
known AS (SELECT * FROM points WHERE yr <= 2022),
factor AS (
    SELECT quantile_cont(abs(cases - centre) / (std_error + 0.5), 0.95)
    FROM {_standard_errors("known", "2024")} JOIN points USING (entity, code) WHERE yr = 2024 AND cases >= 0
)
SELECT entity, code, greatest(centre, 0) AS predicted_cases,
       greatest(centre - width_factor * (std_error + 0.5), 0) AS low_cases,
       greatest(centre + width_factor * (std_error + 0.5), 0) AS high_cases, width_factor
FROM (SELECT *, (FROM factor) AS width_factor FROM {_standard_errors("points", "2026")})
"""


def surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series whose latest case count far exceeds the trend of the previous seven data points."""
    return intervals.find_surges(load_points(spark, data_dir))


# 4.03214298356 is the 0.995 quantile of Student's t with five degrees of freedom.
SURGE_ALERTS_SQL = f"""
WITH {POINTS_CTE},
aged AS (
    SELECT *, row_number() OVER backwards - 1 AS age, first(yr) OVER backwards AS last_yr
    FROM points WHERE cases >= 0 WINDOW backwards AS (PARTITION BY entity, code ORDER BY yr DESC)
),
baseline AS (SELECT * FROM aged WHERE age BETWEEN 1 AND 7 QUALIFY count(*) OVER (PARTITION BY entity, code) = 7)
SELECT entity, code, yr, cases, greatest(centre, 0) AS expected_cases,
       expected_cases + greatest(4.03214298356 * std_error, 5) + 0.5 AS alert_limit
FROM aged JOIN {_standard_errors("baseline", "last_yr")} USING (entity, code) WHERE age = 0 AND cases > alert_limit
"""


def replay_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the 2026 forecast changes without deduplication, for series with replays or corrections."""
    return sensitivity.measure_replay_sensitivity(load_reports(spark, data_dir))


REPLAY_DISTORTION_SQL = f"""
WITH {REPORTS_CTE}, {POINTS_CTE}
SELECT entity, code, n_reports, n_points, predicted_current, predicted_all,
       {percent_change("predicted_all", "predicted_current")} AS distortion_pct
FROM (SELECT entity, code, n_train AS n_reports, {CLIPPED_FORECAST_2026} AS predicted_all FROM {fitted_lines("reports")})
JOIN (SELECT entity, code, n_train AS n_points, {CLIPPED_FORECAST_2026} AS predicted_current FROM {fitted_lines("points")})
USING (entity, code) WHERE n_reports > n_points
"""


def lenient_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 2026 forecasts under lenient and strict message decoding."""
    return sensitivity.measure_decoding_sensitivity(
        decode_leniently(topic_messages(spark, data_dir))
    )


LENIENT_FORECAST_SQL = f"""
WITH {RECOVERED_CTE},
gains AS (
    SELECT entity, code, count(*) FILTER (yr_recovered OR cases_recovered) AS n_recovered FROM recovered GROUP BY ALL
)
SELECT entity, code, n_rows, n_recovered, {CLIPPED_FORECAST_2026} AS predicted_cases, predicted_strict
FROM {fitted_lines("recovered")} JOIN gains USING (entity, code)
LEFT JOIN (SELECT entity, code, {CLIPPED_FORECAST_2026} AS predicted_strict FROM {fitted_lines("decoded")}) USING (entity, code)
"""
