"""Queries for trend analysis and forecasting beyond simple linear regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.models import (
    autoregressive,
    breaks,
    clusters,
    counts,
    epidemic,
    pooled,
    robust,
    selection,
    smoothing,
)
from casecast.models.ensemble import forecast_by_consensus
from casecast.models.leaderboard import rank_forecasters
from casecast.models.targets import track_targets
from casecast.plans.inputs import load_points
from casecast.plans.shared_sql import (
    CLIPPED_FORECAST_2026,
    LINE_COEFFICIENTS,
    POINTS_CTE,
)
from casecast.schemas import SERIES_KEYS


def trend_break(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the changepoint year of each series and forecast from the subsequent trend."""
    return breaks.find_breaks(load_points(spark, data_dir))


TREND_BREAK_SQL = f"""
WITH {POINTS_CTE},
sides AS (
    SELECT *, yr >= break_yr AS later
    FROM points JOIN (SELECT entity, code, yr AS break_yr FROM points WHERE place BETWEEN 6 AND n - 4)
    USING (entity, code)
),
lines AS (SELECT entity, code, break_yr, later, {LINE_COEFFICIENTS} FROM sides GROUP BY entity, code, break_yr, later),
cuts AS (
    SELECT entity, code, break_yr,
           max(slope) FILTER (NOT later) AS slope_before, max(slope) FILTER (later) AS slope_after,
           sqrt(avg((cases - intercept - slope * yr) ** 2)) AS rmse,
           max({CLIPPED_FORECAST_2026}) FILTER (later) AS predicted_cases
    FROM sides JOIN lines USING (entity, code, break_yr, later) GROUP BY entity, code, break_yr
)
SELECT * FROM (SELECT * FROM cuts QUALIFY rmse <= min(rmse) OVER (PARTITION BY entity, code) + 0.01)
QUALIFY break_yr = min(break_yr) OVER (PARTITION BY entity, code)
"""


def smoothed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 2026 using exponential smoothing of level and trend, tuned per series."""
    return smoothing.smooth(load_points(spark, data_dir))


SMOOTHED_FORECAST_SQL = f"""
WITH RECURSIVE {POINTS_CTE},
walk AS (
    SELECT entity, code, alpha, unnest([0.2, 0.5, 0.8])::DOUBLE AS beta, place, n, yr,
           cases::DOUBLE AS height, 0::DOUBLE AS trend, 0::DOUBLE AS squares
    FROM (SELECT *, unnest([0.2, 0.5, 0.8])::DOUBLE AS alpha FROM points WHERE place = 1 AND n >= 5)
    UNION ALL
    SELECT entity, code, alpha, beta, place + 1, n, yr + gap,
           height + gap * trend + alpha * miss, trend + alpha * beta * miss / gap, squares + miss ** 2
    FROM (
        SELECT walk.*, ahead.yr::BIGINT - walk.yr AS gap, ahead.cases - height - gap * trend AS miss
        FROM walk JOIN points ahead
        ON ahead.entity = walk.entity AND ahead.code = walk.code AND ahead.place = walk.place + 1
    )
),
contenders AS (
    SELECT entity, code, alpha, beta, sqrt(squares / (n - 1)) AS rmse,
           greatest(height + trend * (2026 - yr), 0) AS predicted_cases
    FROM walk WHERE place = n QUALIFY rmse <= min(rmse) OVER (PARTITION BY entity, code) + 0.000001
)
SELECT * FROM contenders QUALIFY row_number() OVER (PARTITION BY entity, code ORDER BY alpha, beta) = 1
"""


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best baseline model per series by holdout error on its latest years, and forecast 2026."""
    return selection.select_models(load_points(spark, data_dir))


MODEL_SELECTION_SQL = f"""
WITH {POINTS_CTE},
given AS (
    SELECT *, n - withheld - place AS age, unnest(['line', 'recent_line', 'last', 'mean']) AS model,
           unnest([1, 2, 3, 4]) AS preference, unnest([n, 10, 1, n]) AS memory
    FROM (SELECT *, unnest([0, 5]) AS withheld FROM points WHERE n >= 10)
),
lines AS (
    SELECT entity, code, model, preference, withheld, {LINE_COEFFICIENTS}
    FROM (SELECT * REPLACE (if(model = 'mean', 0, yr) AS yr) FROM given WHERE age >= 0 AND age < memory)
    GROUP BY entity, code, model, preference, withheld
),
scores AS (
    SELECT entity, code, model, avg(abs(greatest(intercept + slope * yr, 0) - cases)) AS mae
    FROM lines JOIN points USING (entity, code) WHERE withheld = 5 AND place > n - 5 GROUP BY entity, code, model
),
contenders AS (
    SELECT *, max(if(model = 'line', mae, NULL)) OVER series AS line_mae FROM scores
    WINDOW series AS (PARTITION BY entity, code) QUALIFY mae <= min(mae) OVER series + 0.000001
)
SELECT entity, code, model, mae, line_mae, {CLIPPED_FORECAST_2026} AS predicted_cases
FROM contenders JOIN lines USING (entity, code, model) WHERE withheld = 0
QUALIFY row_number() OVER (PARTITION BY entity, code ORDER BY preference) = 1
"""


def robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per series that is robust to outliers such as digit errors and placeholder values."""
    return robust.fit_robust_lines(load_points(spark, data_dir))


def count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a count model per series and return its annual growth rate and 2026 forecast."""
    return counts.fit_growth_rates(load_points(spark, data_dir))


def epidemic_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an epidemic curve per series and return its peak year, peak cases and projection to 2026."""
    return epidemic.fit_waves(load_points(spark, data_dir))


def autoregressive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 2026 for each series using an automatically selected autoregressive model."""
    return autoregressive.forecast_autoregressive(load_points(spark, data_dir))


def trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the series into six clusters by trajectory shape over their last twenty years."""
    return clusters.cluster_trajectories(load_points(spark, data_dir))


def pooled_next_year_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model across all series on pre-2024 data and return predicted and actual cases for 2024."""
    predictions = pooled.train_and_test(load_points(spark, data_dir))
    return predictions.select(
        *SERIES_KEYS, F.col("cases").alias("actual_cases"), "predicted_cases"
    )


def pooled_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 2024 error of the pooled model, per-series linear trends and a naive 2023 baseline."""
    return pooled.score(pooled.train_and_test(load_points(spark, data_dir)))


def forecaster_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model types by backtesting on 2024, with training data up to 2022."""
    return rank_forecasters(load_points(spark, data_dir))


def ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and range of all models' 2026 forecasts for each series."""
    return forecast_by_consensus(load_points(spark, data_dir))


def reduction_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each series is on track to reduce cases by 90% from its 2010 baseline by 2030."""
    return track_targets(load_points(spark, data_dir))


REDUCTION_TARGETS_SQL = f"""
WITH {POINTS_CTE}
SELECT entity, code, base.cases AS base_cases, latest.yr AS latest_yr, latest.cases AS latest_cases,
       base_cases / 10 AS target_cases,
       100 * (pow(latest_cases / base_cases, 1 / (latest_yr - 2010)) - 1) AS pace_pct,
       if(latest_cases > target_cases, 100 * (pow(target_cases / latest_cases, 1 / (2030 - latest_yr)) - 1), NULL)
           AS needed_pct,
       CASE WHEN needed_pct IS NULL THEN 'met' WHEN pace_pct <= needed_pct THEN 'on_track'
            WHEN pace_pct < 0 THEN 'too_slow' ELSE 'not_falling' END AS outlook
FROM points base JOIN points latest USING (entity, code)
WHERE base.yr = 2010 AND base.cases > 0 AND latest.yr BETWEEN 2011 AND 2029 AND latest.cases >= 0
QUALIFY latest.yr = max(latest.yr) OVER (PARTITION BY entity, code)
"""
