"""Pooled regression across all series that predicts a year's count from the previous five years.

The target is ``ln(1 + cases)`` relative to an anchor, the median of the last three years. This makes series of
different sizes comparable and keeps the anchor robust to a single digit error. The model falls back to a baseline
(the per-series linear trend or last year's value) unless it significantly outperforms it on the validation years.
"""

import logging
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.functions.numbers import at_least_zero
from casecast.functions.regression import extrapolate, moments_over
from casecast.operators.series import year_ordered_window, preceding_points_window
from casecast.schemas import LAST_REPORTED_YEAR, SERIES_YEAR_KEYS
from casecast.sources.files import materialize

log = logging.getLogger(__name__)

LAGS = [f"lag_{years}" for years in range(1, 6)]
SIGNALS = [*LAGS, "own_line"]

# Log deviations above this (a factor of about 4.5) are likely reporting errors and are downweighted.
MAX_LOG_DEVIATION = 1.5
OUTLIER_WEIGHT = 0.01
RIDGE_PENALTY = 1e-4

# Variance floor of the log deviation, which applies however large the counts are.
BASE_VARIANCE = 0.003

# On the validation years just before the test year, a challenger must cut the error by this fraction and two standard errors.
VALIDATION_YEARS = 4
MIN_GAIN = 0.05


def _features() -> list[Column]:
    """Return each signal's deviation from the anchor, plus its interactions with count noise and linearity.

    The interactions let the model smooth more when counts are small and follow the trend where it has fitted well.
    """
    deviations = [F.col(f"{signal}_gap") for signal in SIGNALS]
    return [
        deviation * scale
        for scale in (1, F.exp(-F.col("anchor") / 2), F.col("straightness"))
        for deviation in deviations
    ]


@dataclass(frozen=True)
class PooledModel:
    """Fitted weights or a fallback ``baseline``. With neither, the model predicts the median of the last three years."""

    intercept: float = 0.0
    weights: tuple[float, ...] = ()
    baseline: str | None = None

    def predict(self) -> Column:
        """Predict the count for a ``build_training_examples`` row, rounded to a whole number unless using a baseline."""
        if self.baseline:
            return F.round(F.expm1(self.baseline), 7)
        deviation = sum(
            (weight * feature for weight, feature in zip(self.weights, _features())),
            F.lit(self.intercept),
        )
        clipped_deviation = F.greatest(
            F.least(deviation, F.lit(MAX_LOG_DEVIATION)), F.lit(-MAX_LOG_DEVIATION)
        )
        return F.rint(
            F.expm1(F.greatest(F.col("anchor") + clipped_deviation, F.lit(0.0)))
        )


def _log_trend_forecast(years_back: int = 0) -> Column:
    return F.log1p(at_least_zero(extrapolate(F.col("past"), F.col("yr") - years_back)))


def _deviation_from_anchor(signal: str) -> Column:
    """Return a signal's deviation from the anchor, or 0 if its magnitude exceeds ``MAX_LOG_DEVIATION``."""
    deviation = F.col(signal) - F.col("anchor")
    return F.when(F.abs(deviation) <= MAX_LOG_DEVIATION, deviation).otherwise(0.0)


def _linearity_score() -> Column:
    """Score linearity from 0 to 1; higher means smaller recent trend residuals relative to year-over-year changes."""
    deviations = [F.col(f"{lag}_gap") for lag in LAGS]
    mean_change = sum(
        F.abs(later - earlier) for later, earlier in pairwise(deviations)
    ) / (len(deviations) - 1)
    trend_mae = sum(
        F.abs(F.col("anchor") + deviation - _log_trend_forecast(years))
        for years, deviation in enumerate(deviations, 1)
    ) / len(deviations)
    return F.coalesce(F.try_divide(mean_change, mean_change + trend_mae), F.lit(0.0))


def build_training_examples(points: DataFrame) -> DataFrame:
    """Build an example for each point preceded by five consecutive years, with features from earlier points only."""
    history = {
        name: F.log1p(F.lag("cases", years).over(year_ordered_window()))
        for years, name in enumerate(LAGS, 1)
    }
    history["past"] = moments_over(preceding_points_window())
    history["reach"] = F.col("yr").cast("long") - F.lag("yr", len(LAGS)).over(
        year_ordered_window()
    )
    deviations = {f"{signal}_gap": _deviation_from_anchor(signal) for signal in SIGNALS}
    return (
        points.withColumn("cases", F.greatest("cases", F.lit(0)))
        .withColumns(history)
        .filter(F.col("reach") == len(LAGS))
        .withColumns(
            {
                "own_line": _log_trend_forecast(),
                "anchor": F.sort_array(F.array(*LAGS[:3]))[1],
            }
        )
        .withColumns(deviations)
        .select(
            *SERIES_YEAR_KEYS,
            "cases",
            "anchor",
            "lag_1",
            "own_line",
            *deviations,
            _linearity_score().alias("straightness"),
        )
    )


def train(training: DataFrame) -> PooledModel:
    """Fit the model in one pass, downweighting noisy small counts and heavily downweighting outliers."""
    labelled = training.withColumn("label", F.log1p("cases") - F.col("anchor"))
    if labelled.isEmpty():
        return PooledModel()
    robust_weight = F.when(F.abs("label") <= MAX_LOG_DEVIATION, 1.0).otherwise(
        OUTLIER_WEIGHT * MAX_LOG_DEVIATION / F.abs("label")
    )
    weight = robust_weight / F.sqrt(BASE_VARIANCE + F.exp(-F.col("anchor")))
    vectors = labelled.select(
        "label",
        weight.alias("weight"),
        array_to_vector(F.array(_features())).alias("features"),
    )
    # Unlike LinearRegression, this does not read the data a second time for a training summary.
    fitted = GeneralizedLinearRegression(
        regParam=RIDGE_PENALTY, weightCol="weight"
    ).fit(vectors)
    # Round for reproducibility: the last digits depend on task completion order.
    return PooledModel(
        round(fitted.intercept, 6),
        tuple(fitted.coefficients.toArray().round(6).tolist()),
    )


def _significantly_outperforms(
    challenger: PooledModel, baseline: PooledModel, validation: DataFrame
) -> bool:
    challenger_error, baseline_error = (
        F.abs(F.log1p(model.predict()) - F.log1p("cases"))
        for model in (challenger, baseline)
    )
    gains = validation.select(
        baseline_error.alias("error"), (baseline_error - challenger_error).alias("gain")
    )
    standard_error = F.try_divide(F.stddev("gain"), F.sqrt(F.count("*")))
    return bool(
        gains.agg(
            F.avg("gain")
            > F.greatest(MIN_GAIN * F.avg("error"), 2 * standard_error) + 1e-9
        ).first()[0]
    )


def select_model(training: DataFrame, test_yr: int) -> PooledModel:
    """Try the linear trend, last year's value and pooled regression in order, switching only on a significant gain."""
    is_validation = F.col("yr") >= test_yr - VALIDATION_YEARS
    trend_model = PooledModel(baseline="own_line")
    naive_model = PooledModel(baseline="lag_1")
    baseline = (
        naive_model
        if _significantly_outperforms(
            naive_model, trend_model, training.filter(is_validation)
        )
        else trend_model
    )
    if _significantly_outperforms(
        train(training.filter(~is_validation)), baseline, training.filter(is_validation)
    ):
        return train(training)
    log.info(
        "the learnt weights do not clearly beat %s, which the model follows instead",
        baseline.baseline,
    )
    return baseline


def score(predictions: DataFrame) -> DataFrame:
    """Return the mean absolute error of ``ln(1 + cases)`` for the model and its two baselines, one row each."""
    log_predictions = {
        "pooled": F.log1p("predicted_cases"),
        "own_line": F.col("own_line"),
        "last_year": F.col("lag_1"),
    }
    errors = (
        F.avg(F.abs(prediction - F.log1p("cases"))).alias(name)
        for name, prediction in log_predictions.items()
    )
    scores = predictions.agg(F.count("*").alias("n_series"), *errors).filter(
        F.col("n_series") > 0
    )
    return scores.unpivot(
        "n_series", list(log_predictions), "model", "log_error"
    ).select("model", "n_series", "log_error")


def train_and_test(points: DataFrame, test_yr: int = LAST_REPORTED_YEAR) -> DataFrame:
    """Train on the years before ``test_yr``, log the test scores and return the test examples with predictions."""
    examples = materialize(
        build_training_examples(points.filter(F.col("yr") <= test_yr)), "examples"
    )
    model = select_model(examples.filter(F.col("yr") < test_yr), test_yr)
    predictions = examples.filter(F.col("yr") == test_yr).withColumn(
        "predicted_cases", model.predict()
    )
    for result in score(predictions).collect():
        log.info(
            "%s: mean log error %.4f on %d series in %d",
            result.model,
            result.log_error,
            result.n_series,
            test_yr,
        )
    return predictions
