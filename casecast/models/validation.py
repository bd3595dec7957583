"""Out-of-sample validation of each series' linear regression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.functions.numbers import at_least_zero
from casecast.functions.regression import (
    error_metrics,
    fitted_value_over,
    r_squared,
    root_mean_square,
)
from casecast.operators.series import (
    year_ordered_window,
    preceding_points_window,
    with_position,
    series_window,
)
from casecast.schemas import SERIES_KEYS


def score_latest_years(points: DataFrame, holdout_divisor: int = 5) -> DataFrame:
    """Score each series on the latest ``1 / holdout_divisor`` of its points (rounded up), training on the rest."""
    is_train = F.col("position") <= F.col("n_points") - F.ceil(
        F.col("n_points") / holdout_divisor
    )
    actual = F.when(~is_train, F.col("cases"))
    error = actual - F.col("fitted")
    return (
        with_position(points, at_least=2)
        .withColumn("fitted", fitted_value_over(series_window(), where=is_train))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count_if(is_train).alias("n_train"),
            F.count(actual).alias("n_test"),
            root_mean_square(error).alias("rmse"),
            r_squared(error, actual).alias("r2"),
        )
    )


def cross_validate(points: DataFrame, n_folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation per series, assigning points to folds round-robin in year order."""
    fold, error = F.col("fold"), F.col("error")
    fitted = F.coalesce(
        *(
            F.when(fold == i, fitted_value_over(series_window(), where=fold != i))
            for i in range(n_folds)
        )
    )
    return (
        with_position(points, at_least=n_folds)
        .withColumn("fold", (F.col("position") - 1) % n_folds)
        .withColumn("error", F.col("cases") - fitted)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("n_points"),
            root_mean_square(error).alias("cv_rmse"),
            F.greatest(
                *(root_mean_square(F.when(fold == i, error)) for i in range(n_folds))
            ).alias("worst_rmse"),
            r_squared(error, F.col("cases")).alias("cv_r2"),
        )
    )


def backtest(points: DataFrame, min_train: int = 5) -> DataFrame:
    """Run an expanding-window backtest and compare it with a naive last-value baseline."""
    window_columns = {
        "n_earlier": F.count("*").over(preceding_points_window()),
        "fitted": fitted_value_over(preceding_points_window()),
        "previous": F.lag(F.col("cases").cast("double")).over(year_ordered_window()),
    }
    error = at_least_zero(F.col("fitted")) - F.col("cases")
    naive_mae = F.avg(F.abs(F.col("previous") - F.col("cases")))
    return (
        points.withColumns(window_columns)
        .filter(F.col("n_earlier") >= min_train)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("n_tests"),
            *error_metrics(error),
            naive_mae.alias("naive_mae")
        )
    )
