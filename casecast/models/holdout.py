"""Holdout evaluation of per-series linear models, using a random train/test split of each series' years."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.functions.regression import predict_at_year, fit_line_from_summaries
from casecast.models import line
from casecast.operators.series import not_null
from casecast.schemas import SERIES_KEYS, SERIES_YEAR_KEYS

HASH_RANGE = 2**32

# Statuses of series that were valid for splitting, even if the train or test set ended up empty.
SPLIT_STATUSES = (line.OK, line.EMPTY_TRAIN, line.EMPTY_HOLDOUT)


@dataclass(frozen=True)
class HoldoutConfig:
    """Train/test split settings. If ``required`` is set, series with an empty test set are not forecast."""

    share: float = 0.2
    seed: int = 42
    required: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.share < 1:
            raise ValueError(
                f"the held-out share must be at least 0 and below 1, not {self.share}"
            )
        if self.required and not self.share:
            raise ValueError("a hold-out cannot be required if its share is 0")

    def holds_out(self) -> Column:
        """Return whether a row belongs to the test set.

        The split hashes the series key and year, so it is independent of row order and partitioning,
        and replayed reports cannot leak from the training set into the test set.
        """
        return (
            F.pmod(F.xxhash64(F.lit(self.seed), *SERIES_YEAR_KEYS), F.lit(HASH_RANGE))
            < self.share * HASH_RANGE
        )


def split(reports: DataFrame, holdout: HoldoutConfig = HoldoutConfig()) -> DataFrame:
    """Drop incomplete reports and flag test rows in ``held_out``."""
    return reports.filter(not_null(*SERIES_YEAR_KEYS, "cases")).withColumn(
        "held_out", holdout.holds_out()
    )


def score_train_and_test(
    reports: DataFrame, holdout: HoldoutConfig = HoldoutConfig()
) -> DataFrame:
    """Score train and test rows against the linear model fitted on their series' training set."""
    split_reports = reports.withColumn("held_out", holdout.holds_out())
    masked_reports = split_reports.withColumn(
        "cases", F.when(~F.col("held_out"), F.col("cases"))
    )
    return line.score_reports(
        split_reports, line.fit_lines(masked_reports), SPLIT_STATUSES
    )


def _sum_squared_errors(summaries: Column, model: Column) -> Column:
    """Compute a linear model's report-level sum of squared errors from yearly summaries."""

    def add_squared_errors(acc: Column, summary: Column) -> Column:
        return acc + summary.n_cases * (
            summary.variance
            + (summary.mean_cases - predict_at_year(model, summary.yr)) ** 2
        )

    return F.aggregate(summaries, F.lit(0.0), add_squared_errors)


def _summarize_splits(reports: DataFrame, holdout: HoldoutConfig) -> DataFrame:
    """Aggregate to one row per series, with ``train`` and ``test`` arrays of yearly summaries."""
    yearly_stats = reports.groupBy(*SERIES_YEAR_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.count("cases").alias("n_cases"),
        F.avg("cases").alias("mean_cases"),
        F.var_pop("cases").alias("variance"),
        F.min("cases").alias("least"),
        F.max("cases").alias("greatest"),
    )
    n_cases, is_test = F.col("n_cases"), F.col("held")
    summary = F.struct("yr", "n_cases", "mean_cases", "variance")
    return (
        yearly_stats.withColumn(
            "held", F.when(not_null("yr", "mean_cases"), holdout.holds_out())
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(F.when(F.isnull("yr"), F.col("n_rows")).otherwise(0)).alias(
                "n_undated"
            ),
            F.sum(F.when(~is_test, n_cases).otherwise(0)).alias("n_train"),
            F.max("yr").alias("last_yr"),
            F.try_divide(F.sum(n_cases * F.col("mean_cases")), F.sum(n_cases)).alias(
                "mean_cases"
            ),
            F.sort_array(F.collect_list(F.when(~is_test, summary))).alias("train"),
            F.sort_array(F.collect_list(F.when(is_test, summary))).alias("test"),
            F.sum(F.when(is_test, n_cases)).alias("n_test"),
            F.sum(F.when(is_test, n_cases * F.col("mean_cases"))).alias("test_cases"),
            (
                F.min(F.when(is_test, F.col("least")))
                < F.max(F.when(is_test, F.col("greatest")))
            ).alias("test_varies"),
        )
    )


def fit_and_evaluate(
    reports: DataFrame,
    holdout: HoldoutConfig = HoldoutConfig(),
    required_keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Fit one model per series on its training years and compute ``rmse`` and ``r2`` on its ``held_years``.

    The reports are scanned once, since training and evaluation both use the yearly summaries.
    """
    test = F.col("test")
    n_test = F.col("n_test")
    sse = F.col("squares")
    mean_model = F.struct(
        F.lit(0.0).alias("slope"), (F.col("test_cases") / n_test).alias("intercept")
    )
    status = line.status(required_keys)
    if holdout.required:
        status = F.when(
            (status == line.OK) & n_test.isNull(), line.EMPTY_HOLDOUT
        ).otherwise(status)
    return (
        _summarize_splits(reports, holdout)
        .withColumn("line", fit_line_from_summaries(F.col("train")))
        .withColumn("squares", _sum_squared_errors(test, F.col("line")))
        .select(
            *SERIES_KEYS,
            status.alias("status"),
            "n_rows",
            "n_train",
            "last_yr",
            "mean_cases",
            "line.*",
            test.yr.alias("held_years"),
            F.sqrt(sse / n_test).alias("rmse"),
            F.when(
                F.col("test_varies"), 1 - sse / _sum_squared_errors(test, mean_model)
            ).alias("r2"),
        )
    )
