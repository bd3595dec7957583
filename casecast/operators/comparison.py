"""Compare forecasts with the recorded history and with each other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casecast.functions.numbers import (
    keep_digits_and_dots,
    finite_or_zero,
    is_finite,
    percent_change,
    percent_of,
)
from casecast.functions.places import clean_code, country_code, is_aggregate
from casecast.functions.regression import error_metrics
from casecast.operators.cleaning import drop_aggregate_regions
from casecast.operators.ordering import rank_descending, running_totals
from casecast.operators.panels import forecast_rank_order, get_latest_cases, timeline
from casecast.operators.series import not_null
from casecast.operators.skew import join_lookup
from casecast.schemas import SERIES_KEYS
from casecast.sources.files import materialize


def rank_by_growth(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Join each display forecast to its entity's latest count and rank by the predicted increase in cases."""
    predicted = F.col("predicted_cases")
    latest = F.col("latest_cases")
    comparison = join_lookup(
        forecasts.drop("yr"), get_latest_cases(history), ["entity"], "left"
    ).withColumns(
        {
            "change_cases": predicted - latest,
            "evolution_pct": percent_change(predicted, latest),
        }
    )
    return rank_descending(
        materialize(comparison, "comparison"), "change_cases", "growth_rank"
    )


def concentration(forecasts: DataFrame) -> DataFrame:
    """Rank all display forecasts and compute their individual and cumulative shares of the total."""
    predicted = F.col("predicted_cases")
    total = F.col("cases_total")
    return running_totals(
        forecasts, forecast_rank_order(), {"rank_no": F.lit(1), "cases": predicted}
    ).select(
        "rank_no",
        *SERIES_KEYS,
        predicted,
        percent_of(predicted, total).alias("share_pct"),
        percent_of(F.col("cases"), total).alias("cumulative_pct"),
    )


def coverage(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Report whether each non-aggregate entity has display history, a display forecast or both."""
    is_history = F.col("kind") == "history"
    status = F.when(F.col("n_forecasts") == 0, "history_only").when(
        F.col("n_history") == 0, "forecast_only"
    )
    return (
        timeline(forecasts, drop_aggregate_regions(history))
        .groupBy("entity")
        .agg(
            F.count_if(is_history).alias("n_history"),
            F.count_if(~is_history).alias("n_forecasts"),
            F.max(F.when(is_history, F.col("yr"))).alias("latest_yr"),
        )
        .withColumn("coverage", status.otherwise("both"))
    )


def accuracy(raw_forecasts: DataFrame, raw_history: DataFrame) -> DataFrame:
    """Compute error metrics for stored forecasts against actuals, per target year.

    Both inputs must be uncleaned, so that missing forecasts and counts are excluded rather than treated as 0.
    """
    forecasts = drop_aggregate_regions(raw_forecasts).filter(
        is_finite(F.col("predicted_cases"))
    )
    actuals = (
        raw_history.filter(F.col("yr") >= raw_forecasts.agg(F.min("yr")).scalar())
        .groupBy("entity", "yr")
        .agg(
            F.avg(keep_digits_and_dots(F.col("cases")).try_cast("double")).alias(
                "actual"
            )
        )
        .filter(not_null("actual"))
    )
    error = F.col("predicted_cases") - F.col("actual")
    wape = percent_of(F.sum(F.abs(error)), F.sum("actual")).alias("wape_pct")
    joined = join_lookup(forecasts, actuals, ["entity", "yr"])
    return joined.groupBy("yr").agg(
        F.count("*").alias("n_pairs"), *error_metrics(error), wape
    )


def audit_dropped_forecasts(raw_forecasts: DataFrame) -> DataFrame:
    """Count stored forecasts and their cases by target year and map status (mapped, or the reason for exclusion)."""
    code = F.col("code")
    map_status = (
        F.when(is_aggregate(F.col("entity")), "region")
        .when(clean_code(code).isNull(), "no_code")
        .when(country_code(code).isNull(), "bad_code")
        .otherwise("mapped")
    )
    year_total = F.sum("total_cases").over(Window.partitionBy("yr"))
    return (
        raw_forecasts.groupBy("yr", map_status.alias("fate"))
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(finite_or_zero(F.col("predicted_cases"))).alias("total_cases"),
        )
        .withColumn("share_pct", percent_of(F.col("total_cases"), year_total))
    )
