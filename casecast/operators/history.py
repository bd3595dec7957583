"""Trends and geographic distribution of recorded cases. Inputs come from ``prepare_display_history``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casecast.functions.numbers import percent_change, percent_of
from casecast.functions.regression import fit_line
from casecast.operators.cleaning import filter_mappable_rows, drop_aggregate_regions
from casecast.operators.ordering import exact_quantile
from casecast.operators.panels import TOP_PLACES, headline_aggregates
from casecast.operators.series import not_null
from casecast.operators.skew import join_lookup
from casecast.sources.files import materialize

# Maximum absolute slope, in cases per year, that is classified as flat.
FLAT_SLOPE_THRESHOLD = 1e-6


def summarize_trends(history: DataFrame) -> DataFrame:
    """Return each entity's year range, slope, trend direction and earliest peak, across all its codes."""
    slope = F.col("slope")
    direction = (
        F.when(slope > FLAT_SLOPE_THRESHOLD, "rising")
        .when(slope < -FLAT_SLOPE_THRESHOLD, "falling")
        .otherwise("flat")
    )
    return (
        history.filter(not_null("yr", "cases"))
        .groupBy("entity")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("yr").alias("first_yr"),
            F.max("yr").alias("last_yr"),
            fit_line().slope.alias("slope"),
            F.min(F.struct(-F.col("cases"), "yr")).yr.alias("peak_yr"),
            F.max("cases").alias("peak_cases"),
        )
        .select(
            "entity",
            "n_rows",
            "first_yr",
            "last_yr",
            slope,
            direction.alias("direction"),
            "peak_yr",
            "peak_cases",
        )
    )


def get_yearly_cases(history: DataFrame) -> DataFrame:
    """Return the maximum case count per entity and year, across all codes."""
    yearly_cases = (
        history.filter(not_null("yr"))
        .groupBy("entity", "yr")
        .agg(F.max("cases").alias("cases"))
    )
    return yearly_cases.filter(not_null("cases"))


def year_over_year(history: DataFrame, window_years: int = 5) -> DataFrame:
    """Compare each count with the previous calendar year's and add a moving average over ``window_years`` years."""
    window = Window.partitionBy("entity").orderBy(F.col("yr").cast("long"))
    previous = F.max("cases").over(window.rangeBetween(-1, -1))
    return get_yearly_cases(history).select(
        "*",
        previous.alias("previous_cases"),
        percent_change(F.col("cases"), previous).alias("change_pct"),
        F.avg("cases")
        .over(window.rangeBetween(1 - window_years, 0))
        .alias("moving_mean"),
    )


def summarize_by_year(history: DataFrame) -> DataFrame:
    """Compute yearly summary statistics, including the exact median, over non-aggregate entities."""
    yearly_cases = materialize(
        get_yearly_cases(drop_aggregate_regions(history)), "figures"
    )
    medians = exact_quantile(yearly_cases, "cases", 0.5, "median_cases", within=["yr"])
    summary = yearly_cases.groupBy("yr").agg(
        F.count("*").alias("n_entities"), *headline_aggregates("cases")
    )
    return summary.join(medians, "yr").select(
        "yr",
        "n_entities",
        "total_cases",
        "mean_cases",
        "median_cases",
        "max_cases",
        "top_entity",
    )


def get_top_entities_by_year(history: DataFrame, n: int = TOP_PLACES) -> DataFrame:
    """Return each year's top ``n`` entities by cases with their prior-year rank, even if outside the top ``n``.

    To avoid sorting a full year, each task emits only its local top ``n`` per year. Prior-year ranks are
    counted in one pass over the yearly cases, where each row joins to at most ``n`` top entities.
    """
    yearly_cases = materialize(
        get_yearly_cases(drop_aggregate_regions(history)), "figures"
    )
    sort_key = F.struct((-F.col("cases")).alias("size"), "entity")
    rank_no = F.row_number().over(
        Window.partitionBy("yr").orderBy(F.desc("cases"), "entity")
    )
    top_entities = materialize(
        yearly_cases.withColumn("rank_no", rank_no).filter(F.col("rank_no") <= n),
        "leaders",
    )

    previous_cases = yearly_cases.withColumn("yr", F.col("yr").cast("long") + 1)
    previous_keys = previous_cases.join(top_entities, ["entity", "yr"], "semi").select(
        "yr", sort_key.alias("leader")
    )
    previous_ranks = (
        join_lookup(previous_cases, materialize(previous_keys, "previous"), ["yr"])
        .filter(sort_key <= F.col("leader"))
        .groupBy("yr", "leader.entity")
        .agg(F.count("*").alias("previous_rank"))
    )
    ranked = top_entities.join(previous_ranks, ["yr", "entity"], "left")
    return ranked.select("yr", "rank_no", "entity", "cases", "previous_rank")


def map_by_year(history: DataFrame) -> DataFrame:
    """Sum cases by country code and year, and compute each country's share of the yearly total."""
    # Each window partition has at most 26**3 rows, one per country code.
    year_total = F.sum("total_cases").over(Window.partitionBy("yr"))
    return (
        filter_mappable_rows(drop_aggregate_regions(history).filter(not_null("yr")))
        .groupBy("entity", "code", "yr")
        .agg(F.max("cases").alias("cases"))
        .filter(not_null("cases"))
        .groupBy("code", "yr")
        .agg(F.count("*").alias("n_entities"), F.sum("cases").alias("total_cases"))
        .withColumn("share_pct", percent_of(F.col("total_cases"), year_total))
    )
