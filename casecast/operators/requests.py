"""Process a batch of dashboard requests in one job. Each request specifies entities and a year range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.functions.numbers import at_least_zero
from casecast.functions.regression import predict_at_year, fit_line_from_summaries
from casecast.operators.panels import timeline
from casecast.operators.series import not_null
from casecast.operators.skew import join_lookup, join_many_to_many
from casecast.schemas import TARGET_YEAR


def _explode_entities(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per distinct non-null entity."""
    entity = F.explode(F.array_distinct("entities")).alias("entity")
    return requests.select("request_id", entity, "from_yr", "to_yr").filter(
        not_null("entity")
    )


def _in_period(yr: Column) -> Column:
    """Check whether ``yr`` is in the inclusive range. Null bounds are unbounded, and a null year never matches."""
    return yr.between(F.coalesce("from_yr", yr), F.coalesce("to_yr", yr))


def requested_series(
    requests: DataFrame, forecasts: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the history and forecast rows that match each request's entities and year range."""
    series = (
        timeline(forecasts, history)
        .filter(not_null("yr"))
        .select("entity", "yr", "cases", "kind")
    )
    matched = join_many_to_many(_explode_entities(requests), series, ["entity"]).filter(
        _in_period(F.col("yr"))
    )
    return matched.select("request_id", *series.columns)


def requested_trends(
    requests: DataFrame, history: DataFrame, year: int = TARGET_YEAR
) -> DataFrame:
    """Fit a linear trend per request and entity over the requested range, requiring at least two years of data in it.

    History is pre-aggregated into one array of yearly summaries per entity, so a request joins to one row per entity.
    """
    summaries = (
        history.filter(not_null("yr", "cases"))
        .groupBy("entity", "yr")
        .agg(F.count("*").alias("n_cases"), F.avg("cases").alias("mean_cases"))
        .groupBy("entity")
        .agg(
            F.sort_array(F.collect_list(F.struct("yr", "n_cases", "mean_cases"))).alias(
                "years"
            )
        )
    )
    years, line = F.col("years"), F.col("line")
    return (
        join_lookup(_explode_entities(requests), summaries, ["entity"])
        .withColumn("years", F.filter(years, lambda summary: _in_period(summary.yr)))
        .filter(F.size(years) >= 2)
        .withColumn("line", fit_line_from_summaries(years))
        .select(
            "request_id",
            "entity",
            F.aggregate(
                years.n_cases, F.lit(0).cast("long"), lambda acc, n: acc + n
            ).alias("n_rows"),
            line.slope.alias("slope"),
            at_least_zero(predict_at_year(line, year)).alias("predicted_cases"),
        )
    )
