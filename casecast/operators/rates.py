"""Per-capita case rates for entities and regions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.functions.places import country_code
from casecast.operators.ordering import exact_quantile
from casecast.operators.panels import SCALE_QUANTILE, shade
from casecast.operators.series import not_null
from casecast.operators.skew import join_lookup
from casecast.schemas import SERIES_KEYS, TARGET_YEAR
from casecast.sources.files import materialize

RATE_MULTIPLIER = 100_000


def _filter_valid_populations(populations: DataFrame) -> DataFrame:
    """Drop null, zero and negative populations, which are placeholders."""
    return populations.filter(F.col("population") > 0)


def _rate_per_100k(cases: Column, population: Column) -> Column:
    return (RATE_MULTIPLIER * cases / population).alias("rate_per_100k")


def rate_map(
    forecasts: DataFrame,
    populations: DataFrame,
    year: int = TARGET_YEAR,
    quantile: float = SCALE_QUANTILE,
) -> DataFrame:
    """Shade forecasts that have a country code by cases per 100,000, using the latest population as of ``year``.

    Entities without a valid population are kept, with a null rate and shade.
    """
    latest_populations = (
        _filter_valid_populations(populations)
        .filter(F.col("yr") <= year)
        .groupBy("entity")
        .agg(
            F.max("yr").alias("population_yr"),
            F.max_by("population", "yr").alias("population"),
        )
    )
    columns = [*SERIES_KEYS, "map_code", "predicted_cases"]
    mappable = (
        forecasts.withColumn("map_code", country_code(F.col("code")))
        .filter(not_null("map_code"))
        .select(columns)
    )
    rate = _rate_per_100k(F.col("predicted_cases"), F.col("population"))
    joined = join_lookup(mappable, latest_populations, ["entity"], "left")
    rates = materialize(
        joined.select(*columns, "population_yr", "population", rate), "rates"
    )
    scale_max = exact_quantile(rates, "rate_per_100k", quantile, "scale_max").scalar()
    rates_with_scale = rates.withColumn("scale_max", scale_max)
    return rates_with_scale.withColumn(
        "shade", F.when(not_null("population"), shade("rate_per_100k"))
    )


def decompose_growth(yearly_cases: DataFrame, populations: DataFrame) -> DataFrame:
    """Decompose each entity's change in cases into a population effect and a rate effect.

    The change runs from the first to the last year with a valid population. Each factor's change is weighted by
    the other factor's mean over those two years, so the effects sum to the total change.
    """
    rate = F.col("cases") / F.col("population")
    yearly_rates = yearly_cases.join(
        _filter_valid_populations(populations), ["entity", "yr"]
    ).withColumn("rate", rate)

    def endpoint_delta(name: str) -> Column:
        return F.max_by(name, "yr") - F.min_by(name, "yr")

    def endpoint_mean(name: str) -> Column:
        return F.max_by(name, "yr") / 2 + F.min_by(name, "yr") / 2

    return (
        yearly_rates.groupBy("entity")
        .agg(
            F.min("yr").alias("first_yr"),
            F.max("yr").alias("last_yr"),
            endpoint_delta("cases").alias("change_cases"),
            (endpoint_delta("population") * endpoint_mean("rate")).alias(
                "population_effect"
            ),
            (endpoint_delta("rate") * endpoint_mean("population")).alias("rate_effect"),
        )
        .filter(F.col("first_yr") < F.col("last_yr"))
    )


def aggregate_region_cases(region_cases: DataFrame) -> DataFrame:
    """Sum the ``cases`` reported by regional offices per region and year."""
    reported = region_cases.filter(not_null("region", "yr", "cases"))
    return reported.groupBy("region", "yr").agg(F.sum("cases").alias("cases"))


def roll_up_by_region(
    yearly_cases: DataFrame,
    members: DataFrame,
    populations: DataFrame,
    region_cases: DataFrame,
) -> DataFrame:
    """Compute members' total cases and rate per region and year, alongside the region's own reported total.

    The rate's numerator and denominator both include only members with a known population for that year.
    """
    valid_members = members.filter(not_null("region", "entity"))
    memberships = materialize(
        valid_members.select("region", "entity").distinct(), "members"
    )
    member_counts = memberships.groupBy("region").agg(F.count("*").alias("n_members"))
    cases_with_population = yearly_cases.join(
        _filter_valid_populations(populations), ["entity", "yr"], "left"
    )
    totals = (
        join_lookup(memberships, cases_with_population, ["entity"])
        .groupBy("region", "yr")
        .agg(
            F.count("*").alias("n_reporting"),
            F.sum("cases").alias("total_cases"),
            F.sum("population").alias("population"),
            _rate_per_100k(
                F.sum(F.when(not_null("population"), F.col("cases"))),
                F.sum("population"),
            ),
        )
    )
    reported = aggregate_region_cases(region_cases).withColumnRenamed(
        "cases", "reported_cases"
    )
    joined = totals.join(member_counts, "region").join(
        reported, ["region", "yr"], "left"
    )
    return joined.select(
        "region", "yr", "n_members", *totals.columns[2:], "reported_cases"
    )
