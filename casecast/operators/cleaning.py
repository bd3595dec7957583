"""Prepare forecasts and history for display.

Only apply this cleaning after fitting, because it replaces missing counts with zeros. Codes stay raw until
``with_clean_code``, because an entity's raw codes identify distinct rows and act as tiebreakers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.functions.numbers import finite_or_zero, scrubbed_count
from casecast.functions.places import (
    AGGREGATE_PATTERN,
    clean_code,
    country_code,
    is_aggregate,
)
from casecast.schemas import SERIES_YEAR_KEYS, TARGET_YEAR


def drop_aggregate_regions(
    df: DataFrame, pattern: str = AGGREGATE_PATTERN
) -> DataFrame:
    """Drop rows whose entity is an aggregate region."""
    return df.filter(~is_aggregate(F.col("entity"), pattern))


def prepare_display_forecasts(
    raw_forecasts: DataFrame,
    year: int | None = TARGET_YEAR,
    pattern: str = AGGREGATE_PATTERN,
) -> DataFrame:
    """Return non-aggregate forecasts for ``year`` (all years if None), replacing null or non-finite values with 0."""
    filtered = (
        raw_forecasts if year is None else raw_forecasts.filter(F.col("yr") == year)
    )
    value = finite_or_zero(F.col("predicted_cases"))
    return drop_aggregate_regions(filtered, pattern).select(
        *SERIES_YEAR_KEYS, value.alias("predicted_cases")
    )


def prepare_display_history(history: DataFrame) -> DataFrame:
    """Drop rows with a null entity and parse count strings as numbers. Aggregate regions are kept."""
    valid_history = history.filter(F.col("entity").isNotNull())
    return valid_history.select(
        *SERIES_YEAR_KEYS, scrubbed_count(F.col("cases")).alias("cases")
    )


def with_clean_code(df: DataFrame) -> DataFrame:
    """Strip quotes from ``code`` and convert missing-value placeholders to null."""
    return df.withColumn("code", clean_code(F.col("code")))


def filter_mappable_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a valid country code, normalizing ``code`` to the format the map expects."""
    return df.withColumn("code", country_code(F.col("code"))).filter(
        F.col("code").isNotNull()
    )
