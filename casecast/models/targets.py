"""Progress towards a reduction target, by default 90% fewer new cases in 2030 than in 2010."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.schemas import SERIES_KEYS


def track_targets(
    points: DataFrame,
    base_yr: int = 2010,
    target_yr: int = 2030,
    reduction_pct: float = 90.0,
) -> DataFrame:
    """Compare each series' observed rate of change with the rate required to meet the target.

    Only series with cases in ``base_yr`` and a later count before ``target_yr`` are included. Both rates are
    compound annual percentages: ``pace_pct`` from the base year to the latest count, and ``needed_pct`` from the
    latest count to the target (null once it is met). ``outlook`` is met, on_track, too_slow or not_falling.
    """
    yr, base, latest, target = (
        F.col(name) for name in ("yr", "base_cases", "latest_cases", "target_cases")
    )
    observed_rate = 100 * ((latest / base) ** (1 / (F.col("latest_yr") - base_yr)) - 1)
    required_rate = F.when(
        latest > target,
        100 * ((target / latest) ** (1 / (target_yr - F.col("latest_yr"))) - 1),
    )
    outlook = (
        F.when(latest <= target, "met")
        .when(latest >= base, "not_falling")
        .when(F.col("pace_pct") <= F.col("needed_pct"), "on_track")
        .otherwise("too_slow")
    )
    return (
        points.filter(yr.between(base_yr, target_yr - 1) & (F.col("cases") >= 0))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max(F.when(yr == base_yr, F.col("cases"))).alias("base_cases"),
            F.max(yr).alias("latest_yr"),
            F.max_by("cases", yr).alias("latest_cases"),
        )
        .filter((base > 0) & (F.col("latest_yr") > base_yr))
        .withColumn("target_cases", base * (100.0 - reduction_pct) / 100)
        .withColumns({"pace_pct": observed_rate, "needed_pct": required_rate})
        .withColumn("outlook", outlook)
    )
