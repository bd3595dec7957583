"""Build hierarchically reconciled forecasts from entity and regional office reports."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.models.reconciliation import forecast_memberships, reconcile
from casecast.operators.rates import aggregate_region_cases
from casecast.operators.series import get_latest_points
from casecast.schemas import SERIES_KEYS, TARGET_YEAR

log = logging.getLogger(__name__)


def _log_unfitted(memberships_df: DataFrame, path: str) -> None:
    members_df = memberships_df.filter(F.isnull("own_cases")).select(
        F.lit("member").alias("kind"), *SERIES_KEYS
    )
    regions_df = memberships_df.filter(F.isnull("region_cases")).select(
        F.lit("region"), "region", F.lit(None)
    )
    members_df.union(regions_df).distinct().write.parquet(path)
    for kind, n_unfitted in (
        memberships_df.sparkSession.read.parquet(path).groupBy("kind").count().collect()
    ):
        log.warning(
            "%d of the listed %ss have too few points for a line; they are named in %s",
            n_unfitted,
            kind,
            path,
        )


def reconcile_regions(
    reports_df: DataFrame,
    members_df: DataFrame,
    region_cases_df: DataFrame,
    unfitted_path: str,
    year: int = TARGET_YEAR,
) -> DataFrame:
    """Forecast each region and member with its own linear model, then reconcile the forecasts.

    Those that cannot be fitted are skipped and written to ``unfitted_path``, which must not already exist.
    """
    memberships_df = forecast_memberships(
        members_df,
        get_latest_points(reports_df),
        aggregate_region_cases(region_cases_df),
        year,
    )
    _log_unfitted(memberships_df, unfitted_path)
    return reconcile(memberships_df)
