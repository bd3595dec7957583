"""Forecast reconciliation for overlapping regions and their members.

Each region must equal the sum of its members, and all forecasts must be non-negative. The cost to minimize is the sum
of squared adjustments, each divided by ``max(base forecast, 1)``. There are too many regions for one machine, so this
uses distributed projected gradient descent on the member forecasts. Each iteration allocates a region's excess to its
members in proportion to their sizes, which prevents overshooting. Iteration stops once the duality gap shows that the
cost is within the tolerance of the optimum.
"""

import logging
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecast.functions.numbers import at_least_zero
from casecast.functions.regression import fit_line, predict_at_year
from casecast.models.line import MIN_ROWS
from casecast.operators.skew import find_hot_keys, join_lookup
from casecast.schemas import SERIES_KEYS, TARGET_YEAR
from casecast.sources.files import materialize

log = logging.getLogger(__name__)

COST_EPSILON = 1e-7


def _base_forecasts(
    points: DataFrame, keys: list[str], year: int, output_col: str
) -> DataFrame:
    models = points.groupBy(keys).agg(
        F.count("*").alias("n_points"), fit_line().alias("line")
    )
    forecast = at_least_zero(predict_at_year(F.col("line"), year))
    return models.filter(F.col("n_points") >= MIN_ROWS).select(
        *keys, forecast.alias(output_col)
    )


def forecast_memberships(
    members: DataFrame,
    points: DataFrame,
    region_points: DataFrame,
    year: int = TARGET_YEAR,
) -> DataFrame:
    """Join distinct memberships to the base forecasts ``own_cases`` and ``region_cases``, null where unavailable."""
    region_forecasts = _base_forecasts(region_points, ["region"], year, "region_cases")
    memberships = materialize(
        join_lookup(members.distinct(), region_forecasts, ["region"], "left"),
        "memberships",
    )
    member_forecasts = _base_forecasts(points, list(SERIES_KEYS), year, "own_cases")
    return materialize(
        join_lookup(memberships, member_forecasts, SERIES_KEYS, "left"), "memberships"
    )


def _adjustment_scale(forecast_col: str) -> Column:
    return F.greatest(forecast_col, F.lit(1.0))


def _run_iteration(members: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Compute each member's contribution to the current ``cost`` and duality ``gap``, and its next iterate.

    ``size`` weights a member's share of its regions' excess. It equals ``cases``, increased for free variables near 0.
    """
    cases = F.col("cases")
    base_cases = F.col("own_cases")
    size = F.col("size")
    region_gradient = F.col("pull")
    memberships = members.select(
        *SERIES_KEYS, base_cases, cases, size, F.inline("regions")
    )
    excess = F.sum(cases) - F.col("region_cases")
    regions = memberships.groupBy("region", "region_cases").agg(
        (excess / _adjustment_scale("region_cases")).alias("pull"),
        (F.sum(size) / _adjustment_scale("region_cases")).alias("stiffness"),
        (excess**2 / _adjustment_scale("region_cases") / F.count("*")).alias(
            "region_cost"
        ),
    )
    sums = (F.sum(name).alias(name) for name in ("pull", "stiffness", "region_cost"))
    member_gradients = (
        join_lookup(memberships, regions.drop("region_cases"), ["region"], hot=hot_keys)
        .groupBy(*SERIES_KEYS, base_cases, cases, size)
        .agg(F.collect_list(F.struct("region", "region_cases")).alias("regions"), *sums)
    )

    scale = _adjustment_scale("own_cases")
    lagrangian_minimizer = at_least_zero(base_cases - scale * region_gradient)
    step_size = F.coalesce(
        F.try_divide(size, size / scale + F.col("stiffness")), F.lit(0.0)
    )
    next_cases = at_least_zero(
        cases - step_size * ((cases - base_cases) / scale + region_gradient)
    )
    return member_gradients.select(
        *SERIES_KEYS,
        base_cases,
        cases,
        "regions",
        ((cases - base_cases) ** 2 / scale + F.col("region_cost")).alias("cost"),
        (
            (cases - lagrangian_minimizer)
            * (
                (cases + lagrangian_minimizer - 2 * base_cases) / scale
                + 2 * region_gradient
            )
        ).alias("gap"),
        next_cases.alias("next_cases"),
        F.when(next_cases + lagrangian_minimizer > 0, next_cases + scale - base_cases)
        .otherwise(0.0)
        .alias("next_size"),
    )


def reconcile(memberships: DataFrame, tolerance: float = 0.008) -> DataFrame:
    """Reconcile ``forecast_memberships`` output into one row per region or member, with base and reconciled forecasts.

    Memberships missing either forecast are dropped. The final cost is within a relative ``tolerance`` of the optimum.
    Region rows also include ``n_members``, ``members_cases`` (the sum of member base forecasts) and ``gap_cases``.
    """
    valid_memberships = memberships.dropna(subset=["own_cases", "region_cases"])
    hot_keys = materialize(find_hot_keys(valid_memberships, ["region"]), "hot")
    members = valid_memberships.groupBy(*SERIES_KEYS, "own_cases").agg(
        F.collect_list(F.struct("region", "region_cases")).alias("regions")
    )
    members = members.withColumns(
        {"next_cases": F.col("own_cases"), "next_size": _adjustment_scale("own_cases")}
    )
    for iteration in count():
        updated_members = members.withColumns(
            {"cases": F.col("next_cases"), "size": F.col("next_size")}
        )
        members = materialize(_run_iteration(updated_members, hot_keys), "reconciling")
        cost, duality_gap = members.agg(F.sum("cost"), F.sum("gap")).fillna(0).first()
        if duality_gap <= tolerance * (cost - duality_gap) + COST_EPSILON:
            log.info(
                "reconciled in %d steps at a cost of %.6g, at most %.3g above the least",
                iteration,
                cost,
                duality_gap,
            )
            break

    reconciled = F.col("cases").alias("reconciled_cases")
    region_results = (
        members.select("own_cases", reconciled, F.inline("regions"))
        .groupBy("region", "region_cases")
        .agg(
            F.count("*").alias("n"),
            F.sum("own_cases").alias("summed"),
            F.sum("reconciled_cases").alias("cases"),
        )
        .select(
            F.lit("region").alias("kind"),
            F.col("region").alias("entity"),
            F.lit(None).cast("string").alias("code"),
            F.col("region_cases").alias("own_cases"),
            F.col("n").alias("n_members"),
            F.col("summed").alias("members_cases"),
            (F.col("region_cases") - F.col("summed")).alias("gap_cases"),
            reconciled,
        )
    )
    member_results = members.select(
        F.lit("member").alias("kind"), *SERIES_KEYS, "own_cases", reconciled
    )
    return region_results.unionByName(member_results, allowMissingColumns=True)
