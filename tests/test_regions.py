"""Tests for regional forecast reconciliation against the minimum cost found by a single-node solver."""

import numpy as np
import pytest

from casecast.models.reconciliation import reconcile
from casecast.plans.regions import regional_reconciliation
from tests.brute_force import fit_least_squares_line, points_by_series
from tests.building import make_df
from tests.comparing import assert_rows_equal, run_sql

MEMBERSHIP_SCHEMA = (
    "region string, entity string, code string, region_cases double, own_cases double"
)


def compute_min_reconciliation_cost(
    base_forecasts: np.ndarray, summing_matrix: np.ndarray
) -> float:
    """Find the minimum cost by coordinate descent. The summing matrix maps member cases to the cases of every row."""
    scaled_matrix = summing_matrix / np.sqrt(np.maximum(base_forecasts, 1))[:, None]
    target = base_forecasts / np.sqrt(np.maximum(base_forecasts, 1))
    cases = np.zeros(summing_matrix.shape[1])
    residuals = target.copy()
    for _ in range(300):
        for member_idx, column in enumerate(scaled_matrix.T):
            step = max(column @ residuals / (column @ column), -cases[member_idx])
            cases[member_idx] += step
            residuals -= step * column
    return residuals @ residuals


def assert_reconciled(rows: list, memberships: set[tuple]) -> None:
    members = [row for row in rows if row.kind == "member"]
    summing_matrix = np.array(
        [
            [
                row is member
                or row.kind == "region"
                and (row.entity, *member[1:3]) in memberships
                for member in members
            ]
            for row in rows
        ]
    )
    base, reconciled = (
        np.array([row[name] for row in rows])
        for name in ("own_cases", "reconciled_cases")
    )
    assert reconciled.min() >= 0
    assert reconciled == pytest.approx(
        summing_matrix @ [row.reconciled_cases for row in members], abs=1e-5
    )
    assert (
        (reconciled - base) ** 2 / np.maximum(base, 1)
    ).sum() <= 1.01 * compute_min_reconciliation_cost(base, summing_matrix) + 1e-6


def test_query_reconciles_series_with_enough_points_and_logs_skipped_members(
    spark, data_dir, caplog
):
    _, region_totals = run_sql(
        "SELECT region, yr, sum(cases) FROM region_cases WHERE cases NOTNULL GROUP BY ALL",
        data_dir,
    )
    series = points_by_series(data_dir) | {
        (region, None): np.array(
            [row[1:] for row in region_totals if row[0] == region], float
        ).T
        for region, *_ in region_totals
    }
    base_forecasts = {
        key: max(float(fit_least_squares_line(*points)(2026)), 0.0)
        for key, points in series.items()
        if points.shape[1] >= 2
    }
    all_memberships = set(
        run_sql("FROM region_members WHERE code NOTNULL", data_dir)[1]
    )
    memberships = {
        link
        for link in all_memberships
        if (link[0], None) in base_forecasts and link[1:] in base_forecasts
    }
    expected = [
        ("member", *key, base_forecasts[key], None, None, None)
        for key in {link[1:] for link in memberships}
    ]
    for region in {link[0] for link in memberships}:
        member_cases = [
            base_forecasts[link[1:]] for link in memberships if link[0] == region
        ]
        expected.append(
            (
                "region",
                region,
                None,
                base_forecasts[region, None],
                len(member_cases),
                sum(member_cases),
                base_forecasts[region, None] - sum(member_cases),
            )
        )

    rows = regional_reconciliation(spark, data_dir).collect()
    assert_rows_equal([row[:-1] for row in rows], expected, slack=1e-3)
    assert_reconciled(rows, memberships)
    assert "members have too few points" in caplog.text


def test_reconcile_handles_zero_region_and_member_forecasts():
    regions = {"none": 0.0, "all": 900.0, "hope": 50.0}
    members = {"a": 400.0, "b": 500.0, "c": 0.0, "d": 0.0}
    memberships = {
        (region, member, "X")
        for region, member_names in zip(regions, ("ac", "abcd", "d"))
        for member in member_names
    }
    rows = [(*link, regions[link[0]], members[link[1]]) for link in memberships]
    assert_reconciled(
        reconcile(make_df(rows, MEMBERSHIP_SCHEMA)).collect(), memberships
    )


def test_reconcile_leaves_coherent_forecasts_unchanged():
    rows = reconcile(
        make_df(
            [("R", "a", "X", 5.0, 5.0), ("R", "b", "X", 5.0, 0.0)], MEMBERSHIP_SCHEMA
        )
    ).collect()
    assert [row.reconciled_cases for row in rows] == [row.own_cases for row in rows]
