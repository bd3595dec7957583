"""Test approximate queries against exact counts and ranks."""

import math
from collections import Counter
from datetime import timedelta

from casecast.operators import sketches
from casecast.plans import estimates
from casecast.plans.shared_sql import (
    COUNTRY_CODE,
    REPORTS_CTE,
    DISPLAY_VALUE,
    IS_NOT_AGGREGATE,
)
from tests.comparing import assert_rows_equal, run_sql


def assert_within_rank_error(
    estimate: float, sorted_values: list, quantile: float, rank_error: float
) -> None:
    n = len(sorted_values)
    min_rank = max(math.floor((quantile - rank_error) * n), 1)
    max_rank = min(math.ceil((quantile + rank_error) * n) + 1, n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def query_sorted_values_by_year(subquery: str, data_dir: str) -> dict[int, list]:
    return dict(
        run_sql(
            f"SELECT yr, list(amount ORDER BY amount) FROM ({subquery}) GROUP BY yr",
            data_dir,
        )[1]
    )


def test_approx_map_scale_is_within_rank_error(spark, data_dir):
    country_filter = f"{IS_NOT_AGGREGATE} AND {COUNTRY_CODE} NOT NULL"
    values_by_year = query_sorted_values_by_year(
        f"SELECT yr, {DISPLAY_VALUE} AS amount FROM stored_forecasts WHERE {country_filter}",
        data_dir,
    )
    rows = estimates.approx_map_scale(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(yr, len(values)) for yr, values in values_by_year.items()],
    )
    for row in rows:
        assert_within_rank_error(row.scale_max, values_by_year[row.yr], 0.95, 0.001)


def test_approx_yearly_quantiles_are_within_rank_error(spark, data_dir):
    cases_sql = "SELECT yr, cases AS amount FROM observations WHERE yr NOT NULL AND cases NOT NULL"
    values_by_year = query_sorted_values_by_year(cases_sql, data_dir)
    rows = estimates.approx_yearly_quantiles(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(yr, len(values)) for yr, values in values_by_year.items()],
    )
    for row in rows:
        for estimate, quantile in zip(row[2:], (0.25, 0.5, 0.75, 0.95), strict=True):
            assert_within_rank_error(estimate, values_by_year[row.yr], quantile, 0.005)


def test_rank_error_holds_when_many_full_sketches_are_merged(spark):
    cases_df = spark.range(0, 200_003, numPartitions=24).selectExpr(
        "2000 AS yr", "id * 7919 % 200003 AS cases"
    )
    estimate = (
        sketches.yearly_quantiles(cases_df, "cases", {"high": 0.95}, rank_error=0.005)
        .first()
        .high
    )
    assert_within_rank_error(estimate, list(range(200_003)), 0.95, 0.005)


def test_approx_active_series_counts_are_within_tolerance(spark, data_dir):
    reports_sql = f"WITH {REPORTS_CTE} SELECT reported_at::DATE, entity, code FROM reports WHERE reported_at NOT NULL"
    reports = run_sql(reports_sql, data_dir)[1]
    rows = estimates.approx_active_series(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows], Counter(report[0] for report in reports).items()
    )
    for row in rows:
        for estimate, window_days in zip(row[2:], (1, 7, 10_000), strict=True):
            series_keys = {
                report[1:]
                for report in reports
                if row.report_day - timedelta(window_days) < report[0] <= row.report_day
            }
            assert abs(estimate - len(series_keys)) <= max(0.05 * len(series_keys), 3)


def test_active_series_accuracy_when_cardinality_exceeds_sketch_size(spark):
    reported_at_expr = (
        "timestamp_ntz'2025-01-01' + make_dt_interval(id DIV 30000) AS reported_at"
    )
    reports_df = spark.range(300_000).selectExpr(
        "string(id) AS entity", "'X' AS code", reported_at_expr
    )
    latest_row = (
        sketches.count_active_series(reports_df).orderBy("report_day").collect()[-1]
    )
    for estimate, exact in zip(latest_row[2:], (30_000, 210_000, 300_000), strict=True):
        assert abs(estimate / exact - 1) < 0.05


def test_approx_heavy_series_matches_exact_heavy_hitters(spark, data_dir):
    counts = Counter(
        run_sql(f"WITH {REPORTS_CTE} SELECT entity, code FROM reports", data_dir)[1]
    )
    expected = [
        (*key, count, counts.total())
        for key, count in counts.items()
        if count >= 0.0015 * counts.total()
    ]
    assert_rows_equal(estimates.approx_heavy_series(spark, data_dir), expected)


def test_finds_heavy_hitter_near_threshold_in_high_cardinality_input(spark):
    entity_expr = "CASE WHEN id % 600 = 1 THEN 'barely' WHEN id % 3 = 0 THEN 'hot' ELSE string(id DIV 5) END AS entity"
    reports_df = spark.range(0, 120_000, numPartitions=7).selectExpr(
        entity_expr, "'X' AS code"
    )
    assert_rows_equal(
        sketches.find_heavy_hitters(reports_df),
        [("barely", "X", 200, 120_000), ("hot", "X", 40_000, 120_000)],
    )
