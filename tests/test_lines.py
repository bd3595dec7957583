"""Tests for linear trend fitting, holdout evaluation and prediction intervals."""

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from casecast.functions.student_t import exact_critical_value
from casecast.models import holdout, intervals, line
from casecast.models.holdout import HoldoutConfig
from casecast.plans import runs, trends
from casecast.plans.shared_sql import IS_COMPLETE, REPORTS_CTE
from tests.brute_force import fit_least_squares_line, points_by_series, rows_by_series
from tests.building import collect_by_entity, make_points_df, make_reports_df
from tests.comparing import assert_rows_equal, run_sql


def test_degenerate_series_get_zero_slope_and_invalid_series_get_error_status():
    series = {
        "exact": [(1990, 10), (1991, 12), (1992, 14)],
        "falling": [(1990, 10), (1991, 5)],
        "one year": [(1990, 10), (1990, 14)],
        "one count": [(1990, 10), (1991, None)],
        "one row": [(1990, 10)],
        "undated": [(None, 10), (1990, 14)],
        "uncounted": [(1990, None), (1991, None)],
        None: [(1990, 1), (1991, 2)],
    }
    models_df = line.fit_lines(
        make_reports_df(
            (entity, "X", *row) for entity, rows in series.items() for row in rows
        )
    )
    errors = {
        "one row": "insufficient_rows",
        "undated": "null_feature",
        "uncounted": "empty_train",
        None: "null_key",
    }
    assert_rows_equal(
        models_df.select("entity", "status"),
        (dict.fromkeys(series, "ok") | errors).items(),
    )
    expected = [
        ("exact", 82.0, 82.0),
        ("falling", -170.0, 0.0),
        ("one year", 12.0, 12.0),
        ("one count", 10.0, 10.0),
    ]
    assert_rows_equal(
        line.forecast(models_df, [2026, 2026]).select(
            "entity", "raw_cases", "predicted_cases"
        ),
        expected,
    )


def test_coefficients_and_metrics_match_spark_ml():
    counts = (
        np.random.default_rng(1).poisson(500 + 20 * np.tile(np.arange(30), 2)).tolist()
    )
    reports_df = make_reports_df(
        ("A", "X", 1990 + i % 30, cases) for i, cases in enumerate(counts)
    )
    split_df = VectorAssembler(inputCols=["yr"], outputCol="features").transform(
        holdout.split(reports_df)
    )
    model = LinearRegression(labelCol="cases").fit(split_df.filter("NOT held_out"))
    scored_df = model.transform(split_df.filter("held_out"))
    metrics = [
        RegressionEvaluator(labelCol="cases", metricName=name).evaluate(scored_df)
        for name in ("rmse", "r2")
    ]
    actual = (
        holdout.fit_and_evaluate(reports_df)
        .select("slope", "intercept", "rmse", "r2")
        .first()
    )
    assert list(actual) == pytest.approx(
        [model.coefficients[0], model.intercept, *metrics], rel=1e-6
    )


def test_split_is_uniform_across_years_and_depends_on_seed_not_partitioning(spark):
    df = spark.range(40_000).selectExpr(
        "string(id DIV 4) entity", "'X' code", "int(2000 + id % 4) yr", "id cases"
    )

    def get_holdout_ids(input_df, **options) -> set:
        return {
            row.cases
            for row in holdout.split(input_df, HoldoutConfig(**options))
            .filter("held_out")
            .collect()
        }

    holdout_ids = get_holdout_ids(df)
    assert np.bincount(
        [row_id % 4 for row_id in holdout_ids]
    ) / 10_000 == pytest.approx(0.2, abs=0.02)
    assert get_holdout_ids(df.repartition(7).sortWithinPartitions("yr")) == holdout_ids
    assert len(get_holdout_ids(df, seed=1) & holdout_ids) / 40_000 == pytest.approx(
        0.04, abs=0.01
    )


def test_split_keeps_complete_reports_and_assigns_duplicates_to_same_set(
    spark, data_dir
):
    rows = trends.holdout_split(spark, data_dir).collect()
    expected = run_sql(
        f"SELECT obs_id, entity, code, yr, cases FROM observations WHERE {IS_COMPLETE}",
        data_dir,
    )[1]
    assert_rows_equal([row[:-1] for row in rows], expected)
    assert len({(*row[1:4], row.held_out) for row in rows}) == len(
        {row[1:4] for row in rows}
    )


def test_required_holdout_skips_series_that_cannot_be_evaluated():
    reports_df = make_reports_df(
        (str(entity), "X", yr, yr) for entity in range(60) for yr in (2000, 2001)
    )
    models = holdout.fit_and_evaluate(
        reports_df, HoldoutConfig(share=0.5, required=True)
    ).collect()
    statuses = {(len(model.held_years), model.status) for model in models}
    assert statuses == {(0, "empty_holdout"), (1, "ok"), (2, "empty_train")}
    with pytest.raises(ValueError, match="share"):
        HoldoutConfig(share=1)
    with pytest.raises(ValueError, match="required"):
        HoldoutConfig(share=0, required=True)


def filter_splittable_series(series: dict) -> dict:
    return {
        key: rows
        for key, rows in series.items()
        if len(rows) >= 2 and all(row[0] is not None for row in rows)
    }


def fit_training_line(rows: list[tuple], holdout_years):
    train_rows = [
        row[:2] for row in rows if row[1] is not None and row[0] not in holdout_years
    ]
    return fit_least_squares_line(*zip(*train_rows)) if train_rows else None


def test_holdout_scores_use_model_fitted_on_training_set_only(spark, data_dir):
    holdout_keys = {
        row[1:4]
        for row in trends.holdout_split(spark, data_dir).filter("held_out").collect()
    }
    series = rows_by_series(
        f"WITH {REPORTS_CTE} SELECT entity, code, yr, cases, obs_id FROM reports",
        data_dir,
    )
    expected = []
    for key, rows in filter_splittable_series(series).items():
        holdout_years = {row[0] for row in rows if (*key, row[0]) in holdout_keys}
        model = fit_training_line(rows, holdout_years)
        for yr, cases, obs_id in rows:
            if cases is not None:
                scores = (
                    (float(model(yr)), float(cases - model(yr)))
                    if model
                    else (None, None)
                )
                expected.append((obs_id, *key, yr, cases, yr in holdout_years, *scores))
    assert_rows_equal(trends.holdout_scores(spark, data_dir), expected, slack=1e-4)


def test_forecast_job_evaluates_each_series_on_holdout_messages(spark, data_dir):
    results = {
        row[:2]: row for row in runs.forecast_from_topic(spark, data_dir).collect()
    }
    series = rows_by_series(
        f"WITH {runs.KEYED_MESSAGES} SELECT entity, code, yr, cases FROM keyed",
        data_dir,
    )
    expected = []
    for key, rows in filter_splittable_series(series).items():
        test_rows = [
            row
            for row in rows
            if row[0] in results[key].held_years and row[1] is not None
        ]
        model = fit_training_line(rows, results[key].held_years)
        predicted = rmse = r2 = None
        if model:
            predicted = max(float(model(2026)), 0.0)
        if model and test_rows:
            years, cases = np.array(test_rows, dtype=float).T
            rmse = float(np.sqrt(np.mean((cases - model(years)) ** 2)))
            r2 = float(1 - rmse**2 / cases.var()) if np.ptp(cases) else None
        expected.append(
            (
                *key,
                2026,
                len(rows),
                sorted({yr for yr, _ in test_rows}),
                predicted,
                rmse,
                r2,
            )
        )
    assert_rows_equal(results.values(), expected, slack=1e-4)


def compute_prediction_interval(years, cases, yr) -> tuple[float, float, float]:
    """Return the linear prediction for a year, its standard error and the half-width of its 95% interval."""
    model = fit_least_squares_line(years, cases)
    n = len(years)
    variance = ((cases - model(years)) ** 2).sum() / (n - 2)
    std_error = np.sqrt(
        variance * (1 + 1 / n + (yr - years.mean()) ** 2 / (n * years.var()))
    )
    return (
        float(model(yr)),
        float(std_error),
        float(exact_critical_value(0.95, n - 2) * std_error),
    )


def test_prediction_intervals(spark, data_dir):
    expected = []
    for key, (years, cases) in points_by_series(data_dir).items():
        if len(years) >= 3:
            predicted, std_error, margin = compute_prediction_interval(
                years, cases, 2026
            )
            bounds = max(predicted - margin, 0.0), max(predicted + margin, 0.0)
            expected.append((*key, len(years), max(predicted, 0.0), std_error, *bounds))
    assert_rows_equal(trends.forecast_intervals(spark, data_dir), expected, slack=1e-3)


def test_interval_coverage_includes_every_point_with_five_prior_points(spark, data_dir):
    miss_signs = {}
    for years, cases in points_by_series(data_dir).values():
        for i in range(5, len(years)):
            predicted, _, margin = compute_prediction_interval(
                years[:i], cases[:i], years[i]
            )
            error = cases[i] - predicted
            miss_signs.setdefault(int(years[i]), []).append(
                np.sign(error) * (abs(error) > margin + 0.5)
            )
    expected = [
        (
            yr,
            len(signs),
            signs.count(-1),
            signs.count(1),
            100 * signs.count(0) / len(signs),
        )
        for yr, signs in miss_signs.items()
    ]
    assert_rows_equal(trends.interval_coverage(spark, data_dir), expected)


def test_intervals_have_95_percent_coverage_on_linear_trends():
    counts = np.random.default_rng(2).normal(
        5000 + 30 * np.arange(9), 200, size=(3000, 9)
    )
    points_df = make_points_df({str(i): cases for i, cases in enumerate(counts)})
    coverage = [
        row.coverage_pct for row in intervals.interval_coverage(points_df).collect()
    ]
    assert coverage == pytest.approx([95] * 4, abs=1.5)


def test_calibrated_intervals_keep_nominal_coverage_on_random_walks():
    counts = (
        9000 + np.random.default_rng(3).normal(0, 150, size=(2000, 27)).cumsum(axis=1)
    ).astype(int)
    train_df = make_points_df({str(i): cases[:25] for i, cases in enumerate(counts)})

    def compute_coverage(df) -> float:
        return np.mean(
            [
                row.low_cases <= counts[int(row.entity), 26] <= row.high_cases
                for row in df.collect()
            ]
        )

    assert compute_coverage(intervals.prediction_intervals(train_df)) < 0.85
    assert compute_coverage(intervals.calibrated_intervals(train_df)) == pytest.approx(
        0.95, abs=0.025
    )


def test_surge_requires_latest_count_well_above_recent_trend():
    baseline = [100, 104, 97, 101, 99, 103, 98]
    series = {
        "surging": [*baseline, 140],
        "surging before a placeholder": [*baseline, 140, -99],
        "surged long ago": [140, *baseline, 102],
        "rising steadily": range(100, 900, 100),
        "first cases": [0] * 7 + [3],
        "too short": [*baseline[1:], 140],
    }
    assert set(collect_by_entity(intervals.find_surges(make_points_df(series)))) == {
        "surging",
        "surging before a placeholder",
    }


def test_extra_digit_typo_is_flagged_as_outlier():
    outliers_df = line.find_outliers(
        make_points_df({"slipped": [100] * 10 + [1000] + [100] * 10, "even": range(21)})
    )
    assert {
        entity: row.yr for entity, row in collect_by_entity(outliers_df).items()
    } == {"slipped": 2010}
