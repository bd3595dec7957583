"""Tests for models that cannot be expressed in SQL, using optimality conditions, known results and holdout accuracy."""

import numpy as np
import pytest

from casecast.models import (
    autoregressive,
    breaks,
    clusters,
    counts,
    epidemic,
    leaderboard,
    pooled,
    robust,
)
from casecast.models.ensemble import run_all_forecasters, forecast_by_consensus
from casecast.models.targets import track_targets
from casecast.plans import models as queries
from casecast.plans.inputs import load_points
from tests.brute_force import fit_least_squares_line, points_by_series
from tests.building import collect_by_entity, make_points_df
from tests.comparing import assert_rows_equal


def assert_minimizes_huber_loss(row, years, cases) -> None:
    """Assert that the Huber loss gradient is zero. The loss is convex, so this implies a global minimum."""
    delta = max(
        2 * np.median(np.abs(cases - fit_least_squares_line(years, cases)(years))), 1
    )
    residuals = cases - row.intercept - row.slope * years
    losses = np.where(
        np.abs(residuals) <= delta,
        residuals**2 / 2,
        delta * (np.abs(residuals) - delta / 2),
    )
    influence = np.clip(residuals, -delta, delta) / delta
    assert (row.delta, row.loss) == pytest.approx(
        (delta, losses.sum()), rel=1e-8, abs=1e-4
    )
    assert (
        influence.mean(),
        (influence * (years - years.mean())).mean() / years.std(),
    ) == pytest.approx((0, 0), abs=2e-5)
    assert row.predicted_cases == pytest.approx(
        max(row.intercept + row.slope * 2026, 0)
    )


def test_robust_regression_minimizes_huber_loss(spark, data_dir):
    series = {
        key: points
        for key, points in points_by_series(data_dir).items()
        if points.shape[1] >= 5
    }
    rows = queries.robust_trend(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(series)
    for row in rows:
        assert_minimizes_huber_loss(row, *series[row[:2]])


def test_robust_regression_converges_on_short_series_with_year_gaps_and_outliers():
    rng, series = np.random.default_rng(4), {}
    for i in range(3000):
        years = np.cumsum(rng.choice([1, 1, 1, 25], rng.integers(5, 9))) + 1900
        series[str(i)] = dict(
            zip(
                years,
                np.clip(100 * rng.standard_cauchy(len(years)), -2e9, 2e9).astype(int),
            )
        )
    for entity, row in collect_by_entity(
        robust.fit_robust_lines(make_points_df(series))
    ).items():
        assert_minimizes_huber_loss(
            row, *np.array(list(series[entity].items()), dtype=float).T
        )


def test_growth_rates_solve_the_likelihood_equations(spark, data_dir):
    non_negative = {
        key: points[:, points[1] >= 0]
        for key, points in points_by_series(data_dir).items()
    }
    series = {
        key: points
        for key, points in non_negative.items()
        if points.shape[1] >= 5 and (points[1] > 0).sum() >= 2
    }
    rows = queries.count_trend(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, points.shape[1]) for key, points in series.items()
    )
    for row in rows:
        years, cases = series[row[:2]]
        means = row.predicted_cases * np.exp(
            np.log1p(row.growth_pct / 100) * (years - 2026)
        )
        assert (means.sum(), means @ (years - 1980)) == pytest.approx(
            (cases.sum(), cases @ (years - 1980)), rel=1e-8
        )


def test_growth_rates_of_known_series():
    series = {
        "constant": [7] * 5,
        "doubling": [1, 2, 4, 8, 16],
        "cliff": [2**31 - 1, 1, 0, 0, 0],
        "once": [0, 0, 3, 0, 0],
    }
    rates_df = counts.fit_growth_rates(make_points_df(series, first_yr=2020)).select(
        "entity", "growth_pct", "predicted_cases"
    )
    assert_rows_equal(
        rates_df,
        [("constant", 0.0, 7.0), ("doubling", 100.0, 64.0), ("cliff", -100.0, 0.0)],
    )


def test_exact_piecewise_fit_on_large_counts_selects_earliest_breakpoint():
    cases = [90_000_001 * min(step, 24 - step) for step in range(25)]
    breaks_df = breaks.find_breaks(make_points_df({"tent": cases})).drop(
        "entity", "code"
    )
    assert_rows_equal(
        breaks_df, [(2012, 90_000_001.0, -90_000_001.0, 0.0, 0.0)], slack=1e-3
    )


def asymmetric_gaussian(
    years, peak_yr, rise_sigma, decline_sigma, amplitude=20_000, baseline=300
):
    return baseline + amplitude * np.exp(
        -(
            ((years - peak_yr) / np.where(years < peak_yr, rise_sigma, decline_sigma))
            ** 2
        )
        / 2
    )


def test_wave_fit_recovers_parameters_despite_noise_gaps_and_outliers():
    rng = np.random.default_rng(5)
    years = np.arange(1990, 2025)
    true_params = {str(i): rng.uniform([1999, 2, 3], [2015, 6, 12]) for i in range(200)}
    series = {}
    for entity, params in true_params.items():
        cases = rng.poisson(asymmetric_gaussian(years, *params))
        cases[rng.integers(35)] = -99
        cases[int(params[0]) - 1990 + 3] *= 10
        series[entity] = {
            yr: count for yr, count in zip(years, cases) if rng.random() > 0.03
        }
    fits = collect_by_entity(epidemic.fit_waves(make_points_df(series)))
    assert {fit.phase for fit in fits.values()} == {"peaked"}
    for entity, params in true_params.items():
        assert fits[entity].peak_yr == pytest.approx(params[0], abs=0.25)
        assert fits[entity].peak_cases == pytest.approx(20_300, rel=0.02)
        assert fits[entity].course == pytest.approx(
            asymmetric_gaussian(np.arange(fits[entity].last_yr + 1, 2027), *params),
            rel=0.1,
        )


def test_phase_reflects_observed_part_of_wave():
    years = np.arange(2000, 2020)
    series = {
        "rising": asymmetric_gaussian(years, 2023, 8, 8),
        "declining": asymmetric_gaussian(years, 1997, 8, 8),
        "flat": [40] * 20,
    }
    fits = collect_by_entity(
        epidemic.fit_waves(
            make_points_df(series | {"zero": [0] * 20, "short": [1, 5, 2]})
        )
    )
    expected_phases = {
        "rising": "rising",
        "declining": "declining",
        "flat": "flat",
        "zero": "flat",
        "short": None,
    }
    assert {entity: fit.phase for entity, fit in fits.items()} == expected_phases
    assert fits["rising"].peak_yr == pytest.approx(2023, abs=0.5)
    assert (fits["flat"].peak_yr, fits["flat"].predicted_cases) == (
        None,
        pytest.approx(40, abs=0.5),
    )


def test_autoregression_outperforms_linear_trend_on_autocorrelated_noise():
    rng = np.random.default_rng(6)
    noise = np.zeros((600, 41))
    for step in range(1, 41):
        noise[:, step] = 0.8 * noise[:, step - 1] + rng.normal(0, 100, 600)
    cases = (5000 + 40 * np.arange(41) + noise).astype(int)
    fits = collect_by_entity(
        autoregressive.forecast_autoregressive(
            make_points_df(dict(zip(map(str, range(600)), cases)), 1986)
        )
    )
    fits = [fits[str(i)] for i in range(600)]
    ar_errors = np.array([fit.predicted_cases for fit in fits]) - cases[:, -1]
    linear_errors = (
        np.array(
            [fit_least_squares_line(np.arange(40), values[:-1])(40) for values in cases]
        )
        - cases[:, -1]
    )
    assert np.abs(ar_errors).mean() < 0.8 * np.abs(linear_errors).mean()
    assert np.mean([fit.ar_order + fit.differences > 0 for fit in fits]) > 0.95
    assert (
        0.85
        < np.mean(np.abs(ar_errors) < 2 * np.array([fit.std_error for fit in fits]))
        < 0.99
    )


def test_autoregression_selects_power_transform_that_linearizes_trend():
    cases = (
        3 + 0.3 * np.arange(37) + np.random.default_rng(9).normal(0, 0.05, (200, 37))
    ) ** 4
    fits = autoregressive.forecast_autoregressive(
        make_points_df(dict(zip(map(str, range(200)), cases)), 1990)
    ).collect()
    assert np.mean([fit.power == 0.25 for fit in fits]) > 0.9
    assert (
        np.mean(
            [abs(fit.predicted_cases / cases[int(fit.entity), -1] - 1) for fit in fits]
        )
        < 0.02
    )


def test_autoregression_does_not_overfit_simple_series():
    series = {
        "straight": {yr: 3 * (yr - 2000) for yr in range(2000, 2021) if yr != 2019},
        "constant": [9] * 20,
        "two points": {2000: 10, 2002: 14},
        "falling": range(200, 0, -10),
        "seesaw": [100, 140] * 10,
        "one point": [4],
        "ancient": {-9_000_000: 6, -8_999_999: 6},
    }
    fits = collect_by_entity(
        autoregressive.forecast_autoregressive(make_points_df(series))
    )
    assert fits.pop("one point").status == "insufficient_points"
    assert 90 <= fits.pop("seesaw").predicted_cases <= 150
    actual = [
        (entity, fit.differences, fit.ar_order, fit.predicted_cases)
        for entity, fit in fits.items()
    ]
    expected = {
        "straight": 78.0,
        "constant": 9.0,
        "two points": 62.0,
        "falling": 0.0,
        "ancient": 6.0,
    }
    assert_rows_equal(
        actual, [(entity, 0, 0, predicted) for entity, predicted in expected.items()]
    )
    assert fits["two points"].std_error is None


@pytest.mark.parametrize(
    "query", [queries.epidemic_curve_fit, queries.autoregressive_forecast]
)
def test_all_series_have_status_and_long_series_have_finite_forecast(
    spark, data_dir, query
):
    rows = query(spark, data_dir).collect()
    series = points_by_series(data_dir)
    assert sorted(row[:2] for row in rows) == sorted(series)
    for row in rows:
        cases = series[row[:2]][1]
        assert row.n_points + row.n_unused == len(cases)
        if row.status == "insufficient_points":
            assert row.predicted_cases is None and (cases >= 0).sum() < 12
        else:
            assert 0 <= row.predicted_cases < np.inf
    assert np.mean([row.status == "not_converged" for row in rows]) < 0.05


@pytest.mark.parametrize(
    "model", [epidemic.fit_waves, autoregressive.forecast_autoregressive]
)
def test_outlier_detection_ignores_outbreaks_and_can_be_disabled(model):
    series = {
        "outbreak": [10, 11, 9, 10, 12, 10, 11, 10, 70, 500],
        "slip": [50] * 5 + [500] + [50] * 4,
    }
    with_detection, without_detection = (
        collect_by_entity(model(make_points_df(series, 2015), doubt_slips=enabled))
        for enabled in (True, False)
    )
    assert (
        with_detection["outbreak"] == without_detection["outbreak"]
        and with_detection["outbreak"].predicted_cases > 200
    )
    assert [
        (fits["slip"].n_points, fits["slip"].n_slips)
        for fits in (with_detection, without_detection)
    ] == [(10, 1), (10, 0)]


def test_wave_fit_flags_implausible_years_and_non_convergence(monkeypatch):
    monkeypatch.setattr(epidemic, "MAX_STEPS", 1)
    series = {
        "ancient": {yr - 2**31: yr for yr in range(9)},
        "wave": asymmetric_gaussian(np.arange(2000, 2020), 2010, 3, 6),
    }
    fits = collect_by_entity(epidemic.fit_waves(make_points_df(series)))
    assert (fits["ancient"].status, fits["ancient"].course) == (
        "implausible_years",
        None,
    )
    assert fits["wave"].status == "not_converged"


def compute_min_kmeans_cost(trajectories: np.ndarray, k: int) -> float:
    rng, min_cost = np.random.default_rng(0), np.inf
    for _ in range(30):
        centroids = rng.choice(trajectories, min(k, len(trajectories)), replace=False)
        for _ in range(50):
            squared_distances = ((trajectories[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [trajectories[labels == label].mean(axis=0) for label in set(labels)]
            )
        min_cost = min(min_cost, squared_distances.min(axis=1).sum())
    return min_cost


def test_clustering_converges_with_near_optimal_cost(spark, data_dir):
    series = points_by_series(data_dir)
    recent_cases = {
        key: cases[(years >= 2005) & (years <= 2024)]
        for key, (years, cases) in series.items()
    }
    z_scores = {
        key: (values - values.mean()) / values.std()
        for key, values in recent_cases.items()
        if len(values) == 20 and np.ptp(values)
    }
    rows = queries.trajectory_clusters(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(z_scores)

    trajectories = np.array([z_scores[row[:2]] for row in rows])
    cluster_ids, labels = np.unique(
        [row.cluster_no for row in rows], return_inverse=True
    )
    centroids = np.array(
        [
            trajectories[labels == label].mean(axis=0)
            for label in range(len(cluster_ids))
        ]
    )
    distances = np.linalg.norm(trajectories[:, None] - centroids, axis=2)
    assert set(cluster_ids) <= set(range(6))
    assert [row.distance for row in rows] == pytest.approx(
        distances[np.arange(len(rows)), labels], abs=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.95
    assert (
        sum(row.distance**2 for row in rows)
        <= 1.2 * compute_min_kmeans_cost(trajectories, 6) + 1e-9
    )


def test_rare_trajectories_in_large_dataset_get_separate_clusters(spark):
    series_df = spark.range(60_000).selectExpr(
        "string(id) entity", "'X' code", "if(id < 3, 3 + id, id % 3) shape"
    )
    points_df = series_df.selectExpr(
        "*", "explode(sequence(2005, 2024)) yr"
    ).selectExpr("*", "int(yr % 6 = shape) cases")
    stats_df = (
        clusters.cluster_trajectories(points_df)
        .groupBy("cluster_no")
        .agg({"distance": "max", "*": "count"})
    )
    assert_rows_equal(
        stats_df.select("count(1)", "max(distance)"), [(1, 0.0), (19_999, 0.0)] * 3
    )


def test_fewer_distinct_trajectories_than_clusters():
    series = {
        "small": range(20),
        "large": range(100, 2100, 100),
        "falling": range(20, 0, -1),
        "constant": [5] * 20,
    }
    assignments = collect_by_entity(
        clusters.cluster_trajectories(make_points_df(series, first_yr=2005))
    )
    assert (
        assignments["small"].cluster_no
        == assignments["large"].cluster_no
        != assignments["falling"].cluster_no
    )
    assert "constant" not in assignments


@pytest.mark.parametrize(
    "model", [clusters.cluster_trajectories, pooled.train_and_test]
)
def test_training_is_independent_of_partitioning(spark, sample_dir, model):
    points_df = load_points(spark, sample_dir)
    assert_rows_equal(model(points_df.repartition(5, "yr")), model(points_df).collect())


def test_pooled_model_is_no_worse_than_either_baseline(spark, sample_dir):
    series = {
        key: (years[years <= 2024], np.maximum(cases[years <= 2024], 0))
        for key, (years, cases) in points_by_series(sample_dir).items()
        if set(range(2019, 2025)) <= set(years)
    }
    rows = queries.pooled_next_year_model(spark, sample_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, cases[-1]) for key, (_, cases) in series.items()
    )
    errors = []
    for row in rows:
        years, cases = series[row[:2]]
        predictions = [
            row.predicted_cases,
            max(fit_least_squares_line(years[:-1], cases[:-1])(2024), 0),
            cases[-2],
        ]
        errors.append(np.abs(np.log1p(predictions) - np.log1p(cases[-1])))
    scores = dict(
        zip(["pooled", "own_line", "last_year"], np.mean(errors, axis=0).tolist())
    )
    assert scores["pooled"] <= min(scores["own_line"], scores["last_year"])
    expected = [(name, len(rows), score) for name, score in scores.items()]
    assert_rows_equal(queries.pooled_model_scores(spark, sample_dir), expected)


@pytest.mark.parametrize("noise", [0, 3])
def test_pooled_model_is_no_worse_than_linear_baseline_on_linear_series(noise):
    rng = np.random.default_rng(2)
    trends = rng.integers(2000, 9000, (400, 1)) + rng.integers(
        -30, 90, (400, 1)
    ) * np.arange(25)
    series = dict(
        zip(map(str, range(400)), np.rint(trends + rng.normal(0, noise, trends.shape)))
    )
    scores = {
        row.model: row.log_error
        for row in pooled.score(pooled.train_and_test(make_points_df(series))).collect()
    }
    assert (
        scores["pooled"] <= min(scores["own_line"], 1.25 * scores["last_year"]) + 1e-10
    )


def test_pooled_queries_predict_and_score_all_edge_case_series_with_six_recent_years(
    spark, awkward_dir
):
    eligible_keys = [
        key
        for key, (years, _) in points_by_series(awkward_dir).items()
        if set(range(2019, 2025)) <= set(years)
    ]
    rows = queries.pooled_next_year_model(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(eligible_keys)
    log_error = float(
        np.mean(
            [
                abs(np.log1p(row.predicted_cases) - np.log1p(row.actual_cases))
                for row in rows
            ]
        )
    )
    scores_df = queries.pooled_model_scores(spark, awkward_dir)
    assert_rows_equal(
        scores_df.filter("model = 'pooled'"), [("pooled", len(rows), log_error)]
    )


def test_pooled_model_has_no_test_year_leakage(spark, awkward_dir):
    points_df = load_points(spark, awkward_dir)
    altered_df = points_df.selectExpr(
        "entity", "code", "yr", "if(yr >= 2024, 12345, cases) AS cases"
    )
    predictions_df, altered_predictions_df = (
        pooled.train_and_test(df).select("entity", "code", "predicted_cases")
        for df in (points_df, altered_df)
    )
    assert_rows_equal(predictions_df, altered_predictions_df.collect())
    assert all(0 <= row.predicted_cases < np.inf for row in predictions_df.collect())


@pytest.mark.parametrize("first_yr", [2019, 2018, 2010])
def test_pooled_model_handles_little_or_no_training_data(first_yr):
    predictions_df = pooled.train_and_test(
        make_points_df({"constant": [50] * (2025 - first_yr)}, first_yr)
    )
    assert_rows_equal(predictions_df.select("predicted_cases"), [(50.0,)])


def test_leaderboard_ranks_data_generating_model_first():
    series = {
        str(rate): 1000 * (1 + rate / 100) ** np.arange(25) for rate in range(5, 15)
    }
    ranking_df = leaderboard.rank_forecasters(
        make_points_df(series | {"short": {2021: 5, 2022: 6, 2024: 7}})
    )
    rows = {row.model: row for row in ranking_df.collect()}
    assert {name: row.n_series for name, row in rows.items()} == dict.fromkeys(
        leaderboard.FORECASTERS, 10
    )
    assert rows["growth"].n_best == 10
    forecasts = [
        fit_least_squares_line(np.arange(23), cases[:23].astype(int))(24)
        for cases in series.values()
    ]
    errors = np.abs(
        np.log1p(forecasts) - np.log1p([int(cases[24]) for cases in series.values()])
    )
    assert rows["line"].log_error == pytest.approx(errors.mean())


def test_leaderboard_scores_only_series_forecast_by_all_models(spark, data_dir):
    points_df = load_points(spark, data_dir)
    errors = {}
    actuals = {
        row[:2]: row.cases
        for row in points_df.filter("yr = 2024 AND cases >= 0").collect()
    }
    for row in run_all_forecasters(points_df.filter("yr <= 2022"), 2024).collect():
        if row[:2] in actuals:
            errors.setdefault(row[:2], {})[row.model] = abs(
                np.log1p(row.predicted_cases) - np.log1p(actuals[row[:2]])
            )
    names = list(leaderboard.FORECASTERS)
    error_matrix = np.array(
        [
            [by_model[name] for name in names]
            for by_model in errors.values()
            if len(by_model) == len(names)
        ]
    )
    wins = (
        error_matrix
        <= error_matrix.min(axis=1, keepdims=True) + leaderboard.TIE_TOLERANCE
    ).sum(axis=0)
    expected = zip(
        names,
        [len(error_matrix)] * len(names),
        error_matrix.mean(axis=0).tolist(),
        wins.tolist(),
    )
    assert_rows_equal(queries.forecaster_leaderboard(spark, data_dir), expected)


def test_ensemble_is_median_of_available_model_forecasts(spark, data_dir):
    forecasts = {}
    for row in run_all_forecasters(load_points(spark, data_dir), 2026).collect():
        forecasts.setdefault(row[:2], []).append(row.predicted_cases)
    expected = [
        (*key, len(values), float(np.median(values)), min(values), max(values))
        for key, values in forecasts.items()
    ]
    assert_rows_equal(queries.ensemble_forecast(spark, data_dir), expected, slack=1e-4)
    assert set(forecasts) == {
        key
        for key, points in points_by_series(data_dir).items()
        if points.shape[1] >= 2
    }


def test_ensemble_outperforms_linear_trend_on_holdout_year(spark, sample_dir):
    series, errors = points_by_series(sample_dir), []
    for row in forecast_by_consensus(
        load_points(spark, sample_dir).filter("yr <= 2022"), 2024
    ).collect():
        years, cases = series[row[:2]]
        if years[-1] == 2024 and cases[-1] >= 0:
            linear_forecast = max(
                fit_least_squares_line(years[years <= 2022], cases[years <= 2022])(
                    2024
                ),
                0,
            )
            errors.append(
                np.abs(
                    np.log1p([row.predicted_cases, linear_forecast])
                    - np.log1p(cases[-1])
                )
            )
    ensemble_error, linear_error = np.mean(errors, axis=0)
    assert ensemble_error < 0.7 * linear_error


def test_track_targets_classifies_progress_toward_reduction_target():
    latest_cases = {"met": 100, "on_track": 250, "too_slow": 400, "not_falling": 1000}
    series = {
        outlook: {2010: 1000, 2020: cases, 2021: -99}
        for outlook, cases in latest_cases.items()
    }
    results = collect_by_entity(
        track_targets(
            make_points_df(
                series | {"no base": {2011: 5, 2020: 1}, "no news": {2010: 5}}
            )
        )
    )
    assert {entity: row.outlook for entity, row in results.items()} == {
        outlook: outlook for outlook in latest_cases
    }
    assert 400 * (1 + results["too_slow"].needed_pct / 100) ** 10 == pytest.approx(100)
