"""Naive reference implementations of the library's models, for small datasets only."""

from collections import defaultdict

import numpy as np

from casecast.plans.shared_sql import POINTS_CTE
from tests.comparing import run_sql


def rows_by_series(query: str, data_dir: str) -> dict[tuple, list[tuple]]:
    """Run a query and group its rows by the first two columns, entity and code."""
    series = defaultdict(list)
    for entity, code, *values in run_sql(query, data_dir)[1]:
        series[entity, code].append(tuple(values))
    return dict(series)


def points_by_series(data_dir: str) -> dict[tuple, np.ndarray]:
    """Return the years and case counts of each series, ordered by year."""
    series = rows_by_series(
        f"WITH {POINTS_CTE} SELECT entity, code, yr, cases FROM points ORDER BY yr",
        data_dir,
    )
    return {key: np.array(points, dtype=float).T for key, points in series.items()}


def fit_least_squares_line(years, cases):
    """Return the least-squares line as a function of the year. The slope is zero if all years are equal."""
    mean_year = np.mean(years)
    slope = (
        np.polyfit(np.array(years) - mean_year, cases, 1)[0] if np.ptp(years) else 0.0
    )
    return lambda yr: np.mean(cases) + slope * (yr - mean_year)
