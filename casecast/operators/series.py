"""Build yearly time series from raw reports.

A series is keyed by an exact match on (entity, code) and has at most one *point* per year, even when
reports are resent. Reports are deduplicated into points using map-side partial aggregation, so
per-series windows and arrays only ever hold points, never raw reports.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from casecast.schemas import SERIES_KEYS, SERIES_YEAR_KEYS


def not_null(*columns: str) -> Column:
    """Build a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the Parquet scan."""
    condition = F.col(columns[0]).isNotNull()
    return condition & not_null(*columns[1:]) if columns[1:] else condition


def series_window() -> WindowSpec:
    """Return a window partitioned by series."""
    return Window.partitionBy(*SERIES_KEYS)


def year_ordered_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending year."""
    return series_window().orderBy("yr")


def preceding_points_window() -> WindowSpec:
    """Return a window over all earlier points in the series, excluding the current row."""
    return year_ordered_window().rowsBetween(Window.unboundedPreceding, -1)


def get_latest_points(observations: DataFrame, arrival: str = "obs_id") -> DataFrame:
    """Return the latest non-null case count per series and year, according to the ``arrival`` column."""
    reports = observations.filter(not_null(*SERIES_YEAR_KEYS, "cases"))
    return reports.groupBy(*SERIES_YEAR_KEYS).agg(
        F.max_by("cases", arrival).alias("cases")
    )


def deduplicate_reports(observations: DataFrame) -> DataFrame:
    """Return the latest and first case counts per series and year, with the number of reports and distinct values.

    A later report with a null count never overwrites an earlier value.
    """
    arrival_order = F.when(F.col("cases").isNotNull(), F.col("obs_id"))
    return (
        observations.filter(not_null(*SERIES_YEAR_KEYS))
        .groupBy(*SERIES_YEAR_KEYS)
        .agg(
            F.max_by("cases", arrival_order).alias("cases"),
            F.min_by("cases", arrival_order).alias("first_cases"),
            F.count("*").alias("n_rows"),
            F.count_distinct("cases").alias("n_values"),
        )
    )


def with_position(points: DataFrame, at_least: int) -> DataFrame:
    """Add a 1-based ``position`` and ``n_points``, dropping series with fewer than ``at_least`` points."""
    full_window = year_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position_cols = {
        "position": F.row_number().over(year_ordered_window()),
        "n_points": F.count("*").over(full_window),
    }
    return points.withColumns(position_cols).filter(F.col("n_points") >= at_least)


def collect_series_points(points: DataFrame, at_least: int) -> DataFrame:
    """Collect each series into a ``points`` array sorted by year, dropping those with fewer than ``at_least`` points."""
    series = points.groupBy(*SERIES_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("yr", "cases"))).alias("points")
    )
    return series.filter(F.size("points") >= at_least)


def flag_digit_errors(
    points: DataFrame, factor: float = 5.0, min_abs_diff: int = 25
) -> DataFrame:
    """Add ``expected``, the rolling median over two years on either side, and the digit error flag ``is_slip``.

    A digit error is a count with an extra or missing digit. A count is flagged when it differs from ``expected`` by
    more than ``factor`` times and by at least ``min_abs_diff`` cases (to rule out noise in small counts), and is a spike
    or dip relative to both neighbours. The first and latest counts are therefore never flagged, since an error there
    is indistinguishable from an outbreak. Negative placeholders are treated as missing.
    """
    valid_cases_sql = "if(cases >= 0, double(cases), NULL)"
    cases = F.expr(valid_cases_sql)
    window_values = F.col("around")
    year_window = series_window().orderBy(F.col("yr").cast("long"))
    window_cols = {
        func_name: F.expr(f"{func_name}({valid_cases_sql}) IGNORE NULLS").over(
            year_window
        )
        for func_name in ("lag", "lead")
    }
    window_cols["around"] = F.sort_array(
        F.collect_list(cases).over(year_window.rangeBetween(-2, 2))
    )
    middle_values = [
        F.get(window_values, ((F.size(window_values) - offset) / 2).cast("int"))
        for offset in (0, 1)
    ]

    low = F.least(cases, "expected")
    high = F.greatest(cases, "expected")
    is_outlier = (
        (F.size(window_values) >= 3)
        & (high > factor * low)
        & (high - low >= min_abs_diff)
    )
    prev_cases = F.col("lag")
    next_cases = F.col("lead")
    ratio = factor**0.5
    is_spike_or_dip = (cases > ratio * prev_cases) & (cases > ratio * next_cases) | (
        ratio * cases < prev_cases
    ) & (ratio * cases < next_cases)
    return (
        points.withColumns(window_cols)
        .withColumn("expected", (middle_values[0] + middle_values[1]) / 2)
        .withColumn("is_slip", F.coalesce(is_outlier & is_spike_or_dip, F.lit(False)))
        .drop(*window_cols)
    )


def collect_weighted_points(
    points: DataFrame, downweight_errors: bool = True, before_yr: int | None = None
) -> DataFrame:
    """Collect each series into a ``points`` array, giving each case count a robust ``weight``.

    The weight is 1 by default. With ``downweight_errors``, a digit error's weight decreases with its squared distance
    from ``expected``, scaled for Poisson noise, and its count is shrunk towards ``expected`` by the same factor.
    ``n_slips`` counts the downweighted points, and ``n_unused`` the negative placeholders and points in or after
    ``before_yr``.
    """
    cases = F.col("cases")
    expected = F.col("expected")
    if before_yr is not None:
        points = points.withColumn("cases", F.when(F.col("yr") < before_yr, cases))
    is_downweighted = F.col("is_slip") & F.lit(downweight_errors)
    weight = F.when(
        is_downweighted, 1 / (1 + (F.sqrt(cases) - F.sqrt(expected)) ** 2)
    ).otherwise(1.0)
    adjusted_cases = expected + weight * (cases - expected)
    point = F.when(
        cases >= 0,
        F.struct("yr", adjusted_cases.alias("cases"), weight.alias("weight")),
    )
    return (
        flag_digit_errors(points)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sort_array(F.collect_list(point)).alias("points"),
            F.count(point).alias("n_points"),
            F.count_if(is_downweighted).alias("n_slips"),
            F.count_if(point.isNull()).alias("n_unused"),
        )
    )
