"""Edge-case tests for column expressions."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casecast.functions import numbers, places
from casecast.functions.regression import fit_line, fit_line_from_summaries
from casecast.functions.student_t import (
    EXACT_DEGREES,
    critical_value,
    exact_critical_value,
)
from tests.building import make_df
from tests.comparing import assert_rows_equal


def assert_maps(column_fn, input_type: str, expected: dict) -> None:
    input_df = make_df([(value,) for value in expected], f"value {input_type}")
    assert_rows_equal(
        input_df.select("value", column_fn(F.col("value"))), expected.items()
    )


def test_integer_parsing():
    valid_cases = {
        "12": 12,
        "-99": -99,
        "+7": 7,
        "1,234": 1234,
        "123.0": 123,
        "-2147483648": -(2**31),
    }
    invalid_cases = dict.fromkeys(
        ["12.5", "1.00", "2001*", " 5", "5\n", "1e3", "2147483648", "", ".0", None]
    )
    assert_maps(numbers.whole_number, "string", valid_cases | invalid_cases)


def test_decimal_parsing():
    valid_cases = {
        "1,234": 1234.0,
        "-1.5e2": -150.0,
        ".5": 0.5,
        "5.": 5.0,
        "40,000,000,010": 40_000_000_010.0,
    }
    invalid_cases = dict.fromkeys(
        ["NaN", "Infinity", "1e999", "12d", "0x10", "", "1.2.3", None]
    )
    assert_maps(numbers.decimal_number, "string", valid_cases | invalid_cases)


def test_scrubbed_count_parses_only_digits_and_dots():
    expected = {
        "1,234": 1234.0,
        "-5": 5.0,
        "1.5e+16": 1.516,
        "est. 12": 0.12,
        "nan": 0.0,
        "": 0.0,
        None: 0.0,
    }
    assert_maps(
        numbers.scrubbed_count,
        "string",
        expected | {"1.2.3": None, ".": None, "٤٢": 0.0},
    )


def test_non_finite_values():
    assert_maps(
        numbers.finite_or_zero,
        "double",
        {math.nan: 0.0, -math.inf: 0.0, None: 0.0, -2.5: -2.5},
    )
    assert_maps(
        numbers.at_least_zero,
        "double",
        {math.nan: math.nan, None: None, -2.5: 0.0, 3.0: 3.0},
    )


def test_percent_change():
    expected = [
        (15.0, 10.0, 50.0),
        (5.0, 0.0, 0.0),
        (None, 0.0, None),
        (5.0, None, None),
    ]
    input_df = make_df([row[:2] for row in expected], "new double, old double")
    assert_rows_equal(
        input_df.select("*", numbers.percent_change(F.col("new"), F.col("old"))),
        expected,
    )


def test_display_text_matches_python_formatting():
    values = [0.25, 2.5, 3.5, -12.35, 100.05, 1234.55, 1234567.5, -0.04, 1e15]
    assert_maps(
        numbers.thousands_text, "double", {value: f"{value:,.0f}" for value in values}
    )
    assert_maps(
        numbers.percent_text, "double", {value: f"{value:.1f}%" for value in values}
    )


def test_country_code_cleaning_and_normalization():
    missing_codes = dict.fromkeys(['"NaN"', "nan", "", '""', None])
    assert_maps(
        places.clean_code,
        "string",
        missing_codes | {'"NAB"': "NAB", " x ": " x ", "NAN": "NAN"},
    )
    assert_maps(
        places.country_code,
        "string",
        missing_codes | {' "usa"\t': "USA", "AGG_ALL": None, "ÉTÉ": None},
    )


def test_is_aggregate_matches_substrings():
    expected = {
        "Subregion": True,
        "x (wb)": True,
        "Dalewbury": True,
        "All Territories": False,
    }
    assert_maps(places.is_aggregate, "string", expected)


def test_name_normalization():
    assert_maps(
        places.folded_name,
        "string",
        {"\tCAFE\N{COMBINING ACUTE ACCENT} ": "café", "МИР": "мир", None: None},
    )


def test_critical_values_match_published_tables():
    published = {
        1: 12.7062047,
        2: 4.3026527,
        3: 3.1824463,
        10: 2.2281389,
        33: 2.0345153,
        120: 1.9799304,
    }
    assert_maps(
        lambda dof: critical_value(0.95, dof),
        "bigint",
        published | {10**12: 1.959964, 0: None},
    )


def test_series_expansion_matches_exact_critical_value_at_cutoff(spark):
    approximation = (
        spark.range(1).select(critical_value(0.95, F.lit(EXACT_DEGREES + 1))).first()[0]
    )
    assert approximation == pytest.approx(
        exact_critical_value(0.95, EXACT_DEGREES + 1), abs=1e-9
    )


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1990, 1994), st.integers(-(2**31), 2**31 - 1)),
        min_size=1,
        max_size=30,
    )
)
def test_linear_fit_on_raw_rows_matches_fit_on_yearly_summaries(rows):
    years, cases = np.array(rows, dtype=float).T
    slope = np.polyfit(years - 1990, cases, 1)[0] if np.ptp(years) else 0.0
    expected = [(slope, cases.mean() - slope * years.mean())]
    reports_df = make_df(rows, "yr int, cases int")
    summaries_df = reports_df.groupBy("yr").agg(
        F.count("*").alias("n_cases"), F.avg("cases").alias("mean_cases")
    )
    assert_rows_equal(reports_df.agg(fit_line()).first(), expected, slack=0.01)
    assert_rows_equal(
        summaries_df.agg(
            fit_line_from_summaries(F.collect_list(F.struct("*")))
        ).first(),
        expected,
        slack=0.01,
    )
