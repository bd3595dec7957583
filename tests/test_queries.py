"""Tests for each named query against its reference SQL and on empty tables."""

import pytest

from casecast.plans.catalog import QUERIES, get_reference_sql
from tests.comparing import assert_rows_equal, run_sql


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    expected_columns, expected_rows = run_sql(
        get_reference_sql(QUERIES[name]), data_dir
    )
    assert result_df.columns == expected_columns
    assert expected_rows
    assert_rows_equal(result_df, expected_rows, slack=1e-4)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
