"""Helpers for order-insensitive row comparison with a floating-point tolerance."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from casecast.sources.dataset import TABLES, get_table_path


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{get_table_path(data_dir, table)}'"
            )
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        (math.isnan(value), 0.0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return non_floats, floats


def _values_match(actual, expected, slack: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=slack)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    slack: float = 1e-6,
) -> None:
    """Assert that the rows match in any order, counting duplicates. ``slack`` is the absolute float tolerance."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, slack)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def sum_plan_metric(df: DataFrame, node_name: str, metric: str) -> int:
    """Sum a metric over the physical plan nodes whose name starts with ``node_name``. Collect ``df`` first."""
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName().startswith(node_name):
            total += node.metrics().apply(metric).value()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total
