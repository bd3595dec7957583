"""Registry of named queries, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from casecast.plans import (
    analysis,
    dashboard,
    estimates,
    ingest,
    models,
    quality,
    regions,
    runs,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        ingest,
        quality,
        trends,
        models,
        runs,
        dashboard,
        analysis,
        regions,
        estimates,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference statement ``<NAME>_SQL`` from the query's module, or None if undefined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
