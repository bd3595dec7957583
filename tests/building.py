"""Helpers for building small test inputs."""

import json
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casecast.schemas import CASES_FIELD
from casecast.sources.topic import open_topic

POINT_SCHEMA = "entity string, code string, yr int, cases int"


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Build an Arrow table from rows of Python values and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from rows of Python values and a DDL schema."""
    return SparkSession.active().createDataFrame(make_arrow_table(rows, schema), schema)


def make_points_df(
    series: Mapping[str, Mapping[int, int] | Sequence[int]], first_yr: int = 2000
) -> DataFrame:
    """Build points with code ``X`` from counts keyed by year, or from consecutive counts starting at ``first_yr``."""
    rows = [
        (entity, "X", int(yr), int(cases))
        for entity, counts in series.items()
        for yr, cases in (
            counts.items()
            if isinstance(counts, Mapping)
            else enumerate(counts, first_yr)
        )
    ]
    return make_df(rows, POINT_SCHEMA)


def make_reports_df(rows: Iterable[Sequence]) -> DataFrame:
    """Build reports from (entity, code, year, count) rows, assigning ``obs_id`` in input order."""
    return make_df(
        [(obs_id, *row) for obs_id, row in enumerate(rows)],
        f"obs_id bigint, {POINT_SCHEMA}",
    )


def payload(entity, code, yr, cases) -> bytes:
    """Serialize a report as a JSON message in the producer's format."""
    return json.dumps(
        {"Entity": entity, "Code": code, "Year": yr, CASES_FIELD: cases}
    ).encode()


def publish_messages(topic: str, messages: Iterable[Sequence | bytes]) -> None:
    """Publish raw payloads or (entity, code, year, count) rows to a topic."""
    rows = [
        (message if isinstance(message, bytes) else payload(*message), None)
        for message in messages
    ]
    open_topic(SparkSession.active(), topic).publish(
        make_df(rows, "payload binary, origin string").coalesce(1)
    )


def collect_by_entity(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by entity. Expects one row per entity."""
    return {row.entity: row for row in df.collect()}


def write_csv(
    folder: str, name: str, *lines: str, header: str = "Entity,Code,Year,Cases"
) -> None:
    """Write a CSV file, creating the folder if needed."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    Path(folder, name).write_bytes("\n".join([header, *lines, ""]).encode())
