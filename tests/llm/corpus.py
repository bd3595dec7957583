"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.llm.tables import TABLES
from tests.building import make_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zü".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words. Texts with different seeds are very unlikely to share a word trigram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 6))) for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, source) rows."""
    full_rows = [
        (doc_id, text, "en", *(rest or ["web"]), text and len(text) or None)
        for doc_id, text, *rest in rows
    ]
    return make_df(full_rows, TABLES["documents"]).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns set to "own", using the given names plus names that collide with operators' internal columns."""
    return df.withColumns(
        {
            name: F.lit("own")
            for name in ("document", "_document", "_facts", "size", *names)
        }
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by the ``key`` column, asserting that it is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def run_sql_on_table(
    query: str, df: DataFrame, table: str = "documents"
) -> list[tuple]:
    """Register a DataFrame as a DuckDB table, run the query and return its rows."""
    with duckdb.connect() as connection:
        return connection.register(table, df.toArrow()).sql(query).fetchall()


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan requires Python workers on the executors."""
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
