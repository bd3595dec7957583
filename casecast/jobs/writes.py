"""Apply a write log to the forecast table."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecast.operators.revisions import get_latest_writes
from casecast.operators.series import not_null
from casecast.schemas import SERIES_YEAR_KEYS
from casecast.sources.files import materialize
from casecast.sources.stores import forecast_table, rejects_table

log = logging.getLogger(__name__)


def _write_and_log_rejects(rejected_df: DataFrame, path: str) -> None:
    """Store rejected writes and log their count, using the stored output to avoid rescanning the write log."""
    table = rejects_table(rejected_df.sparkSession, path)
    label = uuid.uuid4().hex
    table.upsert(rejected_df.distinct(), label)
    log.warning(
        "%d writes lack a part of their key; they are listed in %s",
        table.written(label).count(),
        path,
    )


def apply_writes(
    writes_df: DataFrame,
    forecasts_path: str,
    rejects_path: str,
    label: str | None = None,
) -> None:
    """Upsert the latest write per key, and route writes with an incomplete key to the table at ``rejects_path``.

    The operation is idempotent and independent of input order. If a table write fails, the exception
    propagates and the forecast table is left unchanged.
    """
    rejected_df = writes_df.filter(~not_null(*SERIES_YEAR_KEYS))
    if not rejected_df.isEmpty():
        _write_and_log_rejects(rejected_df, rejects_path)
    forecast_table(writes_df.sparkSession, forecasts_path).upsert(
        get_latest_writes(writes_df), label
    )


def label_upsert_outcomes(
    before_df: DataFrame, upserts_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Return the post-upsert forecasts with an ``outcome`` per key: inserted, updated or kept.

    Only the keys in ``upserts_df`` are looked up. Their outcomes are materialized so that Spark has size statistics
    and can broadcast them when small, avoiding a shuffle of the forecast table.
    """
    join_keys = list(SERIES_YEAR_KEYS)
    updated_df = before_df.join(upserts_df, join_keys, "semi").select(
        *join_keys, F.lit("updated").alias("outcome")
    )
    outcomes_df = materialize(
        upserts_df.select(join_keys)
        .join(updated_df, join_keys, "left")
        .fillna({"outcome": "inserted"}),
        "outcomes",
    )
    return (
        after_df.select(*join_keys, "predicted_cases")
        .join(outcomes_df, join_keys, "left")
        .fillna({"outcome": "kept"})
    )
