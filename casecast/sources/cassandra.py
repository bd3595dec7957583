"""Forecasts and history in Cassandra, at ``cassandra://host:port[,host:port]/keyspace/table[?option=value]``.

This needs the Spark Cassandra Connector on the class path. It reads by token range and writes from every task, and
the options after the question mark go to it unchanged. Only ``dry_run=<folder>`` is ours: with it, a write leaves
in that folder the batches that it would have sent, and needs neither connector nor server.
"""

import logging
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.schemas import RECORD_FIELDS, SERIES_KEYS

log = logging.getLogger(__name__)

PREFIX = "cassandra://"
FORMAT = "org.apache.spark.sql.cassandra"
BATCH_ROWS_OPTION = "spark.cassandra.output.batch.size.rows"
BATCH_ROWS = 20


def connector_options(location: str) -> dict[str, str]:
    """Parse a Cassandra URL into connector options."""
    url = urlsplit(location)
    path_parts = url.path.split("/")[1:]
    if not (
        location.startswith(PREFIX)
        and url.netloc
        and len(path_parts) == 2
        and all(path_parts)
    ):
        raise ValueError(
            f"expected {PREFIX}host:port/keyspace/table, not {location.partition('?')[0]}"
        )
    base_options = {
        "spark.cassandra.connection.host": url.netloc,
        "keyspace": path_parts[0],
        "table": path_parts[1],
    }
    return base_options | dict(parse_qsl(url.query))


def read_forecasts(spark: SparkSession, location: str) -> DataFrame:
    """Read forecasts from a table with ``entity``, ``code``, ``year`` and ``predicted_cases`` columns."""
    raw_df = spark.read.load(format=FORMAT, **connector_options(location))
    return raw_df.select(
        *SERIES_KEYS,
        F.col("year").cast("int").alias("yr"),
        F.col("predicted_cases").cast("double"),
    )


def write_forecasts(forecasts: DataFrame, location: str) -> None:
    """Upsert forecasts in small batches, matching columns by name. A failed write is safe to retry."""
    df = forecasts.select(*SERIES_KEYS, F.col("yr").alias("year"), "predicted_cases")
    options = {BATCH_ROWS_OPTION: str(BATCH_ROWS)} | connector_options(location)
    try:
        if "dry_run" in options:
            batch_no = F.call_function(
                "div",
                F.monotonically_increasing_id(),
                F.lit(int(options[BATCH_ROWS_OPTION])),
            )
            df.withColumn("batch_no", batch_no).write.parquet(
                options["dry_run"], mode="append"
            )
        else:
            df.write.save(format=FORMAT, mode="append", **options)
    except Exception:
        log.error(
            "the write to %s.%s failed; some rows may have arrived",
            options["keyspace"],
            options["table"],
        )
        raise


def read_history(spark: SparkSession, location: str) -> DataFrame:
    """Read case history from a table that uses the CSV upload column names, returning case counts as strings."""
    raw_df = spark.read.load(format=FORMAT, **connector_options(location))
    records = raw_df.select(
        *(F.col(f"`{field}`").alias(column) for column, field in RECORD_FIELDS.items())
    )
    cases = F.col("cases")
    if dict(records.dtypes)["cases"] in ("float", "double"):
        # Cast to decimal first to avoid scientific notation, which the dashboard's cleaning step misparses.
        cases = cases.try_cast("decimal(38, 6)")
    return records.select(
        *SERIES_KEYS, F.col("yr").cast("int"), cases.cast("string").alias("cases")
    )
