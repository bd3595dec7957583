"""Access to the standard tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from casecast import schemas

TABLES = {
    "csv_lines": schemas.CSV_LINES,
    "topic_messages": schemas.TOPIC_MESSAGES,
    "observations": schemas.OBSERVATIONS,
    "case_history": schemas.CASE_HISTORY,
    "stored_forecasts": schemas.STORED_FORECASTS,
    "forecast_writes": schemas.FORECAST_WRITES,
    "view_requests": schemas.VIEW_REQUESTS,
    "region_members": schemas.REGION_MEMBERS,
    "region_cases": schemas.REGION_CASES,
    "populations": schemas.POPULATIONS,
}


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of a standard table."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(get_table_path(data_dir, table))
