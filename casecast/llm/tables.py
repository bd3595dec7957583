"""Schemas and a loader for the text tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from casecast.sources.dataset import get_table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a text table from Parquet with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(get_table_path(data_dir, table))
