"""Reader for uploaded CSV files with a header row and an arbitrary schema.

Spark's CSV reader applies one schema to all files in a scan, so this module parses each file using its own header.
Fields may be double-quoted, with embedded quotes escaped by doubling; an unclosed quote runs to the end of the line.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.functions.numbers import whole_number
from casecast.operators.skew import join_lookup
from casecast.sources.messages import NUMBER_FIELDS
from casecast.sources.uploads import scan_lines

QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'
FIELD_PATTERN = rf",((?:{QUOTED_FIELD_PATTERN})?[^,]*+)"


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, f"^{QUOTED_FIELD_PATTERN}", "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1),
        unquote,
    )


def _to_json_message(column_names: Column, fields: Column) -> Column:
    """Serialize the fields as a JSON object. Duplicate column names keep the first value; empty fields become null."""

    def to_map_entry(name: Column) -> Column:
        field = F.element_at(fields, F.array_position(column_names, name).cast("int"))
        typed_value = F.when(
            name.isin(*NUMBER_FIELDS), whole_number(field).cast("variant")
        )
        return F.struct(name, typed_value.when(field != "", field.cast("variant")))

    return F.to_json(
        F.map_from_entries(F.transform(F.array_distinct(column_names), to_map_entry))
    )


def read_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per non-empty data line, with ``file_name`` and either ``message`` or ``rejected_text``.

    A line is rejected unless its field count matches the header's. A file whose first line is empty has no header.
    """
    lines = scan_lines(spark, folder)
    first_lines = (
        lines.filter(F.col("file_block_start") == 0)
        .groupBy("file_path")
        .agg(
            F.min("counter").alias("header_at"),
            F.min_by("line_text", "counter").alias("header"),
        )
    )
    header = F.regexp_replace("header", "^\N{BYTE ORDER MARK}", "")
    headers = first_lines.select(
        "file_path",
        "header_at",
        F.when(header != "", split_fields(header)).alias("names"),
    )
    text = F.col("line_text")
    column_names = F.col("names")
    fields = F.col("fields")
    field_count_matches = F.array_size(column_names).eqNullSafe(F.size(fields))
    message = F.when(field_count_matches, _to_json_message(column_names, fields)).alias(
        "message"
    )
    return (
        join_lookup(lines.filter(text != ""), headers, ["file_path"])
        .filter(F.col("counter") != F.col("header_at"))
        # explode acts as an optimizer barrier, so the line is split once rather than once per column.
        .withColumn("fields", F.explode(F.array(split_fields(text))))
        .select(
            "file_name",
            message,
            F.when(~field_count_matches, text).alias("rejected_text"),
        )
    )
