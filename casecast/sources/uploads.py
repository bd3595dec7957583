"""Read and restore uploaded CSV files: a header, then one record of entity, code, year and count per line.

Fields are read by position and may be double-quoted, with embedded quotes escaped by doubling. A line is a
valid record only if it has exactly four fields.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casecast.functions.numbers import whole_number
from casecast.schemas import (
    CASES_FIELD,
    CODE_FIELD,
    ENTITY_FIELD,
    RECORD_FIELDS,
    YEAR_FIELD,
)
from casecast.sources.files import materialize
from casecast.sources.topic import WATCH_OPTIONS

HEADER_PREFIX = f"{ENTITY_FIELD},{CODE_FIELD},{YEAR_FIELD},"
HEADER = HEADER_PREFIX + CASES_FIELD
LINE_SCHEMA = ", ".join(
    f"`{name}` string" for name in [*RECORD_FIELDS.values(), "malformed_line"]
)
CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "columnNameOfCorruptRecord": "malformed_line",
    # The parser must read every column to validate the field count.
    "columnPruning": "false",
}
LINES_PER_PART = 100_000

# Matches four fields with no quotes, which is always a well-formed record.
PLAIN_RECORD_PATTERN = r'^[^",]*+(?:,[^",]*+){3}\z'

# File systems limit a name to 255 bytes, so long upload names are split across nested folders.
CHARS_PER_FOLDER = 200


def _typed_fields() -> list[Column]:
    entity, code, yr, cases = (F.col(f"`{field}`") for field in RECORD_FIELDS.values())
    values = (entity, code, whole_number(yr), whole_number(cases))
    return [
        value.alias(name) for name, value in zip(RECORD_FIELDS, values, strict=True)
    ]


def _part_folders(lines: DataFrame) -> dict[str, Column]:
    """Build the nested ``<name chunk>.<part>`` partition columns. The name is URL-encoded, with ``~`` for ``%``."""
    name = F.translate(
        F.replace(F.url_encode("file_name"), F.lit("*"), F.lit("%2A")), "%", "~"
    )
    max_length = (
        lines.select("file_name").distinct().agg(F.max(F.length(name))).first()[0] or 1
    )
    return {
        f"upload{level or ''}": F.concat_ws(
            ".", name.substr(level * CHARS_PER_FOLDER + 1, CHARS_PER_FOLDER), "part"
        )
        for level in range(math.ceil(max_length / CHARS_PER_FOLDER))
    }


def _upload_name() -> Column:
    """Return the input file name, or the original upload name if the file is a restored part."""
    path = F.col("_metadata.file_path")
    name_chunks = F.regexp_extract_all(
        path, F.lit(r"/upload[0-9]*=([^/]*)\.[0-9]+(?=/)"), 1
    )
    restored_name = F.translate(F.concat_ws("", name_chunks), "~", "%")
    file_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return F.url_decode(
        F.when(path.contains("/upload="), restored_name).otherwise(file_name)
    )


def _select_valid_records(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("malformed_line").isNull()).select(
        _upload_name().alias("file_name"), *_typed_fields()
    )


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read all valid records under a folder as ``file_name``, ``entity``, ``code``, ``yr`` and ``cases``."""
    reader = spark.read.schema(LINE_SCHEMA).options(
        header=True, recursiveFileLookup=True, **CSV_OPTIONS
    )
    return _select_valid_records(reader.csv(folder))


def read_uploads_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the valid records from files arriving under a folder."""
    reader = spark.readStream.schema(LINE_SCHEMA).options(
        header=True, **WATCH_OPTIONS, **CSV_OPTIONS
    )
    return _select_valid_records(reader.csv(folder))


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``line_text`` under a folder with its file, input split and a ``counter`` increasing per split."""
    lines = spark.read.text(folder, recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        _upload_name().alias("file_name"),
        F.monotonically_increasing_id().alias("counter"),
        F.col("value").alias("line_text"),
    )
    return materialize(lines, "lines")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all raw lines under a folder as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are read in splits. Each task numbers its own lines, and those numbers are then offset by the
    line count of the preceding splits.
    """
    lines = scan_lines(spark, folder)
    split_keys = ["file_path", "file_block_start"]
    last_line_no = F.sum(F.count("*")).over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    split_offsets = lines.groupBy(split_keys).agg(
        (last_line_no - F.max("counter")).alias("shift")
    )
    line_no = (F.col("counter") + F.col("shift")).alias("line_no")
    return lines.join(split_offsets, split_keys).select(
        "file_name", line_no, "line_text"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered lines, adding the typed fields and a ``kind`` column: header, empty, malformed or record.

    The noncharacter U+FFFF is replaced with U+FFFD. Otherwise ``from_csv`` would end the line there and carry
    the remainder into the next row.
    """
    text = F.replace("line_text", F.lit("\uffff"), F.lit("\ufffd"))
    kind = (
        F.when(F.col("line_no") == 1, "header")
        .when(F.col("line_text") == "", "empty")
        .when(F.col("malformed_line").isNotNull(), "malformed")
        .otherwise("record")
    )
    parsed = lines.select(
        "*", F.inline(F.array(F.from_csv(text, LINE_SCHEMA, CSV_OPTIONS)))
    )
    return parsed.select(*lines.columns, kind.alias("kind"), *_typed_fields())


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``parse_lines`` classifies as malformed. Unquoted four-field lines skip parsing."""
    candidates = lines.filter(~F.col("line_text").rlike(PLAIN_RECORD_PATTERN))
    return (
        parse_lines(candidates)
        .filter(F.col("kind") == "malformed")
        .select(lines.columns)
    )


def _with_part_number(lines: DataFrame, lines_per_part: int) -> DataFrame:
    return lines.filter(F.col("line_no") >= 1).withColumn(
        "part", F.floor(F.col("line_no") / lines_per_part)
    )


def restore_uploads(
    lines: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write archived lines back as CSV files under a new folder, partitioned by the ``partition_by`` columns.

    Large uploads are split into parts to spread the write across tasks. A part gets the default header if it has
    none, or has a blank one that the CSV reader would skip.
    """
    upload_cols = _part_folders(lines)
    partition_cols = [*partition_by, *upload_cols]
    text = F.col("line_text")
    text_with_header = (
        F.when(
            F.col("line_no") == 1, F.when(text.contains(","), text).otherwise(HEADER)
        )
        .when(
            F.row_number().over(Window.partitionBy(partition_cols).orderBy("line_no"))
            > 1,
            text,
        )
        .otherwise(F.concat(F.lit(f"{HEADER}\n"), text))
    )
    output = _with_part_number(lines, lines_per_part).withColumns(upload_cols)
    output.select(
        *partition_cols, text_with_header.alias("line_text")
    ).write.partitionBy(partition_cols).text(folder)


def restore_uploads_with_headers(
    lines: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Like ``restore_uploads``, but start each part with its upload's header, or an empty line if there is none."""
    partition_cols = _part_folders(lines)
    parts = _with_part_number(lines, lines_per_part)
    header = F.max(
        F.when(F.col("line_no") == 1, F.col("line_text")).otherwise("")
    ).alias("line_text")
    headers = parts.groupBy("file_name").agg(
        header, F.collect_set("part").alias("parts")
    )
    part_headers = headers.select(
        "file_name",
        F.lit(1).alias("line_no"),
        "line_text",
        F.explode("parts").alias("part"),
    )
    output = (
        parts.filter(F.col("line_no") > 1)
        .unionByName(part_headers)
        .withColumns(partition_cols)
    )
    sorted_output = output.repartition(*partition_cols).sortWithinPartitions(
        *partition_cols, "line_no"
    )
    sorted_output.select(*partition_cols, "line_text").write.partitionBy(
        *partition_cols
    ).text(folder)
