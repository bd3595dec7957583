"""Deduplicate lines that occur in many documents, using an index built incrementally from batches.

The index is an LSM-style structure with a few levels of sorted runs of line hashes. Each run is a bucketed, sorted
Parquet table, so a batch can be merge-joined against it without shuffling the run. The first batch that contains a
line determines which document keeps it.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.llm.columns import (
    WHITESPACE,
    annotate,
    bind,
    document_key,
    split_lines,
    text_or_empty,
    remove_lines,
)
from casecast.operators.skew import join_lookup
from casecast.session import shuffle_partitions
from casecast.sources import files

# Line hashes are 128 bits wide, since 64-bit hashes would collide in a large corpus.
LINE_HASH_COLUMNS = ["high", "low"]
RUN_SCHEMA = "high bigint, low bigint, n_documents bigint, keeper bigint"
COMMIT_MARKER = "_COMMITTED"


def _line_key(line: Column) -> Column:
    """Lowercase only the ASCII letters in a line. ``lower`` is much faster, but would change non-ASCII letters too."""
    is_ascii = F.octet_length(line) == F.length(line)
    return F.when(is_ascii, F.lower(line)).otherwise(
        F.translate(line, ascii_uppercase, ascii_lowercase)
    )


def hash_lines(documents: DataFrame, min_length: int = 40) -> DataFrame:
    """Return ``document``, ``line_no`` and hash for each line of at least ``min_length`` code points after trimming."""

    def hash_key(key: Column) -> Column:
        return F.struct(
            F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low")
        )

    return (
        documents.select(document_key(), split_lines(text_or_empty()).alias("lines"))
        .select(
            "document",
            F.posexplode(
                F.transform("lines", lambda line: F.btrim(line, F.lit(WHITESPACE)))
            ).alias("line_no", "line"),
        )
        .filter(F.length("line") >= min_length)
        .select(
            "document", "line_no", bind(_line_key(F.col("line")), hash_key).alias("key")
        )
        .select("document", "line_no", "key.*")
    )


class SortedRun(NamedTuple):
    """A sorted run covering batches ``first`` (inclusive) to ``stop`` (exclusive)."""

    first: int
    stop: int
    level: int
    buckets: int
    location: str


class LineIndex:
    """An index that maps each line seen so far to its document count and the document that keeps it.

    All state is stored under ``location``, so a job can stop at any time and resume with the next batch. Only a single
    writer is supported, and each document must belong to one batch. Compaction merges ``runs_per_level`` runs into
    one run at the next level.
    """

    def __init__(self, spark: SparkSession, location: str, runs_per_level: int = 3):
        if runs_per_level < 2:
            raise ValueError("a level must hold at least two runs")
        self.spark = spark
        self.location = location.rstrip("/")
        self.runs_per_level = runs_per_level

    def runs(self) -> list[SortedRun]:
        """Return the active runs, oldest first. Other folders under ``location`` are obsolete and safe to delete."""
        markers = files.glob_descending(
            self.spark, f"{self.location}/run-*/{COMMIT_MARKER}"
        )
        folders = (marker.removesuffix(f"/{COMMIT_MARKER}") for marker in markers)
        committed = [
            SortedRun(*map(int, folder.rsplit("-", 5)[1:5]), folder)
            for folder in folders
        ]
        active_runs: list[SortedRun] = []
        for run in sorted(committed, key=lambda run: (run.first, -run.stop)):
            if not active_runs or run.first >= active_runs[-1].stop:
                active_runs.append(run)
        return active_runs

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Index a batch of ``hash_lines`` output. Batches are numbered from 0; already indexed batches are skipped.

        A new line is kept by the largest ``doc_id`` in the batch that contains it. Existing lines are only counted.
        """
        runs = self.runs()
        next_batch_id = runs[-1].stop if runs else 0
        if batch_id > next_batch_id:
            raise ValueError(f"batch {next_batch_id} must come before batch {batch_id}")
        if batch_id == next_batch_id:
            doc_id = F.col("document.doc_id")
            counts = lines.groupBy(*LINE_HASH_COLUMNS).agg(
                F.count_distinct(F.struct(doc_id)).alias("n_documents")
            )
            new_lines = lines.groupBy(*LINE_HASH_COLUMNS).agg(
                F.max(doc_id).cast("long").alias("keeper")
            )
            for run in runs:
                new_lines = new_lines.join(
                    self._read(run).hint("merge"), LINE_HASH_COLUMNS, "anti"
                )
            self._write(
                counts.join(new_lines, LINE_HASH_COLUMNS, "left"),
                batch_id,
                batch_id + 1,
                level=0,
            )
        self._compact()

    def entries(self) -> DataFrame:
        """Return one row per line, with its hash, ``n_documents`` and the ``doc_id`` of its ``keeper``."""
        return self._merge(self.runs())

    def _compact(self) -> None:
        while True:
            latest_runs = self.runs()[-self.runs_per_level :]
            if (
                len(latest_runs) < self.runs_per_level
                or latest_runs[0].level > latest_runs[-1].level
            ):
                return
            self._write(
                self._merge(latest_runs),
                latest_runs[0].first,
                latest_runs[-1].stop,
                latest_runs[-1].level + 1,
            )

    def _merge(self, runs: list[SortedRun]) -> DataFrame:
        """Merge runs with joins. Spark 4.1 would group a union of bucketed scans without co-locating the buckets."""
        if not runs:
            raise ValueError(f"no batch has been added to {self.location}")

        def merge_pair(newer: DataFrame, older: DataFrame) -> DataFrame:
            joined = newer.join(
                older.toDF(*LINE_HASH_COLUMNS, "n_older", "older_keeper").hint("merge"),
                LINE_HASH_COLUMNS,
                "full",
            )
            n_documents = F.zeroifnull("n_documents") + F.zeroifnull("n_older")
            return joined.select(
                *LINE_HASH_COLUMNS,
                n_documents.alias("n_documents"),
                F.nvl("older_keeper", "keeper").alias("keeper"),
            )

        return reduce(merge_pair, map(self._read, reversed(runs)))

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing only for catalog tables. Dropping an external table leaves its files in place.
        """
        name = f"casecast_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(self, entries: DataFrame, first: int, stop: int, level: int) -> None:
        n_buckets = next(
            (run.buckets for run in self.runs()), shuffle_partitions(self.spark)
        )
        location = (
            f"{self.location}/run-{first}-{stop}-{level}-{n_buckets}-{uuid.uuid4().hex}"
        )
        writer = (
            entries.repartition(n_buckets, *LINE_HASH_COLUMNS)
            .write.bucketBy(n_buckets, *LINE_HASH_COLUMNS)
            .sortBy(*LINE_HASH_COLUMNS)
        )
        with self._table_name() as name:
            writer.saveAsTable(
                name, format="parquet", path=files.qualify_path(self.spark, location)
            )
        files.create_marker_file(self.spark, f"{location}/{COMMIT_MARKER}")

    def _read(self, run: SortedRun) -> DataFrame:
        key = ", ".join(LINE_HASH_COLUMNS)
        location = run.location.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({RUN_SCHEMA}) USING parquet "
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)


def strip_lines(
    documents: DataFrame, lines: DataFrame, index: LineIndex, min_documents: int = 5
) -> DataFrame:
    """Remove lines indexed in at least ``min_documents`` documents from every document except their ``keeper``.

    ``lines`` is the documents' ``hash_lines`` output. Adds ``n_lines`` (before removal), ``n_dropped`` and
    ``kept_text``.
    """
    frequent = (
        index.entries()
        .filter(F.col("n_documents") >= min_documents)
        .select(*LINE_HASH_COLUMNS, "keeper")
    )
    duplicates = join_lookup(lines, frequent, LINE_HASH_COLUMNS).filter(
        ~F.col("document.doc_id").eqNullSafe(F.col("keeper"))
    )

    def build_output_columns(dropped: Column) -> dict[str, Column]:
        return {
            "n_lines": F.size(split_lines(text_or_empty())).cast("long"),
            "n_dropped": F.coalesce(F.array_size(dropped.line_numbers), F.lit(0)).cast(
                "long"
            ),
            "kept_text": remove_lines(text_or_empty(), dropped.line_numbers),
        }

    dropped_lines = duplicates.groupBy("document").agg(
        F.collect_set("line_no").alias("line_numbers")
    )
    return annotate(documents, dropped_lines, build_output_columns)


def deduplicate_lines(
    documents: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    n_batches: int = 4,
) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines``, ``n_dropped`` and the deduplicated ``kept_text``.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least ``min_length`` code
    points that occurs under ``min_documents`` or more ids is kept only for the largest id, which retains all its
    occurrences. The corpus is added to a new index in ``n_batches`` descending id ranges. Batching does not affect the
    result, since lines are removed only once the counts are complete.

    A null or empty text is one empty line. Rows with the same id count once, and each gets its own result. Null is
    the smallest id. Texts and lines may have any length. Other columns pass through, except those with the same name
    as an output column, which are overwritten. Empty input produces empty output.
    """
    spark = documents.sparkSession
    lines = files.materialize(hash_lines(documents, min_length), "lines")
    doc_id = F.col("document.doc_id")
    quantiles = [(n_batches - batch_id) / n_batches for batch_id in range(n_batches)]
    upper_bounds = lines.agg(F.percentile_approx(doc_id, quantiles)).first()[0] or [
        None
    ]

    index = LineIndex(spark, files.create_scratch_folder(spark, "line-index"))
    for batch_id, (upper_bound, lower_bound) in enumerate(
        zip(upper_bounds, [*upper_bounds[1:], None])
    ):
        in_range = doc_id <= F.lit(upper_bound)
        in_batch = (
            in_range | doc_id.isNull()
            if lower_bound is None
            else in_range & (doc_id > lower_bound)
        )
        index.add(batch_id, lines.filter(in_batch))
    return strip_lines(documents, lines, index, min_documents)
