"""Versioned Parquet tables with atomic writes.

Each write goes to a new version folder and is committed by creating a marker file in it. Nothing is
overwritten or deleted, so a failed write leaves the table unchanged, and a DataFrame stays pinned to
the version it was read from. Any number of concurrent readers is supported; if two writes overlap, the
second to finish fails.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casecast.sources import files

log = logging.getLogger(__name__)

MARKER = "_COMMITTED"
SNAPSHOT = "snapshot"
ADDITION = "addition"

# Keyed table files are sorted by the key's hash bucket so that key lookups can skip unrelated Parquet pages.
BUCKET = "key_bucket"
N_BUCKETS = 1 << 14
ROWS_PER_PAGE = 1000

# If the upserts are at most this size on disk, broadcast their keys to avoid shuffling the snapshot.
MAX_BROADCAST_BYTES = 32 << 20


class ConcurrentWriteError(RuntimeError):
    """Another write committed while this one was in progress. This write was not committed and can be retried."""


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]


def _state_id_after(folder: str) -> str:
    return _basename(folder).replace("-", "_")


class VersionLog:
    """A table's version history, stored as ``v<number>-<kind>-<label>`` folders under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def _newest_first(self, label: str = "*") -> Iterator[str]:
        return files.glob_descending(self.spark, f"{self.location}/v[0-9]*-*-{label}")

    def _is_committed(self, folder: str) -> bool:
        return files.exists(self.spark, f"{folder}/{MARKER}")

    def exist(self) -> bool:
        """Return whether any version folder exists, committed or not."""
        return any(self._newest_first())

    def find(self, label: str) -> str | None:
        """Return the folder of the latest committed write with this label, or None."""
        return next(filter(self._is_committed, self._newest_first(label)), None)

    def include(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return self.find(label) is not None

    def current(self) -> list[str]:
        """Return the committed folders of the latest snapshot and subsequent additions, oldest first."""
        folders = []
        for folder in filter(self._is_committed, self._newest_first()):
            folders.append(folder)
            if _basename(folder).split("-")[1] == SNAPSHOT:
                break
        return folders[::-1]

    def superseded(self) -> list[str]:
        """Return the folders that precede the current ones, oldest first. Only readers of older versions need them."""
        current = self.current()
        return [
            folder for folder in self._newest_first() if current and folder < current[0]
        ][::-1]

    @contextmanager
    def writing(self, kind: str, label: str | None = None) -> Iterator[str]:
        """Yield a new version folder to write to, and commit it if the block exits without an error."""
        base_versions = self.current()
        latest = next(self._newest_first(), None)
        if not latest and any(
            files.glob_descending(self.spark, f"{self.location}/[^._]*")
        ):
            raise ValueError(
                f"{self.location} holds other files, which a table made there would hide"
            )
        next_version = int(_basename(latest).split("-")[0][1:]) + 1 if latest else 1
        folder = (
            f"{self.location}/v{next_version:010d}-{kind}-{label or uuid.uuid4().hex}"
        )
        try:
            yield folder
            if self.current() != base_versions:
                raise ConcurrentWriteError(
                    f"{self.location} was written by another job meanwhile"
                )
        except BaseException:
            log.error(
                "the write to %s did not finish; the table stays as it was", folder
            )
            raise
        files.create_marker_file(self.spark, f"{folder}/{MARKER}")


class Table:
    """A table that supports atomic appends and full overwrites.

    Columns are matched by name; those missing from the input are filled with null.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.versions = VersionLog(spark, location)

    def _files(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        # Without this option, partition discovery fails when reading from multiple root folders.
        return (
            self.spark.read.schema(schema)
            .option("ignoreInvalidPartitionPaths", True)
            .parquet(*folders)
        )

    def _scan(self, *folders: str) -> DataFrame:
        return self._files(folders, self.schema).select(self.schema.names)

    def _write(self, df: DataFrame, folder: str) -> None:
        df.to(self.schema).write.parquet(folder, partitionBy=self.partition_by or None)

    def read(self) -> DataFrame:
        """Read the current version of the table. The result is empty if nothing has been committed."""
        return self._scan(*self.versions.current())

    def written(self, label: str) -> DataFrame:
        """Read only the rows from the write with this label."""
        folder = self.versions.find(label)
        if folder is None:
            raise KeyError(
                f"{self.versions.location} has no write with the label {label}"
            )
        return self._scan(folder)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        with self.versions.writing(SNAPSHOT, label) as folder:
            self._write(df, folder)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``. With a label, a retry can call ``versions.include`` to check if it is already committed."""
        with self.versions.writing(ADDITION, label) as folder:
            self._write(df, folder)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, using null-safe key equality.

    For each key, the row with the greatest ``precedence`` column values is kept, with ties broken by
    the latest write. An upsert writes only its own rows and reads deduplicate by key, so frequent
    small upserts do not rewrite a large table. Every ``compact_after`` upserts, the table is compacted
    into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        compact_after: int = 16,
    ):
        super().__init__(spark, location, schema, partition_by)
        self.key = list(key)
        self.precedence = list(precedence)
        self.compact_after = compact_after

    def bucket(self) -> Column:
        """Return the hash bucket of a row's key."""
        key_columns = (
            F.col(name).cast(self.schema[name].dataType) for name in self.key
        )
        return (
            F.pmod(F.xxhash64(*key_columns), F.lit(N_BUCKETS)).cast("int").alias(BUCKET)
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        sorted_df = (
            df.to(self.schema)
            .select("*", self.bucket())
            .sortWithinPartitions(*self.partition_by, BUCKET)
        )
        writer = sorted_df.write.option("parquet.page.row.count.limit", ROWS_PER_PAGE)
        writer.parquet(folder, partitionBy=self.partition_by or None)

    def _in_buckets_of(self, keys: DataFrame) -> Column:
        """Build a scan predicate for the buckets of ``keys``. It matches all rows if there are too many buckets."""
        buckets = [
            str(row[0]) for row in keys.select(self.bucket()).distinct().collect()
        ] or ["-1"]
        if len(buckets) > N_BUCKETS // 8:
            return F.lit(True)
        return F.expr(f"{BUCKET} IN ({', '.join(buckets)})") | F.isnull(BUCKET)

    def _with_keys(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return df.join(
            keys.select(F.struct(*self.key).alias("wanted")),
            F.struct(*self.key) == F.col("wanted"),
            how,
        )

    def _winners(self, candidates: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self.key]
        latest_row = F.max_by(
            F.struct(*value_columns), F.struct(*self.precedence, "version")
        )
        return (
            candidates.groupBy(self.key)
            .agg(latest_row.alias("winner"))
            .select(*self.key, "winner.*")
        )

    def _under_upserts(self, snapshot: DataFrame) -> DataFrame:
        """Prepare the snapshot for matching against upserts. Subclasses can override this to normalize keys."""
        return snapshot

    def _merged(self, scan_filter: Column, keys: DataFrame | None = None) -> DataFrame:
        def scan(folders: Sequence[str], version: Column) -> DataFrame:
            raw_df = self._files(
                folders, StructType(self.schema.fields[:]).add(BUCKET, "integer")
            ).filter(scan_filter)
            versioned_df = raw_df.select(
                *self.schema.names, version.cast("long").alias("version")
            )
            return (
                versioned_df
                if keys is None
                else self._with_keys(versioned_df, keys, "semi")
            )

        folders = self.versions.current()
        snapshot = scan(folders[:1], F.lit(0))
        if len(folders) < 2:
            return snapshot.drop("version")
        snapshot = self._under_upserts(snapshot)
        upserts = scan(
            folders[1:], F.regexp_extract("_metadata.file_path", r".*/v([0-9]+)-", 1)
        )
        can_broadcast = (
            sum(files.total_bytes(self.spark, folder) for folder in folders[1:])
            <= MAX_BROADCAST_BYTES
        )
        if keys is not None or self.precedence and not can_broadcast:
            return self._winners(snapshot.union(upserts)).select(self.schema.names)
        upsert_keys = F.broadcast(upserts) if can_broadcast else upserts
        candidates = (
            upserts.union(self._with_keys(snapshot, upsert_keys, "semi"))
            if self.precedence
            else upserts
        )
        return (
            self._with_keys(snapshot, upsert_keys, "anti")
            .drop("version")
            .unionByName(self._winners(candidates))
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current row for each key. If ``keys`` is given, read only those, skipping unrelated pages."""
        return self._merged(
            F.lit(True) if keys is None else self._in_buckets_of(keys), keys
        )

    def state(self) -> str:
        """Return an ID for the current table state that can be used as a write label."""
        return _state_id_after(self.versions.current()[-1])

    def changed_buckets(self, is_known: Callable[[str], bool]) -> DataFrame | None:
        """Read all rows in the buckets modified since the latest known ``state``, possibly plus other whole buckets.

        Return None if no state since the latest snapshot is known.
        """
        folders = self.versions.current()
        new_folders = list(
            takewhile(
                lambda folder: not is_known(_state_id_after(folder)), reversed(folders)
            )
        )
        return (
            None
            if len(new_folders) == len(folders)
            else self._merged(self._in_buckets_of(self._scan(*new_folders)))
        )

    def upsert(
        self,
        df: DataFrame,
        label: str | None = None,
        before_commit: Callable[[], None] | None = None,
    ) -> None:
        """Upsert the rows of ``df``, which must have unique keys.

        ``before_commit`` runs after the files are written but before they are committed; raising an
        exception from it aborts the upsert.
        """
        missing_columns = set(self.key) - set(df.columns)
        if missing_columns:
            raise ValueError(f"rows lack the key columns {sorted(missing_columns)}")
        with self.versions.writing(ADDITION, label) as folder:
            self._write(df, folder)
            if before_commit:
                before_commit()
        if len(self.versions.current()) > self.compact_after:
            self.compact()

    def compact(self) -> None:
        """Merge the current snapshot and its upserts into a new snapshot."""
        with self.versions.writing(SNAPSHOT) as folder:
            self._write(self.read(), folder)


def read_table_or_parquet(table: Table) -> DataFrame:
    """Read a location that holds either a versioned table or plain Parquet files with the same schema."""
    if table.versions.exist():
        return table.read()
    return table.spark.read.schema(table.schema).parquet(table.versions.location)
