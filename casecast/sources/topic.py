"""Message topic backed by Kafka or by a folder of Parquet files.

Both implementations return ``msg_offset``, ``sent_at``, ``payload`` and ``origin`` (the message's source
upload), and both publish rows of ``payload`` and ``origin`` as messages without a key.
"""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecast.schemas import TOPIC_MESSAGES
from casecast.sources import files
from casecast.sources.stores import utc_now

KAFKA_PREFIX = "kafka://"
KAFKA_FORMAT = "kafka"
KAFKA_PARTITION_BITS = 16
MESSAGE_SCHEMA = f"{TOPIC_MESSAGES}, origin string"

# File source options: include subfolders and never skip a file because of its age.
WATCH_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, **options: str
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a streaming DataFrame."""
    return (
        spark.readStream.schema(schema)
        .options(**WATCH_OPTIONS | options)
        .parquet(folder)
    )


@dataclass(frozen=True)
class FolderTopic:
    """A file-based topic with one subfolder per published batch. Concurrent publishers are not supported.

    Each batch is committed by a rename, so publishing is atomic on file systems with atomic renames,
    such as HDFS and POSIX file systems.
    """

    spark: SparkSession
    location: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read all messages from the earliest offset."""
        return self._scan(self.location)

    def read_stream(self) -> DataFrame:
        """Stream all messages from the earliest offset."""
        return read_parquet_stream(
            self.spark, self.location, MESSAGE_SCHEMA, **self.options
        )

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Append the messages and block until all are written. Skip the write if the label is already published."""
        if label and any(self._publications(label)):
            return
        files.create_folder(self.spark, self.location)
        first_offset = self._next_offset()
        attempt_id = uuid.uuid4().hex
        staging_dir = f"{self.location}/_writing-{attempt_id}"
        offset = (F.monotonically_increasing_id() + first_offset).alias("msg_offset")
        messages.select(
            offset, utc_now().alias("sent_at"), "payload", "origin"
        ).write.parquet(staging_dir)
        files.rename(
            self.spark,
            staging_dir,
            f"{self.location}/from-{first_offset:019d}-{label or attempt_id}",
        )

    def _scan(self, folder: str) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            folder, recursiveFileLookup=True
        )

    def _publications(self, label: str = "*") -> Iterator[str]:
        return files.glob_descending(self.spark, f"{self.location}/from-*-{label}")

    def _next_offset(self) -> int:
        """Return an offset above all existing ones, scanning only the latest published batch if there is one."""
        latest_dir = next(self._publications(), None)
        start_offset = (
            int(latest_dir.rpartition("/")[2].split("-")[1]) if latest_dir else -1
        )
        max_offset = (
            self._scan(latest_dir or self.location).agg(F.max("msg_offset")).first()[0]
        )
        return (start_offset if max_offset is None else max_offset) + 1


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector (``spark-sql-kafka-0-10``) on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read all messages from the earliest offset."""
        return from_kafka_records(
            self.spark.read.load(format=KAFKA_FORMAT, **self._read_options())
        )

    def read_stream(self) -> DataFrame:
        """Stream all messages from the earliest offset."""
        return from_kafka_records(
            self.spark.readStream.load(format=KAFKA_FORMAT, **self._read_options())
        )

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Send the messages and block until all are acknowledged.

        Spark's Kafka writer is not transactional, so the label is ignored and a retry may produce duplicates.
        """
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        to_kafka_records(messages).write.save(
            format=KAFKA_FORMAT, mode="append", **options
        )

    def _read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, with unique offsets that preserve per-partition order."""
    origin = F.get(F.filter("headers", lambda header: header.key == "origin"), 0).value
    return records.select(
        (F.shiftleft("offset", KAFKA_PARTITION_BITS) + F.col("partition")).alias(
            "msg_offset"
        ),
        F.convert_timezone(
            None, F.lit("UTC"), F.col("timestamp").cast("timestamp_ntz")
        ).alias("sent_at"),
        F.col("value").alias("payload"),
        origin.cast("string").alias("origin"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, storing the origin in a header."""
    header = F.struct(
        F.lit("origin").alias("key"), F.col("origin").cast("binary").alias("value")
    )
    return messages.select(
        F.col("payload").alias("value"), F.array(header).alias("headers")
    )


def open_topic(spark: SparkSession, location: str) -> FolderTopic | KafkaTopic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, or a ``FolderTopic`` for any other location.

    Spark source options, such as the micro-batch size, can be appended as ``?name=value&name=value``.
    """
    address, _, query = location.partition("?")
    options = dict(parse_qsl(query, strict_parsing=True))
    if not address.startswith(KAFKA_PREFIX):
        return FolderTopic(spark, address, options)
    servers, _, name = address.removeprefix(KAFKA_PREFIX).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_PREFIX}host:port/name, not {address}")
    return KafkaTopic(spark, servers, name, options)
