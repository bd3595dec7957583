"""Backfill a streaming job by replaying archived data into its input folder in batches, identified by ``wave``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casecast.session import overridden, shuffle_partitions
from casecast.sources import files
from casecast.sources.uploads import restore_uploads

NUM_REPLAY_BATCHES = 3
BYTES_PER_PARTITION = 16 * 2**20

# Tasks read whole row groups. Messages compress so well that a default-sized row group would take minutes to decode.
ROWS_PER_GROUP = 16_384


class Replay:
    """Manages a scratch ``folder`` with staged batches, the job's input (``inbox``) and checkpoint (``progress``)."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = files.create_scratch_folder(spark, "replay")
        self.inbox = f"{self.folder}/inbox"
        self.progress = f"{self.folder}/progress"
        self._waves = f"{self.folder}/waves"
        files.create_folder(spark, self.inbox)

    @classmethod
    def of_rows(cls, df: DataFrame, batch_id: Column) -> "Replay":
        """Stage rows as Parquet files, assigning each row to the batch given by ``batch_id``."""
        replay = cls(df.sparkSession)
        writer = df.withColumn("wave", batch_id).write.option(
            "parquet.block.row.count.limit", ROWS_PER_GROUP
        )
        writer.parquet(replay._waves, partitionBy="wave")
        return replay

    @classmethod
    def in_order(cls, df: DataFrame, order_col: str) -> "Replay":
        """Stage rows as Parquet files, range-partitioned into batches by ``order_col``."""
        first, last = df.agg(F.min(order_col), F.max(order_col)).fillna(0).first()
        bounds = (
            first + (last - first) * i // NUM_REPLAY_BATCHES
            for i in range(1, NUM_REPLAY_BATCHES)
        )
        return cls.of_rows(
            df, sum((F.col(order_col) > bound).cast("int") for bound in bounds)
        )

    @classmethod
    def of_uploads(cls, lines: DataFrame) -> "Replay":
        """Stage archived lines as CSV files, keeping all lines of a file in the same batch."""
        replay = cls(lines.sparkSession)
        batch_id = F.pmod(F.xxhash64("file_name"), F.lit(NUM_REPLAY_BATCHES))
        restore_uploads(lines.withColumn("wave", batch_id), replay._waves, ["wave"])
        return replay

    def _partitions(self) -> int:
        """Return the session's shuffle partition count, capped based on the core count and total input size.

        Spark never coalesces the partitions of a stateful stream, and each costs a state store commit per batch.
        """
        total_bytes = sum(
            files.total_bytes(self.spark, folder)
            for folder in (self._waves, self.inbox)
        )
        max_partitions = max(
            total_bytes // BYTES_PER_PARTITION,
            self.spark.sparkContext.defaultParallelism,
        )
        return min(max_partitions, shuffle_partitions(self.spark))

    def feed(self, batch_id: int, run_job: Callable[[], object]) -> None:
        """Move a batch's files into the input folder, then call ``run_job``, which blocks until they are processed."""
        staging_dir = f"{self._waves}/wave={batch_id}"
        if files.exists(self.spark, staging_dir):
            files.rename(self.spark, staging_dir, f"{self.inbox}/wave-{batch_id}")
        with overridden(
            self.spark, {"spark.sql.shuffle.partitions": str(self._partitions())}
        ):
            run_job()

    def play(self, start_query: Callable[..., StreamingQuery], *args: object) -> None:
        """Replay each staged batch as one micro-batch, stopping the job after each and resuming it for the next.

        This prevents the job from reading a partially delivered batch, even on file systems without atomic renames.
        """
        for batch_id in range(NUM_REPLAY_BATCHES):
            self.feed(
                batch_id,
                lambda: start_query(
                    *args, progress=self.progress, catch_up=True
                ).awaitTermination(),
            )
