"""Helpers for running streaming queries with exactly-once micro-batch semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casecast.session import with_file_scan_tuning, with_default_settings

# Default streaming settings, applied unless already set on the session.
STREAM_DEFAULTS = {
    # No job drops late rows, so state grows with the number of keys. Store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count metric costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Avoid writing a small cached batch as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def start_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    *,
    done: Callable[[str], bool] | None = None,
    catch_up: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch`` with a label that is stable across retries.

    A batch is not written again if ``done`` returns true for its label. The query resumes from ``checkpoint_dir``.
    With ``catch_up``, it stops after processing the data that was available when it started.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, but the query ID also changes, so labels stay unique.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        label = f"{query_id.replace('-', '')}_{batch_id}"
        if done and done(label):
            # The batch must still be computed for the state store to advance.
            batch.write.format("noop").mode("append").save()
        else:
            write_batch(batch, label)

    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch)
    )
    with with_file_scan_tuning(df.sparkSession), with_default_settings(
        df.sparkSession, STREAM_DEFAULTS
    ):
        return (writer.trigger(availableNow=True) if catch_up else writer).start()


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Eagerly cache a batch for reuse within the block and unpersist it on exit."""
    try:
        batch.persist().write.format("noop").mode("append").save()
        yield
    finally:
        batch.unpersist()


def with_batch_time(df: DataFrame) -> DataFrame:
    """Add a ``batch_time`` column that is constant within a micro-batch and stable across retries."""
    return df.withColumn("batch_time", F.current_timestamp())


def is_new_group() -> Column:
    """Return an aggregate over ``batch_time`` that is true if a group emitted in update mode is new in this batch.

    Unlike ``dropDuplicates``, this partially aggregates rows before the shuffle, so a large number of replayed
    rows does not cause task skew.
    """
    return F.min("batch_time") == F.max("batch_time")
