"""Spark session builders and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

import casecast

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults plus ``settings``; other config comes from spark-submit."""
    return (
        SparkSession.builder.appName("casecast")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    num_cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{num_cores}]",
        "spark.sql.shuffle.partitions": str(num_cores),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_settings, **(settings or {})})


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started in this context keep the overrides."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply the settings that are not already set on the session."""
    return overridden(
        spark,
        {
            name: value
            for name, value in settings.items()
            if spark.conf.get(name, None) is None
        },
    )


def with_file_scan_tuning(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing parallelism and balance scan tasks across many unevenly sized files.

    Parsing costs far more per byte, relative to opening a file, than Spark assumes. With the defaults,
    the largest files would all be packed into one task, and each folder would get its own listing task.
    """
    settings = {
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            shuffle_partitions(spark)
        ),
    }
    return with_default_settings(spark, settings)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def register_pickle_by_value() -> None:
    """Pickle the library's functions by value so that executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(casecast)
