"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from casecast.session import with_default_settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of the location, including its scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def total_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under the location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def glob_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the paths that match a glob pattern, in descending order by name."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    for status in reversed(file_system.globStatus(path) or ()):
        yield status.getPath().toString()


def create_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.mkdirs(path):
        raise OSError(f"cannot create {location}")


def create_marker_file(spark: SparkSession, location: str) -> None:
    """Create an empty file, raising ``FileExistsError`` if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.createNewFile(path):
        raise FileExistsError(location)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder. The target must not already exist."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot rename {source} to {target}")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data that all executors can access.

    It must be configured except in local mode, where it defaults to the system temp directory.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a new, empty folder inside the shared folder. It is deleted when the application exits."""
    location = f"{get_shared_folder(spark)}/casecast-{purpose}-{uuid.uuid4().hex}"
    create_folder(spark, location)
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.deleteOnExit(path)
    return location


def write_and_clean_shuffles(df: DataFrame, location: str) -> None:
    """Write a DataFrame to a new folder and immediately clean up its shuffle files, which are no longer needed."""
    with with_default_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        df.write.parquet(location)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame to a scratch table and read it back.

    Unlike a cache, the table survives executor loss and gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    location = f"{create_scratch_folder(spark, purpose)}/rows"
    write_and_clean_shuffles(df, location)
    return spark.read.schema(df.schema).parquet(location)
