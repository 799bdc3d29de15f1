"""File system helpers for the sinks, supporting any Hadoop-compatible file system."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def ensure_dir(spark: SparkSession, folder: str) -> bool:
    """Create `folder` if it does not exist, and return whether it was created."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return not file_system.exists(path) and file_system.mkdirs(path)


def touch(spark: SparkSession, file_path: str) -> None:
    """Create an empty file."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    file_system.create(path).close()


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Write `text` to a small file."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, file_path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, file_path)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basename of every path that matches the glob `pattern`."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in file_system.globStatus(path) or ()]


def is_local(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is on the local file system."""
    file_system, _ = _resolve_hadoop_path(spark, location)
    return file_system.getUri().getScheme() == "file"


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
