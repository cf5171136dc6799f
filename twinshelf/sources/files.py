"""File utilities built on the Hadoop FileSystem API, which supports any storage that Spark can access."""

import re
from contextlib import closing
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import SparkSession

# URI schemes that Python tasks can open through PyArrow.
ARROW_SCHEMES = ("file", "hdfs", "viewfs", "s3", "s3a", "gs")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", str(path))


def glob_paths(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted paths in a folder that match a glob pattern."""
    path, file_system = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    path, file_system = _resolve_hadoop_path(spark, str(location))
    return file_system.exists(path)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    path, file_system = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    path, file_system = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    path, file_system = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    (src_path, file_system), (dst_path, _) = _resolve_hadoop_path(
        spark, src
    ), _resolve_hadoop_path(spark, dst)
    if file_system.exists(dst_path) or not file_system.rename(src_path, dst_path):
        raise OSError(f"could not rename {src} to {dst}")


def register_exit_cleanup(spark: SparkSession, scratch_path: str) -> None:
    """Mark an existing scratch folder for deletion when the application exits."""
    path, file_system = _resolve_hadoop_path(spark, scratch_path)
    file_system.deleteOnExit(path)


def get_qualified_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so that tasks resolve it the same way as Spark."""
    path, file_system = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_arrow_accessible(spark: SparkSession, location: str) -> bool:
    """Return whether Python tasks can open the location directly through PyArrow."""
    return urlsplit(get_qualified_path(spark, location)).scheme in ARROW_SCHEMES


def get_mounted_path(location: str) -> str | None:
    """Convert a `get_qualified_path` result to an OS path, or return None if it is not on a mounted file system."""
    return (
        "/" + location.removeprefix("file:").lstrip("/")
        if urlsplit(location).scheme == "file"
        else None
    )


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `get_qualified_path` result to a PyArrow file system and a path within it."""
    local_path = get_mounted_path(location)
    return (
        (fs.LocalFileSystem(), local_path)
        if local_path
        else fs.FileSystem.from_uri(location.replace("s3a://", "s3://"))
    )


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
