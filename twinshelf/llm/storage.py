"""Scratch tables and task output files on shared storage accessible to all executors."""

import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from twinshelf.session import new_scratch_path
from twinshelf.sources.files import (
    resolve_arrow_path,
    escape_glob,
    get_qualified_path,
    register_exit_cleanup,
)

# A step's shuffle files are never reread once its table is written. Small Arrow batches limit Python worker memory.
WORKSPACE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class _WorkspaceConfManager:
    """Applies `WORKSPACE_CONF` while a session has any open workspace, using reference counts to handle overlap."""

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._open: Counter[SparkSession] = Counter()
        self._before: dict[SparkSession, dict[str, str]] = {}

    def hold(self, spark: SparkSession) -> None:
        with self._lock:
            if not self._open[spark]:
                self._before[spark] = {
                    key: spark.conf.get(key) for key in WORKSPACE_CONF
                }
                for key, value in WORKSPACE_CONF.items():
                    spark.conf.set(key, value)
            self._open[spark] += 1

    def release(self, spark: SparkSession) -> None:
        with self._lock:
            self._open -= Counter([spark])
            if not self._open[spark]:
                for key, value in self._before.pop(spark).items():
                    spark.conf.set(key, value)


_workspace_conf_manager = _WorkspaceConfManager()
_current_workspace: ContextVar["Workspace | None"] = ContextVar(
    "workspace", default=None
)


class Workspace:
    """Context manager that stores an operator run's intermediate results in a temporary folder, deleted on exit.

    Each table survives executor loss, truncates lineage and gives Spark accurate size statistics. Results needed after
    the `with` block must be checkpointed inside it or written with `lasting_table`.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark)
        self._enclosing = _current_workspace.get()

    def __enter__(self) -> "Workspace":
        _workspace_conf_manager.hold(self._spark)
        _current_workspace.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _current_workspace.set(self._enclosing)
        _workspace_conf_manager.release(self._spark)
        path, file_system = _hadoop_path(self._spark, self._folder)
        file_system.delete(path, True)

    def new_path(self) -> str:
        """Return a unique path inside the workspace."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame in the workspace and read it back."""
        return materialize_parquet(df, self.new_path())

    def lasting_table(self, df: DataFrame) -> DataFrame:
        """Like `table`, but retained until the enclosing workspace closes or, without one, the application exits."""
        if self._enclosing:
            return self._enclosing.table(df)
        folder = new_scratch_path(self._spark)
        materialized = materialize_parquet(df, folder)
        register_exit_cleanup(self._spark, folder)
        return materialized


def materialize_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write the DataFrame as Parquet to a new folder and read it back. Small row groups limit memory use."""
    df.write.option("parquet.block.size", 32 << 20).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder))


def new_folder(spark: SparkSession, location: str) -> str:
    """Create a folder that must not exist yet, and return its fully qualified path."""
    path, file_system = _hadoop_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    file_system.mkdirs(path)
    return get_qualified_path(spark, location)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on completion, so failed or duplicate task attempts are safe."""
    file_system, path = resolve_arrow_path(location)
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = resolve_arrow_path(location)
    return file_system.open_input_file(path)


def _hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
