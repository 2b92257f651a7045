"""Intermediate tables and files in the scratch directory shared by all executors."""

from __future__ import annotations

import pickle
import posixpath
import re
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from sunledger.runtime import materialize, session_setting
from sunledger.sources.folders import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def store(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so that it survives executor loss.

    Upstream shuffle files are no longer needed, so Spark cleans them up immediately. Arrow batches are kept
    small because both the JVM and Python hold several off-heap copies of each batch of text.
    """
    spark = df.sparkSession
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), session_setting(
        spark, _ARROW_BATCH_BYTES_CONF, "4m"
    ):
        return materialize(df, label)


@dataclass(frozen=True)
class PickleByValue:
    """Wraps a broadcast value so that this package's classes are pickled by value rather than by reference."""

    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


@dataclass(frozen=True)
class TaskFiles:
    """A shared directory where tasks read and write files directly, on any file system that Arrow supports.

    Spark's commit protocol doesn't cover these files. Each task therefore includes its attempt id in the file
    names and returns the names as rows. Only files listed in the materialized manifest of those rows are read.
    """

    uri: str

    def create(self, name: str) -> pa.NativeFile:
        filesystem, path = self._locate(name)
        filesystem.create_dir(posixpath.dirname(path))
        return filesystem.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        )

    def open(self, name: str) -> pa.NativeFile:
        filesystem, path = self._locate(name)
        return filesystem.open_input_file(path)

    def write_table(self, name: str, table: pa.Table) -> None:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with self.create(name) as sink, pa.ipc.new_file(
            sink, table.schema, options=options
        ) as writer:
            writer.write_table(table)

    def read_table(self, name: str) -> pa.Table:
        with self.open(name) as source:
            return pa.ipc.open_file(
                source, options=pa.ipc.IpcReadOptions(use_threads=False)
            ).read_all()

    def _locate(self, name: str) -> tuple[fs.FileSystem, str]:
        if self.uri.startswith("file:"):
            return fs.LocalFileSystem(), f"{self.uri.removeprefix('file:')}/{name}"
        return fs.FileSystem.from_uri(f"{self.uri}/{name}")


def resolve_task_files(spark: SparkSession, path: str) -> TaskFiles:
    """Resolve a path to a fully qualified URI using the Spark session and return it as `TaskFiles`."""
    return TaskFiles(re.sub("^s3[an]:", "s3:", Folder(spark, path).qualified()))
