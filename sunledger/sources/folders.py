"""Versioned output directories, such as `export=3`, on any Hadoop-compatible file system.

Writes never overwrite files. Each write goes to the next numbered directory and is committed by
adding a success marker, so readers never see a partial write.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Disable Spark's success marker so that a write is not committed before its metadata is saved.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_NUMBERED_FOLDER_PATTERN = re.compile(rf"/([a-z]+)=([0-9]+)(?:/{SUCCESS_MARKER})?\Z")
_METADATA_FILE_PATTERN = re.compile(r"_([a-z_]+)-(-?[0-9]+)")


@dataclass(frozen=True, order=True)
class NumberedFolder:
    number: int
    label: str
    path: str


class Folder:
    """A path on the cluster's file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob pattern."""
        statuses = (
            self._files.globStatus(self._hadoop_path(f"{self.path}/{pattern}")) or []
        )
        return [status.getPath().toString() for status in statuses]

    def started(self) -> list[NumberedFolder]:
        """Return all numbered child directories, committed or not, oldest first."""
        return self._numbered("*=*")

    def finished(self) -> list[NumberedFolder]:
        """Return the committed numbered child directories, oldest first."""
        return self._numbered(f"*=*/{SUCCESS_MARKER}")

    def latest_finished(self) -> NumberedFolder | None:
        return max(self.finished(), default=None)

    def next_numbered(self, label: str) -> NumberedFolder:
        return self._child(
            label, max((folder.number for folder in self.started()), default=0) + 1
        )

    def mark_finished(
        self, folder: NumberedFolder, metadata: Mapping[str, int] | None = None
    ) -> None:
        """Commit a directory by writing its metadata, then the success marker if Spark has not already added it.

        Each metadata entry is encoded in the name of an empty file that Parquet readers ignore.
        """
        for filename in (
            *(f"_{key}-{value}" for key, value in (metadata or {}).items()),
            SUCCESS_MARKER,
        ):
            self._files.createNewFile(self._hadoop_path(f"{folder.path}/{filename}"))

    def notes(self, folder: NumberedFolder) -> dict[str, int]:
        statuses = (
            self._files.globStatus(self._hadoop_path(f"{folder.path}/_*-*")) or []
        )
        matches = filter(
            None,
            (
                _METADATA_FILE_PATTERN.fullmatch(status.getPath().getName())
                for status in statuses
            ),
        )
        return {match[1]: int(match[2]) for match in matches}

    def size_in_bytes(self, folder: NumberedFolder | None = None) -> int:
        """Return the total size of `folder`, or of this path if no folder is given."""
        return self._files.getContentSummary(
            self._hadoop_path((folder or self).path)
        ).getLength()

    def modified_at(self) -> int:
        """Return this path's modification time in epoch milliseconds."""
        return self._files.getFileStatus(
            self._hadoop_path(self.path)
        ).getModificationTime()

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system's scheme and authority."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def _child(self, label: str, number: int) -> NumberedFolder:
        return NumberedFolder(number, label, f"{self.path}/{label}={number}")

    def _numbered(self, pattern: str) -> list[NumberedFolder]:
        matches = filter(
            None, map(_NUMBERED_FOLDER_PATTERN.search, self.matching(pattern))
        )
        return sorted(self._child(match[1], int(match[2])) for match in matches)
