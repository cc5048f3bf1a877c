"""Folder operations and versioned subfolders on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

_VERSION_PATTERN = re.compile(r"v\d{8}")


@dataclass(frozen=True)
class Folder:
    """A path on local disk, HDFS or an object store, with the Spark session used to access it."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._locate()
        return file_system.exists(path)

    def created(self) -> Folder:
        """Create this folder if it does not exist, and return it."""
        file_system, path = self._locate()
        file_system.mkdirs(path)
        return self

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if this folder does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries())

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        return sorted(
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )

    def read_text(self, name: str) -> str:
        """Read a small text file from this folder."""
        file_system, path = (self / name)._locate()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        file_system, path = (self / name)._locate()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def next_version(self) -> Folder:
        """Return a version folder numbered after all existing versions, committed or not."""
        version_numbers = [int(name[1:]) for name in self._versions()]
        return self / f"v{max(version_numbers, default=0) + 1:08d}"

    def latest_version(self, marker: str = "_SUCCESS") -> Folder | None:
        """Return the latest version that contains the commit file `marker`, or None."""
        versions = (self / name for name in reversed(self._versions()))
        return next(
            (version for version in versions if (version / marker).exists()), None
        )

    def has_versions(self) -> bool:
        """Return whether any version folder exists, committed or not."""
        return bool(self._versions())

    @property
    def number(self) -> int:
        """The version number parsed from a version folder's path."""
        return int(self.path.rpartition("/v")[2])

    def _entries(self) -> list:
        file_system, path = self._locate()
        return list(file_system.listStatus(path)) if file_system.exists(path) else []

    def _versions(self) -> list[str]:
        return [name for name in self.names() if _VERSION_PATTERN.fullmatch(name)]

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder that is deleted by `discard` or on application exit."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(
            parent.spark, (parent / f"{prefix}-{uuid.uuid4().hex}").created().path
        )
        file_system, path = self._locate()
        file_system.deleteOnExit(path)

    def discard(self) -> None:
        file_system, path = self._locate()
        file_system.delete(path, True)
