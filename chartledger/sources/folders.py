"""Folder access on any Hadoop-compatible file system, and shared scratch space."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, for small metadata files."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._path_class(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(location)
        self.uri: str = self._location.toString()

    def names(self, pattern: str, descending: bool = False) -> Iterator[str]:
        """Yield the paths matching a glob pattern in sorted order, relative to this folder."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        for status in reversed(statuses) if descending else statuses:
            yield status.getPath().toString().removeprefix(f"{self.uri}/")

    def read(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, name: str, text: str) -> bool:
        """Create a file atomically. Return False if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        ):
            return True
        self._files.delete(temp_path, False)
        if not self._files.exists(target_path):
            raise OSError(f"could not create {self.uri}/{name}")
        return False

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file. The target must not already exist."""
        target_path = self._child(new_name)
        if self._files.exists(target_path) or not self._files.rename(
            self._child(name), target_path
        ):
            raise OSError(f"could not rename {self.uri}/{name} to {new_name}")

    def _child(self, name: str):
        return self._path_class(self._location, name)


class ScratchFolder(Folder):
    """A new folder below `spark.checkpoint.dir`, removed when the application ends at the latest.

    Only a local session may go without that setting; it is then given a temporary folder.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(
            spark, f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
        )
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._files.cancelDeleteOnExit(self._location)
        self._files.delete(self._location, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartledger-"))
    return sc.getCheckpointDir()
