"""Folder operations on any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class HadoopFolder:
    """A local, HDFS or object-store folder, accessed with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def create(self, temporary: bool = False) -> None:
        """Create the folder, failing if it exists. If ``temporary``, delete it on application exit."""
        fs, path = self._resolve()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        if temporary:
            fs.deleteOnExit(path)

    @contextmanager
    def while_needed(self) -> Iterator[HadoopFolder]:
        """Create the folder on entering the context and delete it on exit. Fails if it exists."""
        self.create()
        try:
            yield self
        finally:
            fs, path = self._resolve()
            fs.delete(path, True)

    def build_once(self, write: Callable[[str], None]) -> None:
        """If the folder is missing, ``write`` to a sibling staging path and rename it into place."""
        if not self.exists():
            staging = HadoopFolder(
                self.spark, f"{self.path.rstrip('/')}-attempt-{uuid.uuid4().hex}"
            )
            write(staging.path)
            staging.move_to(self)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def move_to(self, target: HadoopFolder) -> None:
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return path.getFileSystem(hadoop_conf), path
