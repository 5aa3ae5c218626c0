"""File operations on any Hadoop-compatible file system: local, HDFS or an object store."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at(".").getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """List file and subfolder names in sorted order, without recursing."""
        if not self.contains("."):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at("."))
        )

    def qualified(self, name: str) -> str:
        """Return a fully qualified URI, which Spark's catalog and readers resolve identically."""
        return self._fs.makeQualified(self._at(name)).toString()

    def contains(self, name: str) -> bool:
        """Return whether a file or folder exists at this relative path."""
        return self._fs.exists(self._at(name))

    def read_text(self, name: str) -> str:
        """Read the entire contents of a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file via a staging file, so readers never see a partial write."""
        stream = self._fs.create(self._at(f"{name}.draft"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(f"{name}.draft", name)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or folder to its final name, which must not already exist."""
        if self.contains(name) or not self._fs.rename(
            self._at(staging_name), self._at(name)
        ):
            raise OSError(f"could not publish {self.path}/{name}")

    def _at(self, name: str) -> JavaObject:
        return self._path_class(f"{self.path}/{name}")


class ScratchFolder(Folder):
    """A temporary folder created under ``parent`` and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/halfstar-scratch-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._at("."))
        self._fs.deleteOnExit(self._at("."))

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._at("."), True)
        self._fs.cancelDeleteOnExit(self._at("."))
