"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, *segments: str):
        return self._new_path("/".join((self.location, *segments)))

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, for use with non-Hadoop libraries."""
        return self._files.makeQualified(self._path()).toUri().toASCIIString()

    def create(self) -> None:
        self._files.mkdirs(self._path())

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        entries = self._files.listStatus(self._path(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._path(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.location}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent``. Only temporary folders support deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/starreel-{uuid4().hex}")
        self.create()

    def remove(self) -> None:
        self._files.delete(self._path(), True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path())
