"""Directory operations on any file system accessible to the cluster, using the Hadoop FileSystem API."""

from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Folder:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system that Spark resolves the path to."""
        return self._files.makeQualified(self._location).toUri().toString()

    def is_on_local_disk(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def create(self) -> None:
        if not self.exists():
            self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths under this directory that match a Hadoop glob pattern."""
        return [
            entry.getPath().toString()
            for entry in self._files.globStatus((self / pattern)._location) or ()
        ]

    def has_data(self) -> bool:
        """Return whether any entries exist other than the marker files and temporary directories Spark ignores."""
        if not self.exists():
            return False
        entries = self._files.listStatus(self._location)
        return any(
            not entry.getPath().getName().startswith(("_", ".")) for entry in entries
        )

    def mark(self, marker: str) -> None:
        """Create an empty marker file with the given name."""
        self._files.createNewFile((self / marker)._location)

    def write(self, name: str, content: bytes) -> str:
        """Write a small file, which must not already exist, and return its path."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return (self / name).path

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Folder):
    """A directory with a unique random name. Only these can be deleted, and only by the run that created them."""

    def __init__(self, parent: Folder, label: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid4().hex}")

    def remove(self) -> None:
        """Delete the directory, success marker first, so a partial delete never looks like a completed write."""
        self._files.delete((self / SUCCESS_MARKER)._location, False)
        self._files.delete(self._location, True)
