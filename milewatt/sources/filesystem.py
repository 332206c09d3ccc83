"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, in sorted order."""
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(directory))
        )

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small file atomically via a rename. Raises ``FileExistsError`` if ``path`` is found to exist."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            self._files.delete(temp_path, False)
            raise FileExistsError(path)

    def make_temporary_folder(self, parent: str) -> str:
        """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
        temp_dir = f"{parent}/scratch-{uuid4().hex}"
        self._files.mkdirs(self._path(temp_dir))
        self._files.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named directory under ``parent`` that is deleted when the context exits."""
        temp_dir = self.make_temporary_folder(parent)
        try:
            yield temp_dir
        finally:
            self._files.delete(self._path(temp_dir), True)
            self._files.cancelDeleteOnExit(self._path(temp_dir))
