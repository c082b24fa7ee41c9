"""Directory operations on any cluster-accessible storage, using the Hadoop FileSystem API."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """Directory wrapper for listing entries and reading and writing small commit marker files."""

    def __init__(self, spark: SparkSession, path: str):
        self._apache = spark._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding dotfiles, or an empty list if the path is missing."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._path)
        names = (entries[i].getPath().getName() for i in range(len(entries)))
        return sorted(name for name in names if not name.startswith("."))

    def size(self) -> int:
        """Return the total size of the directory in bytes, including subdirectories."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(self._apache.commons.io.IOUtils.toByteArray(stream)).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing to a temporary file and renaming it."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"could not create {name} in {self._path.toString()}")

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")
