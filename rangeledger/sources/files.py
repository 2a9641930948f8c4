"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
"""Writer options. Parquet v2 uses delta encoding, which stores consecutive ids and serials very compactly."""


class Folder:
    """A directory on HDFS, an object store or a local disk. ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._to_path(str(path))
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._to_path(self / name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        entries = self._files.listStatus(self._to_path(self / name))
        return sorted(entry.getPath().getName() for entry in entries)

    def file_states(self, name: str) -> list[str]:
        """List the path, size and modification time of a file, or recursively of every file in a subdirectory."""
        states = []
        pending_paths = [self._to_path(self / name)]
        while pending_paths:
            for entry in self._files.listStatus(pending_paths.pop()):
                if entry.isDirectory():
                    pending_paths.append(entry.getPath())
                else:
                    states.append(
                        f"{entry.getPath().toString()} {entry.getLen()} {entry.getModificationTime()}"
                    )
        return states

    def discard(self) -> None:
        """Delete the directory immediately. Use only for temporary directories created by the application."""
        self._files.delete(self._to_path(self.path), True)
        self._files.cancelDeleteOnExit(self._to_path(self.path))

    def discard_on_exit(self) -> None:
        """Delete the directory on application exit. Use only for temporary directories created by the application."""
        self._files.deleteOnExit(self._to_path(self.path))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._to_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a UTF-8 text file; see :meth:`publish_bytes`."""
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a file by writing and renaming a temporary file. The target must not already exist."""
        temp_path = self._to_path(self / f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        target_path = self._to_path(self / name)
        self._files.mkdirs(target_path.getParent())
        if self.has(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(f"{self / name} was written by someone else")
