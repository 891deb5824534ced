"""Hadoop file system operations that have no DataFrame or SQL equivalent."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# Glob and regex for the file names that Spark's readers skip, and the marker file for a completed write.
HIDDEN_NAMES = "{_*,.*,*._COPYING_}"
HIDDEN_PATH = r"/[_.][^/]*$|\._COPYING_$"
SUCCESS_MARKER = "_SUCCESS"


class FileSystem:
    """Wrapper around the Hadoop file system for ``uri``, using the session's configuration.

    Deleting by path is intentionally unsupported: only a scratch directory can delete, and only itself.
    """

    def __init__(self, spark: SparkSession, uri: str):
        self.path = spark._jvm.org.apache.hadoop.fs.Path
        self.hadoop = self.path(uri).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, so that every reader resolves it to the same location."""
        return self.hadoop.makeQualified(self.path(path)).toString()

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self.hadoop.mkdirs(self.path(path))

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        if not self.hadoop.rename(self.path(source), self.path(target)):
            raise OSError(f"{source} could not be moved to {target}.")

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or below ``path``."""
        return self.hadoop.getContentSummary(self.path(path)).getLength()

    def hidden_files(self, pattern: str) -> list[str]:
        """List the hidden files that Spark's readers skip at or below a glob pattern, excluding ``_SUCCESS``."""
        hidden_paths = [
            path for path in self._files(pattern) if re.search(HIDDEN_PATH, path)
        ]
        while self.hadoop.globStatus(self.path(f"{pattern}/*")):
            hidden_paths += self._files(f"{pattern}/{HIDDEN_NAMES}")
            pattern += "/*"
        return [
            path for path in hidden_paths if not path.endswith(f"/{SUCCESS_MARKER}")
        ]

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write ``content`` to ``path``. Intended for small files."""
        stream = self.hadoop.create(self.path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def _files(self, pattern: str) -> list[str]:
        statuses = self.hadoop.globStatus(self.path(pattern)) or []
        return [
            status.getPath().toUri().toString()
            for status in statuses
            if status.isFile()
        ]
