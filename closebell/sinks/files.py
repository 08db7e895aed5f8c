"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

import re
import threading
import uuid

from pyspark.sql import SparkSession

# Renaming onto an existing file fails on HDFS but overwrites it on a local disk, so serialize renames across threads.
_RENAME_LOCK = threading.Lock()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on HDFS, an object store or a local disk. Paths are resolved relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.root = (
            self._system.makeQualified(self._path_class(root)).toString().rstrip("/")
        )

    def path(self, name: str) -> str:
        """Return the fully qualified path of `name`. A path that already has a scheme is returned unchanged."""
        return name if ":/" in name else f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._system.exists(self._resolve(name))

    def children(self, name: str) -> list[str]:
        """List the entry names directly under a subdirectory, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._resolve(name))
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the basename of the last glob match in sort order, or None if nothing matches.

        Only that name is transferred from the JVM to Python.
        """
        matches = self._system.globStatus(
            self._path_class(f"{escape_glob(self.root)}/{pattern}")
        )
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a text file by renaming a temporary file. Return False if it already exists."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _RENAME_LOCK:
            if not self.exists(name) and self._system.rename(
                temp_path, self._resolve(name)
            ):
                return True
        if not self.exists(name):
            raise OSError(f"could not create {self.path(name)}")
        return False

    def _resolve(self, name: str):
        return self._path_class(self.path(name))
