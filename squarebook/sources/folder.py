"""Small-file I/O on any Spark-writable file system, using Hadoop's FileSystem since PySpark has no public API."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """File system operations relative to a root ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, relative_path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._at(relative_path))

    def names(self, folder: str) -> list[str]:
        """List the names of the direct children of ``folder``, or return an empty list if it does not exist."""
        statuses = (
            self._system.listStatus(self._at(folder)) if self.exists(folder) else ()
        )
        return [status.getPath().getName() for status in statuses]

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under ``folder``."""
        return self._system.getContentSummary(self._at(folder)).getLength()

    def read_text(self, relative_path: str) -> str:
        """Read an entire file as text."""
        with closing(self._system.open(self._at(relative_path))) as stream:
            return stream.readAllBytes().decode()

    def create_text(self, relative_path: str, text: str) -> bool:
        """Atomically create a file containing ``text``. Return ``False`` if the path already exists."""
        temp_path = self._at(f"{relative_path}.{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_path)) as stream:
            stream.write(bytearray(text.encode()))
        return not self.exists(relative_path) and self._system.rename(
            temp_path, self._at(relative_path)
        )

    def _at(self, relative_path: str) -> JavaObject:
        return self._hadoop_path(f"{self._root}/{relative_path}")
