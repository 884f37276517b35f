"""Utilities for folders and small files, built on the Hadoop FileSystem API that Spark uses."""

import posixpath
import uuid
from datetime import UTC, datetime
from urllib.parse import urlparse

from py4j.java_gateway import JavaClass
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, posixpath.join(self.path, name))

    def absolute(self) -> "Folder":
        """Return this folder with an absolute path, so Spark's catalog and file readers resolve it identically."""
        if posixpath.isabs(self.path) or urlparse(self.path).scheme:
            return self
        return Folder(self.spark, self.uri())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, so it resolves identically on every node."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toString()

    def new_child(self, prefix: str) -> "NewFolder":
        """Return a subfolder with a unique name starting with `prefix`."""
        return NewFolder(self, prefix)

    def create(self) -> None:
        """Create the folder if it is missing. Raises `OSError` if the file system is unreachable or creation fails."""
        try:
            file_system, path = self._locate()
            created = file_system.mkdirs(path)
        except Py4JJavaError as error:
            raise OSError(
                f"cannot reach {self.path}: {error.java_exception}"
            ) from error
        if not created:
            raise OSError(f"cannot create {self.path}")

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        file_system, path = self._locate()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, without fetching the rest from the JVM."""
        file_system, path = (self / pattern)._locate()
        matches = file_system.globStatus(path)
        return matches[-1].getPath().getName() if matches else None

    def contains(self, name: str) -> bool:
        file_system, path = (self / name)._locate()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        file_system, path = self._locate()
        return file_system.getContentSummary(path).getLength()

    def modified(self) -> datetime:
        file_system, path = self._locate()
        return datetime.fromtimestamp(
            file_system.getFileStatus(path).getModificationTime() / 1000, UTC
        )

    def read_text(self, name: str) -> str:
        file_system, path = (self / name)._locate()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Write a file atomically. Raises `FileExistsError` if it already exists."""
        file_system, path = (self / name)._locate()
        _, temp_path = (self / f"_draft-{uuid.uuid4().hex}")._locate()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"another writer has published {name} in {self.path}")

    def _locate(self):
        sc = self.spark.sparkContext
        path = JavaClass("org.apache.hadoop.fs.Path", sc._gateway._gateway_client)(
            self.path
        )
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class NewFolder(Folder):
    """A randomly named folder owned by this process. This is the only folder type the library can delete."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(parent.spark, posixpath.join(parent.path, self.name))

    def remove(self) -> None:
        file_system, path = self._locate()
        file_system.delete(path, True)
