"""File system helpers for small files and whole folders. Nothing is ever deleted or overwritten."""

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Name arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._system = self._locate("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._system.exists(self._locate(name))

    def list(self, name: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it does not exist."""
        folder = self._locate(name)
        if not self._system.exists(folder):
            return []
        return [entry.getPath().getName() for entry in self._system.listStatus(folder)]

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a text file atomically via a temporary file. Raises ``FileExistsError`` if it already exists."""
        temp_name = posixpath.join(posixpath.dirname(name), f"{uuid.uuid4().hex}.draft")
        stream = self._system.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def stage(self, write: Callable[[str], None]) -> str:
        """Call ``write`` with the path of a new staging folder, and return its relative path."""
        name = f"staging/{uuid.uuid4().hex}"
        write(f"{self.path}/{name}")
        return name

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder. Raises ``FileExistsError`` if the target already exists."""
        target = self._locate(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._locate(name), target
        ):
            raise FileExistsError(f"{self.path}/{new_name} was written by another job")

    def _locate(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
