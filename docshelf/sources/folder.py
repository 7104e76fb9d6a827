"""Access to small metadata files on the same file system that Spark writes the data to."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyarrow import ArrowException
from pyspark.sql import SparkSession

from docshelf.session import on_one_machine, shared_folder
from docshelf.sources.task_files import TaskFolder


class Folder:
    """A folder accessed through the Hadoop FileSystem API, with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def for_tasks(self) -> TaskFolder | None:
        """Return this folder for use on executors, or None if they can't all access it via PyArrow.

        On a cluster, a ``file:`` folder is assumed to be mounted on every node only if it is inside
        the shared folder.
        """
        folder = TaskFolder(
            self._files.makeQualified(self._hadoop_path(self.path)).toString()
        )
        if folder.uri.startswith("file:") and not on_one_machine(self._spark):
            if not self.path.startswith(f"{shared_folder(self._spark)}/"):
                return None
        try:
            folder.exists("anything")
        except (OSError, ArrowException):
            return None
        return folder

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def entries(self, name: str) -> list[str]:
        """List a subfolder's entries relative to this folder. Empty if it doesn't exist."""
        return [f"{name}/{entry.getPath().getName()}" for entry in self._listing(name)]

    def count_entries(self, name: str) -> int:
        """Count the :meth:`entries` without fetching each from the JVM."""
        return len(self._listing(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def make(self, name: str) -> None:
        """Create a subfolder if it doesn't exist."""
        self._files.mkdirs(self._child(name))

    def read(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write a file atomically. It must not already exist."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, target: str) -> None:
        """Rename a file or subfolder. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(f"{self.path}/{target}")
        if not self._files.rename(self._child(name), self._child(target)):
            raise OSError(f"could not move {name} to {target} in {self.path}")

    def _listing(self, name: str) -> Sequence[JavaObject]:
        return self._files.listStatus(self._child(name)) if self.exists(name) else []

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
