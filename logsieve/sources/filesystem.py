"""Directory operations that Spark's readers and writers lack, for any Hadoop file system."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

LABEL_PATTERN = r"[\w.-]+"


def validate_label(label: str) -> str:
    """Return the label, or raise ValueError if it is not safe to use in a directory name."""
    if not re.fullmatch(LABEL_PATTERN, label):
        raise ValueError(
            f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
        )
    return label


class Folder:
    """A directory at any path or URI that Spark supports."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._is_own = False
        self._hadoop = self._jvm.org.apache.hadoop
        hadoop_path = self._hadoop.fs.Path(path)
        self._system = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._location = self._system.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI, for use with other libraries."""
        return quote(self.path, safe="/:@")

    def below(self, relative_path: str) -> "Folder":
        """Return the subdirectory at `relative_path`."""
        return Folder(self._spark, f"{self.path}/{relative_path}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._location):
            return []
        paths = self._hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._location)
        )
        # Fetch all paths as one string to avoid a JVM round trip per path.
        joined_paths = self._jvm.scala.collection.mutable.ArraySeq.make(paths).mkString(
            "\0"
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def has(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at `relative_path`."""
        return self._system.exists(self._hadoop.fs.Path(self._location, relative_path))

    def claim(self, relative_path: str) -> bool:
        """Create an empty marker file if absent, and return whether this call created it."""
        path = self._hadoop.fs.Path(self._location, relative_path)
        self._system.mkdirs(path.getParent())
        if self.path.startswith("file:"):
            # Hadoop's local file system does a non-atomic check-then-create.
            return self._jvm.java.io.File(path.toUri()).createNewFile()
        try:
            self._system.create(path, False).close()
        except Py4JJavaError:
            if not self._system.exists(path):
                raise
            return False
        return True

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._location)

    def create_temporary(self) -> None:
        """Create the directory, which must not exist, and mark it for deletion on exit."""
        if self._system.exists(self._location):
            raise FileExistsError(self.path)
        self.create()
        self._system.deleteOnExit(self._location)
        self._is_own = True

    def discard(self, paths: Iterable[str]) -> None:
        """Delete paths inside a temporary directory, which this instance must have created."""
        for path in map(self._hadoop.fs.Path, paths):
            if not (self._is_own and path.toString().startswith(f"{self.path}/")):
                raise PermissionError(
                    f"{path.toString()} is not in a folder that this run made"
                )
            self._system.delete(path, True)

    @contextmanager
    def created_for_now(self) -> Iterator[str]:
        """Create the directory, which must not exist, and delete it when the context exits."""
        self.create_temporary()
        try:
            yield self.path
        finally:
            self._system.delete(self._location, True)

    def move_to(self, path: str) -> None:
        """Rename the directory so that its files appear at the new path atomically."""
        target = self._hadoop.fs.Path(path)
        if self._system.exists(target):
            raise FileExistsError(path)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._location, target):
            raise OSError(f"Could not move {self.path} to {path}")
