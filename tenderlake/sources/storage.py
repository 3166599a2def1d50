"""Access file metadata and marker files on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files, including empty ones, without copying their names out of the JVM."""
    return len(df._jdf.inputFiles())


class StoragePath:
    """A path resolved with the session's Hadoop configuration. This class never reads or writes table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        """Check whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def last_change(self, *patterns: str) -> int:
        """Return the latest modification time of this path and the glob matches under it, in epoch milliseconds."""
        paths = [self, *(self / pattern for pattern in patterns)]
        statuses = (
            status
            for path in paths
            for status in self._files.globStatus(path._path) or []
        )
        return max((status.getModificationTime() for status in statuses), default=0)

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the glob matches under this directory, or an empty list if it does not exist."""
        matches = self._files.globStatus((self / pattern)._path) or []
        return sorted(status.getPath().getName() for status in matches)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def make_transient_folder(self) -> None:
        """Create a temporary directory that is deleted on application exit. Raise if the path already exists."""
        if self.exists():
            raise FileExistsError(self._text)
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or directory."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}")

    def write_text(self, content: str) -> None:
        """Create or overwrite a marker file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(bytearray(content.encode()))
        finally:
            stream.close()

    def read_text(self) -> str:
        """Return the contents of a marker file, or ``''`` if it does not exist."""
        if not self.exists():
            return ""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
