"""Path utilities for any Hadoop-compatible file system available to Spark."""

from contextlib import closing

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed using the Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read(self) -> bytes:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def create(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(content)

    def publish_as(self, target: "SharedPath") -> bool:
        """Rename this staged path to ``target`` unless it already exists. Return True on success."""
        self._files.mkdirs(target._path.getParent())
        return not target.exists() and self._files.rename(self._path, target._path)

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths created by the current job."""
        if not self._files.delete(self._path, True) and self.exists():
            raise OSError(f"Could not remove {self._path}")
