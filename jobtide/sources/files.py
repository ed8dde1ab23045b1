"""File operations on any filesystem that Spark supports (HDFS, object stores, local disk)."""

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self, name: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it does not exist."""
        path = self._as_path(self.child(name))
        if not self._files.exists(path):
            return []
        return [status.getPath().getName() for status in self._files.listStatus(path)]

    def exists(self, name: str) -> bool:
        return self._files.exists(self._as_path(self.child(name)))

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._as_path(self.child(name)))

    def size(self, name: str) -> int:
        """Return the total size of a subdirectory in bytes."""
        return self._files.getContentSummary(
            self._as_path(self.child(name))
        ).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file. This is atomic on every storage backend."""
        self._files.create(self._as_path(self.child(name)), False).close()

    def remove(self, name: str) -> None:
        self._files.delete(self._as_path(self.child(name)), True)
