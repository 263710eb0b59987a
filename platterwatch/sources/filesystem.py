"""Lightweight metadata operations using the Hadoop FileSystem API."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self) -> "Folder":
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._to_path(self.path))
        return self

    def has(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self / name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths matching a glob; empty if the directory is missing."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(self._to_path(self / pattern)) or []
        paths = (status.getPath().toString() for status in statuses)
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._to_path(self.path)).toString()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        stream = self._fs.create(self._to_path(self / name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_in(self, source: str, name: str) -> None:
        """Move a fully written file or directory into this directory with a single rename."""
        if self.has(name):
            raise FileExistsError(self / name)
        if not self._fs.rename(self._to_path(source), self._to_path(self / name)):
            raise OSError(f"could not move {source} to {self / name}")
