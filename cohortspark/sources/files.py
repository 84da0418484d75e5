"""Small-file operations on any Hadoop-compatible file system: local, HDFS or object store."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Path arguments are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def path(self, rel_path: str) -> str:
        """Return the full path, for use with Spark readers and writers."""
        return f"{self.location}/{rel_path}"

    def exists(self, rel_path: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._fs.exists(self._hadoop_path(rel_path))

    def absolute(self) -> str:
        """Return the directory's fully qualified URI, as required by the catalog."""
        return self._fs.makeQualified(self._path_class(self.location)).toString()

    def names(self, rel_path: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it doesn't exist."""
        directory = self._hadoop_path(rel_path)
        if not self._fs.exists(directory):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(directory)
        )

    def size(self, rel_path: str) -> int:
        """Return the total size in bytes of all files under a path."""
        return self._fs.getContentSummary(self._hadoop_path(rel_path)).getLength()

    def move(self, src: str, dst: str) -> None:
        """Rename ``src`` to ``dst``, which must not already exist."""
        target = self._hadoop_path(dst)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._hadoop_path(src), target
        ):
            raise OSError(f"Cannot move {self.path(src)} to {self.path(dst)}.")

    def new_subfolder(self, prefix: str) -> str:
        """Generate a unique relative path with the given prefix."""
        rel_path = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(rel_path)
        return rel_path

    def read_text(self, rel_path: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._hadoop_path(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, rel_path: str, text: str) -> None:
        """Atomically create a small text file, which must not already exist."""
        target = self._hadoop_path(rel_path)
        temp_path = self._path_class(target.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(f"Another job has written {self.path(rel_path)}.")
        self._made.add(rel_path)

    def remove_if_own(self, rel_path: str) -> None:
        """Delete a path only if it or its parent directory was created through this instance."""
        if self._made.intersection([rel_path, rel_path.rpartition("/")[0]]):
            self._fs.delete(self._hadoop_path(rel_path), True)
            self._made.discard(rel_path)

    def _hadoop_path(self, rel_path: str):
        return self._path_class(self.path(rel_path))
