"""Small-file operations on any filesystem that the Spark session can access."""

from pyspark.sql import SparkSession


class Storage:
    """Wrapper for a path's Hadoop FileSystem, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root: str = self._files.makeQualified(self._path(root)).toString()

    def make_root(self) -> None:
        """Create the root directory if it does not exist."""
        self._files.mkdirs(self._path(self.root))

    def remove_root(self) -> None:
        """Recursively delete the root directory. Only use this on a directory the caller created."""
        self._files.delete(self._path(self.root), True)

    def size(self) -> int:
        """Return the total size in bytes of all files under the root."""
        return self._files.getContentSummary(self._path(self.root)).getLength()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted basenames of the paths that match a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return [status.getPath().getName() for status in statuses]

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str, temp_path: str) -> None:
        """Create a small text file atomically by writing to ``temp_path`` and renaming it."""
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._path(path)
        if self._files.exists(target) or not self._files.rename(
            self._path(temp_path), target
        ):
            raise FileExistsError(path)
