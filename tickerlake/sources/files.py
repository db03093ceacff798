"""File system operations that Spark's DataFrame reader and writer don't provide."""

from pyspark.sql import SparkSession


class FileSystemClient:
    """A client for small-file operations on the Hadoop file system of `root`. It never deletes."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._conf = sc._jsc.hadoopConfiguration()
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(self._conf)

    def absolute(self, path: str) -> str:
        """Return the fully qualified URI of `path`, which may be on another file system."""
        hadoop_path = self._path(path)
        return (
            hadoop_path.getFileSystem(self._conf).makeQualified(hadoop_path).toString()
        )

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, in sorted order."""
        statuses = self._system.listStatus(self._path(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, path: str) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if `target` already exists."""
        target_path = self._path(target)
        if self._system.exists(target_path):
            raise FileExistsError(target)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")
