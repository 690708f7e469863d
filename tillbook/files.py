"""Minimal file operations for any Hadoop-compatible file system that Spark can access."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = self._hadoop("Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which identifies the same folder on every node."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._hadoop("FileUtil").stat2Paths(self._fs.listStatus(self._path))
        if not len(entries):
            return []
        # Fetch all paths as one "{path,path}" string to avoid several JVM calls per entry.
        paths = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            entries
        )
        return f",{paths[1:-1]}".split(f",{entries[0].getParent().toString()}/")[1:]

    def touch(self, name: str) -> None:
        """Create an empty file in the folder. This is atomic on every file system."""
        self._fs.create(self._hadoop("Path")(self._path, name), False).close()

    def signature(self) -> str:
        """Return a size and mtime fingerprint that changes when the file or folder is rewritten."""
        size = self._fs.getContentSummary(self._path).getLength()
        return f"{size}@{self._fs.getFileStatus(self._path).getModificationTime()}"

    def move_to(self, path: str) -> None:
        """Rename the folder to a path that does not exist yet."""
        target = self._hadoop("Path")(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise OSError(f"could not rename {self._path.toString()} to {path}")

    def _hadoop(self, class_name: str):
        return getattr(self._jvm, f"org.apache.hadoop.fs.{class_name}")


class TemporaryFolder(Folder):
    """A new folder under ``parent``, deleted by :meth:`remove` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/tillbook-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
