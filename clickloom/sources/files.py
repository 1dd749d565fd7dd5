"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

from copy import copy
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit

# The directory name Spark uses for a null or empty partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark ignores entries that start with a dot or an underscore.
_VISIBLE_FILE_GLOB = "[!._]*"


class Folder:
    """A directory on cluster storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._to_path = self._hadoop.Path
        self._root = self._to_path(self.path)
        self._storage = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Folder":
        child = copy(self)
        child.path = f"{self.path}/{name}"
        child._root = self._to_path(child.path)
        return child

    def exists(self) -> bool:
        return self._storage.exists(self._root)

    def qualified(self) -> str:
        """Return the fully qualified URI, which any process can open."""
        return self._storage.makeQualified(self._root).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._storage.getContentSummary(self._root).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        return sorted(status.getPath().getName() for status in self._listing())

    def count(self) -> int:
        """Count the non-hidden entries without fetching their names."""
        return len(self._listing())

    def signature(self) -> str:
        """Return a fingerprint that changes on append or overwrite, since each Spark write uses new file names."""
        statuses = self._listing()
        return (
            f"{len(statuses)}:{statuses[0].getPath().getName()}"
            if len(statuses)
            else ""
        )

    def any_file(self) -> str | None:
        """Return the path of one data file at or below this path, without listing the whole tree."""
        if self._storage.isFile(self._root):
            return self.path
        child_files = (
            (self / status.getPath().getName()).any_file() for status in self._listing()
        )
        return next(filter(None, child_files), None)

    def partition_names(self, column: str) -> list[str]:
        """Return the names of the `column=value` partition directories."""
        return [name for name in self.names() if name.startswith(f"{column}=")]

    def read_text(self, name: str) -> str:
        stream = self._storage.open((self / name)._root)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_file = self / f".{name}.draft"
        stream = self._storage.create(temp_file._root, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file._rename(self / name)

    def move_to(self, target: "Folder") -> None:
        """Move this file or directory to `target` with a single rename."""
        self._storage.mkdirs(target._root.getParent())
        self._rename(target)

    def merge_into(self, target: "Folder") -> None:
        """Move this directory to `target`, or move its entries there if `target` already exists."""
        if not target.exists():
            self.move_to(target)
        for name in self.names():
            (self / name)._rename(target / name)

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on directories created and written by the current run."""
        self._storage.delete(self._root, True)

    def _rename(self, target: "Folder") -> None:
        if target.exists() or not self._storage.rename(self._root, target._root):
            raise FileExistsError(
                f"cannot create {target.path}: is another run writing there?"
            )

    def _listing(self):
        return (
            self._storage.listStatus(
                self._root, self._hadoop.GlobFilter(_VISIBLE_FILE_GLOB)
            )
            if self.exists()
            else []
        )


def partition_value(path: str) -> str:
    """Parse the partition value from a `column=value` directory path."""
    value = unquote(path.rpartition("=")[2])
    return "" if value == _NULL_PARTITION else value


def text_partition(column: str) -> Column:
    """Restore empty strings in a non-nullable string partition column, since Spark reads them back as null."""
    return coalesce(column, lit(""))
