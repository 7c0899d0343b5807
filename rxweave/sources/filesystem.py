"""File system operations that DataFrame readers and writers do not provide."""

import re
from collections.abc import Iterator

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

_SEPARATOR = "\0"


class Folder:
    """A folder on any Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._context = spark.sparkContext
        self._hadoop = self._context._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._root = self._new_path(path)
        self._system = self._root.getFileSystem(
            self._context._jsc.hadoopConfiguration()
        )

    def _path(self, name: str):
        return self._new_path(self._root, name)

    def address(self) -> str:
        """Return the fully qualified URI, which is interpreted the same way on every machine."""
        return self._system.makeQualified(self._root).toString()

    def create(self) -> None:
        self._system.mkdirs(self._root)

    def has(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted names directly in a subfolder, or an empty list if it is missing."""
        if not self.has(subfolder):
            return []
        # Concatenate the paths in the JVM so that even a large listing takes a single Py4J call.
        paths = self._hadoop.FileUtil.stat2Paths(
            self._system.listStatus(self._path(subfolder))
        )
        joined = self._context._jvm.scala.Predef.genericWrapArray(paths).mkString(
            _SEPARATOR
        )
        return sorted(
            path.rpartition("/")[2] for path in joined.split(_SEPARATOR) if path
        )

    def files(self) -> Iterator[tuple[str, int]]:
        """Yield the name and modification time (ms) of each file directly in the folder."""
        statuses = self._system.listStatusIterator(self._root)
        while statuses.hasNext():
            if (status := statuses.next()).isFile():
                yield status.getPath().getName(), status.getModificationTime()

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or the total size of all files under a subfolder."""
        return self._system.getContentSummary(self._path(name)).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path(name), False).close()

    def remove(self, subfolder: str) -> None:
        """Recursively delete a uniquely named subfolder that the caller has just created."""
        self._system.delete(self._path(subfolder), True)


def is_mounted(uri: str) -> bool:
    """Return whether a `Folder.address` URI is on a local disk or an OS-mounted network disk."""
    return uri.startswith("file:")


def resolve_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a `Folder.address` URI to a PyArrow file system and path for use in a task."""
    scheme, authority, path = re.fullmatch(r"(?s)(\w+):(?://([^/]*))?(.*)", uri).groups(
        ""
    )
    if scheme == "file":
        return LocalFileSystem(), path
    fs, root = FileSystem.from_uri(f"{re.sub('^s3[an]$', 's3', scheme)}://{authority}/")
    return fs, root.rstrip("/") + path
