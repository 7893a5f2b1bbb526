"""File operations for any Hadoop-compatible file system that Spark can access."""

import re
from functools import cached_property
from urllib.parse import unquote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, regexp_replace, substr

# Disable the ``_SUCCESS`` marker for writes that signal completion in another way.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Spark may report the same file's URI with either one or three slashes after the scheme.
_URI_SCHEME_PATTERN = r"^[^:/]+:/+"


def uri_to_path(uri: str) -> str:
    """Decode a file URI reported by Spark into a path."""
    return unquote(uri)


def literal_path(uri: str) -> str:
    """Convert a file URI to a path with glob characters escaped for Spark's readers."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", uri_to_path(uri))


class Folder:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path = self._resolve(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        if not len(paths):
            return []
        # Fetch the listing as one string, "{a,b}", because a Py4J call per entry is slow for a long-lived table.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        parent = paths[0].getParent().toString().rstrip("/")
        return f",{listing[1:-1]}".split(f",{parent}/")[1:]

    def numbers(self, prefix: str = "") -> list[int]:
        """Return the sorted numbers parsed from entries named ``<prefix><number>``, with an optional extension."""
        matches = (
            re.fullmatch(rf"{prefix}(-?\d+)(\.\w+)?", name) for name in self.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def rename_if_there(self, path: str) -> None:
        """Rename the folder to an unused path. Do nothing if it is missing, e.g. after a concurrent rename."""
        try:
            is_renamed = self.exists() and self._files.rename(
                self._path, self._resolve(path)
            )
        except Py4JJavaError:
            if self.exists():
                raise
            return
        if not is_renamed and self.exists():
            raise OSError(f"could not rename {self.path} to {path}")

    def modified(self) -> float:
        """Return the modification time in seconds since the epoch."""
        return self._files.getFileStatus(self._path).getModificationTime() / 1000

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def relative(self, uri: str) -> str:
        """Return a file's URL-encoded path relative to this folder."""
        return re.sub(_URI_SCHEME_PATTERN, "", uri)[self._prefix_length :]

    def relative_file_name(self) -> Column:
        """Return a column with the URL-encoded path of each row's source file, relative to this folder."""
        return substr(
            regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, ""),
            lit(self._prefix_length + 1),
        )

    @cached_property
    def _prefix_length(self) -> int:
        return (
            len(
                re.sub(
                    _URI_SCHEME_PATTERN,
                    "",
                    self._files.makeQualified(self._path).toUri().toString(),
                ).rstrip("/")
            )
            + 1
        )

    def _resolve(self, path: str):
        return getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)


class ManagedFolder(Folder):
    """A uniquely named folder owned by this process. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")

    def move_to(self, path: str) -> bool:
        """Try to move to ``path`` and return whether it was free. This instance always tracks its own folder."""
        target = self._resolve(path)
        nested_path = f"{path}/{self._path.getName()}"
        if self._files.exists(target):
            return False
        if not self._files.rename(self._path, target):
            raise OSError(f"could not rename {self.path} to {path}")
        # If a concurrent writer created the target first, the rename has nested this folder inside it.
        won_race = not self._files.exists(self._resolve(nested_path))
        self.path = path if won_race else nested_path
        self._path = self._resolve(self.path)
        return won_race

    def remove(self, subpath: str = "") -> None:
        """Recursively delete the folder, or only ``subpath`` if given."""
        self._files.delete(
            self._resolve(f"{self.path}/{subpath}") if subpath else self._path, True
        )

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)
