"""Directory listing, small-file I/O and journals on any file system configured in Spark."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Object store URI schemes that differ between Hadoop and Arrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_arrow_uri(uri: str) -> str:
    """Convert a Hadoop URI to its Arrow equivalent."""
    scheme, _, rest = uri.partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def resolve_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve ``Folder.uri()`` to a file system and path for Python workers, which lack a JVM."""
    return FileSystem.from_uri(to_arrow_uri(uri))


class Folder:
    """A Hadoop file system directory whose entries are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._entry(".").getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._path_class(self.path)).getLength()

    def create(self) -> Folder:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._entry("."))
        return self

    def uri(self) -> str:
        return (
            self._system.makeQualified(self._path_class(self.path))
            .toUri()
            .toASCIIString()
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)
        statuses = self._system.globStatus(
            self._path_class(f"{escaped_path}/{pattern}")
        )
        if not statuses:
            return []
        # Fetch all paths from the JVM in a single Py4J call.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in joined.split("\0"))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file atomically."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        target_path = self._entry(name)
        stream = self._system.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(temp_path, target_path):
            raise OSError(f"could not write {self.path}/{name}")


class Journal:
    """An append-only log of states, stored as small, immutable, atomically written JSON files.

    Entries are numbered from 1. The latest is found by exponential search over file names, which
    takes only a few existence checks and avoids a directory listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        on_append: Callable[[], None] | None = None,
    ):
        self._folder = Folder(spark, path)
        self._on_append = on_append
        self._newest: tuple[int, dict] = 0, {}

    def _lacks(self, version: int) -> bool:
        return not self._folder.has(f"{version:010}.json")

    def _entry(self, version: int) -> dict:
        return (
            json.loads(self._folder.read_text(f"{version:010}.json")) if version else {}
        )

    def __len__(self) -> int:
        version, stride = self._newest[0], 1
        while not self._lacks(version + stride):
            stride *= 2
        if stride > 1:
            search_range = range(version + stride // 2 + 1, version + stride)
            version = (
                search_range.start
                - 1
                + bisect_left(search_range, True, key=self._lacks)
            )
            self._newest = version, self._entry(version)
        return version

    def latest(self) -> dict:
        """Return the latest state, or an empty dict if there is none."""
        return self._newest[1] if len(self) else {}

    def _count_before(self, predicate: Callable[[dict], bool]) -> int:
        return bisect_left(
            range(1, len(self) + 1), True, key=lambda n: predicate(self._entry(n))
        )

    def first_where(self, predicate: Callable[[dict], bool]) -> dict:
        """Return the first matching state, or an empty dict if there is none.

        Uses binary search, so once ``predicate`` is true it must stay true for all later states.
        """
        index = self._count_before(predicate)
        return self._entry(index + 1) if index < len(self) else {}

    def last_where(self, predicate: Callable[[dict], bool]) -> dict:
        """Return the last matching state, or an empty dict if there is none.

        Uses binary search, so once ``predicate`` is false it must stay false for all later states.
        """
        return self._entry(self._count_before(lambda state: not predicate(state)))

    def append(self, state: dict) -> None:
        version = len(self) + 1
        self._folder.write_text(f"{version:010}.json", json.dumps(state))
        self._newest = version, state
        if self._on_append:
            self._on_append()
