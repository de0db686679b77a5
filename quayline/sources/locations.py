"""Basic file operations on any Spark-accessible file system, and shared scratch directories."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cached_property
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quayline.errors import ConfigError

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def folder_name(value: str) -> str:
    """Percent-encode a value for use as a single, non-hidden directory name."""
    unsafe_pattern = r"^[._]|[^\w.\-\x80-\U0010ffff]"
    return re.sub(unsafe_pattern, lambda match: f"%{ord(match.group()):02X}", value)


def without_wildcards(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def uri_to_path(uri: Column) -> Column:
    """Convert a file URI reported by Spark to the format of ``Location.qualified_path``."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), ":///", ":/"
    )


class Location:
    """A file or directory path. Deletion is intentionally not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def of_uri(cls, spark: SparkSession, uri: str) -> "Location":
        """Create a location from a percent-encoded file URI reported by Spark."""
        return cls(spark, unquote(uri))

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified_path(self) -> str:
        """Return the canonical, fully qualified path."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def uri(self) -> str:
        """Return the percent-encoded URI, as Spark reports it."""
        return self._hadoop_path.toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the directory entries that start with ``prefix``."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        entry_names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in entry_names if name.startswith(prefix))

    def make_folder(self) -> None:
        if not self.exists():
            self._file_system.mkdirs(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this location."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        """Create this file with an atomic rename. Return False if another writer created it first."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists() and self._file_system.rename(
            temp_file._hadoop_path, self._hadoop_path
        )


class ScratchFolder(Location):
    """A uniquely named temporary directory that only this application writes to."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(
            parent.spark, f"{parent.path}/{folder_name(prefix)}-{uuid4().hex}"
        )

    def remove_later(self) -> None:
        """Delete the written directory when its ``scratch_scope`` or the application exits."""
        if scope := _SCRATCH_SCOPE.get():
            scope.callback(self._file_system.delete, self._hadoop_path, True)
        else:
            self._file_system.deleteOnExit(self._hadoop_path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up intermediate results when the block exits, for example after a micro-batch."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def scratch(spark: SparkSession, prefix: str) -> ScratchFolder:
    """A new folder that every executor can reach, under ``spark.checkpoint.dir``.

    Only a local session that has no such setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ConfigError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayline-"))
        checkpoint_dir = sc.getCheckpointDir()
    return ScratchFolder(Location(spark, checkpoint_dir) / "quayline", prefix)
