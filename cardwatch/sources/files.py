"""Hadoop file system operations that DataFrame readers and writers don't provide."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Spark's readers skip names that begin with an underscore.
STAGING_PREFIX = "_staging-"


class Location:
    """A file or directory on storage shared by all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._hadoop_path).isFile()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus((self / pattern)._hadoop_path) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def next_numbered(self, prefix: str) -> "Location":
        """Return the next sequentially numbered path in this directory, so earlier ones aren't overwritten."""
        existing_numbers = [
            int(name.removeprefix(prefix)) for name in self.find(prefix + "[0-9]" * 6)
        ]
        return self / f"{prefix}{max(existing_numbers, default=0) + 1:06d}"

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str = "") -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_as(self, target: "Location") -> None:
        """Publish this staged file or directory by atomically renaming it to `target`."""
        if target.exists():
            raise FileExistsError(
                f"{target.path} was written by another run in the meantime"
            )
        if not self._system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not publish {self.path} as {target.path}")

    @contextmanager
    def temporary(self, prefix: str) -> Iterator["Location"]:
        """Create a uniquely named subdirectory and delete it when the context exits, even on error."""
        folder = self._new_folder(prefix)
        try:
            yield folder
        finally:
            self._system.delete(folder._hadoop_path, True)

    def cleared_on_exit(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = self._new_folder(prefix)
        self._system.deleteOnExit(folder._hadoop_path)
        return folder

    def staging(self) -> AbstractContextManager["Location"]:
        """Return a `temporary` staging directory that is hidden from readers of this directory.

        Each run cleans up its own, even on failure, so only a killed process leaves one behind. Later
        runs log a warning instead of deleting it, since it could belong to a run still in progress.
        """
        for name in self.find(f"{STAGING_PREFIX}*"):
            log.warning(
                "%s was left by another run; remove it once that run has ended",
                (self / name).path,
            )
        return self.temporary(STAGING_PREFIX)

    def _new_folder(self, prefix: str) -> "Location":
        folder = self / f"{prefix}{uuid.uuid4().hex}"
        self._system.mkdirs(folder._hadoop_path)
        return folder
