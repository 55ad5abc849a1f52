"""Folder operations built on the Hadoop FileSystem API, so they work on any storage Spark can write to."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)


class Folder:
    """A path on a Hadoop-compatible file system, resolved with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which any cluster node can resolve."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def create(self) -> None:
        """Create the folder and its parents."""
        self._files.mkdirs(self._path)

    def read_file(self) -> bytes:
        """Read the whole file into memory. Intended for small files."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_file(self, content: bytes) -> None:
        """Write a small file, failing if the path already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Rename the folder, creating the parent of the target if needed."""
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self._path} to {target._path}")


class TemporaryFolder(Folder):
    """A new folder with a random name. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/foreloom-{uuid4().hex}"
        super().__init__(spark, self.path)
        self.create()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._files.deleteOnExit(self._path)


def get_sibling_path(path: str, folder: str) -> str:
    """Return the matching path inside a sibling folder: ``out/table`` becomes ``out/<folder>/table``."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{folder}/{name}"


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path, then move it to ``path`` once the write succeeds.

    Readers never see partial output, and an interrupted write leaves the previous output in place.
    Nothing is deleted: the previous output is moved to a sibling ``_replaced`` folder.
    """
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    staging_path = f"{get_sibling_path(path, '_staging')}-{version}"
    yield staging_path
    target = Folder(spark, path)
    if target.exists():
        backup_path = f"{get_sibling_path(path, '_replaced')}-{version}"
        logger.info(
            "%s takes the place of %s, which moves to %s and is no longer read",
            staging_path,
            path,
            backup_path,
        )
        target.move_to(Folder(spark, backup_path))
    Folder(spark, staging_path).move_to(target)
