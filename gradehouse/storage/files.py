"""Small-file I/O through the Hadoop FileSystem API, so any path Spark can read works with the same credentials."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# Parquet v2 delta-encodes IDs and keys, whereas v1 stores each value in full.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class Location:
    """A file or directory on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def read_start(self, num_bytes: int) -> bytes:
        """Read up to `num_bytes` bytes from the start of this file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with the given text. An existing file is never overwritten."""
        fs, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"another writer has just created {self.path}")

    def move_to(self, target: "Location") -> None:
        """Move this file or directory within the same file system. An existing target is never overwritten."""
        (fs, path), (_, target_path) = self._resolve(), target._resolve()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"{self.path} can't be moved to {target.path}")

    def temporary_child(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        fs, path = child._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return child

    @contextmanager
    def transient_child(self, prefix: str) -> Iterator["Location"]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        child = self.temporary_child(prefix)
        fs, path = child._resolve()
        try:
            yield child
        finally:
            fs.delete(path, True)


class Manifest:
    """Commit log of versioned JSON documents. The latest version identifies a directory's current files.

    If a job fails before `commit`, readers still see the previous state and the job can safely be rerun.
    """

    def __init__(self, folder: Location):
        self._log = folder / "_manifests"
        self._version: int | None = None
        self._content: dict[str, Any] | None = None

    def _file(self, version: int) -> Location:
        return self._log / f"{version:010d}.json"

    def current(self) -> dict[str, Any] | None:
        """Return the latest committed content, or None before the first commit."""
        version = self._version
        if version is None:
            manifest_files = [
                name for name in self._log.names() if name.endswith(".json")
            ]
            version = (
                int(manifest_files[-1].removesuffix(".json")) if manifest_files else 0
            )
        while self._file(version + 1).exists():
            version += 1
        if version and version != self._version:
            self._content = json.loads(self._file(version).read_text())
        self._version = version
        return self._content

    def commit(self, content: dict[str, Any]) -> None:
        """Commit `content` as the next version. Fail if another writer has committed since the last `current` call."""
        if self._version is None:
            self.current()
        version = self._version + 1
        self._file(version).create_text(json.dumps(content, indent=1))
        self._content, self._version = content, version


def unique_folder_name() -> str:
    """Generate a unique directory name for a single write."""
    return f"write=w{uuid.uuid4().hex}"
