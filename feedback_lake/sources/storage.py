"""Directory operations and I/O for small JSON documents on any Hadoop-compatible file system."""

import json
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


def to_json(document: Any) -> str:
    """Serialize a document as strict JSON, with timestamps in ISO 8601 UTC."""

    def serialize_datetime(timestamp: datetime) -> str:
        return timestamp.astimezone(timezone.utc).isoformat()

    return (
        json.dumps(document, indent=2, allow_nan=False, default=serialize_datetime)
        + "\n"
    )


@dataclass(frozen=True)
class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is an existing directory."""
        return self._system.isDirectory(self._path)

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or an empty list for a missing directory."""
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        entries = self._system.listStatus(self._path, glob_filter)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def rename(self, target: "Location") -> None:
        """Rename this file to `target`, which must not already exist."""
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Load a small JSON document."""
        return json.loads(self.read_bytes())

    def write_json(self, document: Any) -> None:
        """Write a JSON document, overwriting any existing file."""
        content = to_json(document).encode()
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def commit_json(self, document: Any) -> None:
        """Atomically create a JSON commit marker by writing a temporary file and renaming it."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        temp_file.write_json(document)
        temp_file.rename(self)


class TemporaryFolder:
    """A temporary directory, created under a unique name so that it is always safe to delete."""

    def __init__(self, parent: Location, prefix: str):
        self.location = parent / f"{prefix}-{uuid.uuid4().hex}"
        self.location._system.mkdirs(self.location._path)
        self.location._system.deleteOnExit(self.location._path)

    def remove(self) -> None:
        """Delete the directory immediately rather than on application exit."""
        self.location._system.delete(self.location._path, True)
