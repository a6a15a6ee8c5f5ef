"""Byte-level access to shared files from inside a task, where Spark's readers cannot seek."""

import re

import pyarrow as pa
from pyarrow import fs

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path (not percent-encoded) to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(r"(?s)([^:]+):(//[^/]*)?(.*)", uri).groups(
        ""
    )
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority}/"
    )
    return filesystem, root.rstrip("/") + path


def open_for_reading(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def open_for_writing(uri: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)
