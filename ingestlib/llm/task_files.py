"""Binary files that tasks write and read in a shared folder, on any file system that Arrow can reach."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

_BUFFER_BYTES = 2**20


@contextmanager
def create(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears whole or not at all, so that a task can be lost midway and run again."""
    files, path = _resolve_path(folder, name)
    files.create_dir(posixpath.dirname(path))
    draft = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.draft")
    with files.open_output_stream(
        draft, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    files.move(draft, path)


def open_seekable(folder: str, name: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    files, path = _resolve_path(folder, name)
    return files.open_input_file(path)


def open_sequential(folder: str, name: str) -> pa.NativeFile:
    """Open a file for buffered reading from its start."""
    files, path = _resolve_path(folder, name)
    return files.open_input_stream(path, compression=None, buffer_size=_BUFFER_BYTES)


def _resolve_path(folder: str, name: str) -> tuple[FileSystem, str]:
    """``folder`` names its file system, as ``Folder.location`` does. What Hadoop calls s3a is s3 to Arrow."""
    return FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", f"{folder}/{name}"), safe="/:@")
    )
