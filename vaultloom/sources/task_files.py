"""Executor-side file I/O for file systems supported by PyArrow."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def whole_file(file_system: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so it appears at ``path`` only when complete and task retries are safe."""
    # Object stores make a file visible only on close; other file systems need a rename for that.
    needs_rename = file_system.type_name in ("local", "hdfs")
    parent_dir = path.rpartition("/")[0]
    write_path = f"{parent_dir}/_{uuid.uuid4().hex}" if needs_rename else path
    if needs_rename:
        file_system.create_dir(parent_dir)
    with file_system.open_output_stream(
        write_path, compression=None, buffer_size=1 << 16
    ) as stream:
        yield stream
    if needs_rename:
        file_system.move(write_path, path)
