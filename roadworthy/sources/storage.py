"""Executor-side file access for what Spark's readers and writers cannot do: seek, list folders and name output files.

Locations use Spark's format, with a scheme and without percent-encoding, as returned by ``workspace.qualify_path``.
Any file system supported by PyArrow works: a local mount, HDFS, S3, GCS or Azure.
"""

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

_LOCATION_PATTERN = re.compile(
    r"(?:([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(?=/))?(.*)", re.DOTALL
)

# Maps Hadoop URI schemes to their PyArrow equivalents, where they differ.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


class DirectoryEntry(NamedTuple):
    """A file or subfolder in a directory listing."""

    name: str
    is_folder: bool
    size: int
    modified_micros: int


def open_file(location: str) -> pa.NativeFile:
    """Open a file for sequential or random access to its raw bytes."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


def memory_map_file(location: str) -> pa.NativeFile:
    """Like ``open_file``, but memory-map locally mounted files so that tasks on the same host share pages."""
    file_system, path = _resolve_filesystem(location)
    return (
        pa.memory_map(path)
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file(path)
    )


@contextmanager
def creating(location: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file that is renamed on success, so a failed task never exposes partial output."""
    file_system, path = _resolve_filesystem(location)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid4().hex}.draft"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 18
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def list_folder(location: str) -> Iterator[DirectoryEntry]:
    """List a folder's direct children, including hidden ones. Symlinks to folders are skipped to avoid cycles.

    Locally mounted folders are listed lazily, so the listing does not have to fit in memory.
    """
    file_system, path = _resolve_filesystem(location)
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            for entry in entries:
                if (
                    is_folder := entry.is_dir(follow_symlinks=False)
                ) or entry.is_file():
                    yield DirectoryEntry(
                        entry.name,
                        is_folder,
                        entry.stat().st_size,
                        entry.stat().st_mtime_ns // 1000,
                    )
    else:
        for info in file_system.get_file_info(fs.FileSelector(path)):
            yield DirectoryEntry(
                info.base_name,
                not info.is_file,
                info.size or 0,
                (info.mtime_ns or 0) // 1000,
            )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), os.path.abspath(path)
    root_uri = f"{_SCHEME_ALIASES.get(scheme, scheme)}://{authority or ''}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    file_system, base_path = _filesystem_cache[root_uri]
    return file_system, base_path.rstrip("/") + path
