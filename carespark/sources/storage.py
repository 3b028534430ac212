"""Executor-side utilities for reading and writing individual files."""

from __future__ import annotations

import errno
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import lru_cache
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

from carespark.formats import BadFileError

BLOCK_BYTES = 1 << 20
# Name prefix of a job's workspace folder, and the marker file that exists until the workspace is released.
WORKSPACE_LABEL, OPEN_MARK = "workspace", "_open"
_WORKSPACE_PATH_PATTERN = re.compile(
    rf".*/{WORKSPACE_LABEL}\.[0-9a-f]{{32}}/", re.DOTALL
)
_LISTING_BATCH_SIZE = 1000
_REMOTE_URI_PATTERN = re.compile(r"([a-z][a-z0-9+.-]*)://([^/]*)/(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Errors meaning no file exists at the path. Any other error may be transient, so it fails the task to trigger a retry.
_FILE_NOT_FOUND_ERRNOS = {errno.ENOENT, errno.ENOTDIR, errno.EISDIR, errno.ENAMETOOLONG}


@lru_cache(maxsize=64)
def _get_remote_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    uri_match = _REMOTE_URI_PATTERN.fullmatch(path)
    if uri_match is None or uri_match[1] == "file":
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)
    filesystem, root = _get_remote_filesystem(uri_match[1], uri_match[2])
    return filesystem, f"{root.rstrip('/')}/{uri_match[3]}"


def file_info(path: str | None) -> fs.FileInfo | None:
    """Return a file's size and modification time, or None if no file exists at the path."""
    if not path or "\0" in path:
        return None
    try:
        filesystem, fs_path = _resolve_filesystem(path)
        info = filesystem.get_file_info(fs_path)
    except pa.ArrowInvalid:
        return None
    except OSError as error:
        if error.errno in _FILE_NOT_FOUND_ERRNOS:
            return None
        raise
    return info if info.is_file else None


def list_folder(path: str, may_be_gone: bool = False) -> Iterator[fs.FileInfo]:
    """Yield a folder's direct children. Mounted storage is listed in batches to keep memory usage bounded."""
    filesystem, fs_path = _resolve_filesystem(f"{path}/")
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from filesystem.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=may_be_gone)
        )
        return
    with suppress(*[FileNotFoundError] * may_be_gone), os.scandir(fs_path) as entries:
        while paths := [entry.path for entry in islice(entries, _LISTING_BATCH_SIZE)]:
            yield from filesystem.get_file_info(paths)


def stat_files(folder: str, names: Iterable[str]) -> list[fs.FileInfo]:
    """Return metadata for the named entries without listing the folder. Missing entries have type ``NotFound``."""
    filesystem, fs_path = _resolve_filesystem(f"{folder}/")
    return filesystem.get_file_info([fs_path + name for name in names])


def is_folder(entry: fs.FileInfo) -> bool:
    return entry.type == fs.FileType.Directory


def open_file(source: bytes | str | None) -> pa.NativeFile:
    """Open a seekable reader over ``source``, which is either a file's contents or its path."""
    if source is None:
        raise BadFileError("file not found")
    if isinstance(source, bytes):
        return pa.BufferReader(source)
    try:
        filesystem, fs_path = _resolve_filesystem(source)
        return filesystem.open_input_file(fs_path)
    except (OSError, pa.ArrowInvalid):
        if file_info(source) is None:
            raise BadFileError("file not found") from None
        raise


def read_bytes(source: bytes | str | None) -> bytes:
    """Read all bytes from ``source``, which is either a file's contents or its path."""
    if isinstance(source, bytes):
        return source
    with open_file(source) as file:
        return file.read()


def prefetch_if_small(
    source: bytes | str | None, limit: int = 16 * BLOCK_BYTES
) -> bytes | str:
    """Return the contents of a file of at most ``limit`` bytes to avoid reading it twice, otherwise ``source``."""
    if isinstance(source, bytes):
        return source
    with open_file(source) as file:
        return file.read() if file.size() <= limit else source


def blocks(file: BinaryIO | pa.NativeFile) -> Iterator[bytes]:
    """Yield the rest of an open file in blocks of at most ``BLOCK_BYTES``."""
    while block := file.read(BLOCK_BYTES):
        yield block


def _is_workspace_released(path: str) -> bool:
    workspace_match = _WORKSPACE_PATH_PATTERN.match(path)
    return (
        workspace_match is not None
        and file_info(workspace_match[0] + OPEN_MARK) is None
    )


@contextmanager
def create_file(path: str, buffered: bool = False) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so lost or retried tasks never leave a partial file at ``path``.

    A task that keeps running after its job has failed leaves no files in the released workspace.
    """
    if _is_workspace_released(path):
        raise OSError("The job's workspace has been released")
    filesystem, fs_path = _resolve_filesystem(path)
    folder = posixpath.dirname(fs_path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BLOCK_BYTES if buffered else None
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, fs_path)
    if _is_workspace_released(path):
        with suppress(FileNotFoundError):
            filesystem.delete_file(fs_path)


def write_bytes(path: str, content: bytes) -> None:
    with create_file(path) as stream:
        stream.write(content)
