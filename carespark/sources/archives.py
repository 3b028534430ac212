"""Non-recursive extraction of zip archives. Archives are detected by file signature, never by name."""

from __future__ import annotations

import hashlib
import lzma
import math
import re
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.formats import BadFileError
from carespark.functions import paths
from carespark.functions.signatures import ZIP_SIGNATURE
from carespark.operators.rowwise import flat_map_rows
from carespark.operators.sizing import repartition_files, num_file_partitions
from carespark.session import new_scratch_folder, get_parallelism, write_through
from carespark.sources import folders, storage
from carespark.sources.files import (
    hashed_file_name,
    is_safe_relative_path,
    map_files,
    stage_content,
)
from carespark.validation import require_column

LINEAGE_SCHEMA = (
    "path string, original_path string, member string, local_path string, length bigint, hash string, "
    "source_length bigint, modification_time timestamp, error string"
)
_OBJECT_SCHEMA = (
    "member string, location string, size bigint, hash string, error string"
)
DAMAGED_MEMBER_ERROR = "archive member is damaged or encrypted"
MEMBERS_PER_TASK = 2000
BYTES_PER_TASK = 256 << 20
# Exceptions raised by zipfile for corrupt or encrypted archives and unsupported compression methods.
_DAMAGED_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    ValueError,
    NotImplementedError,
    RuntimeError,
)


@contextmanager
def _open_archive(source: bytes | str) -> Iterator[zipfile.ZipFile | None]:
    """Yield the open archive, or None if the file is missing, isn't a zip or has no readable central directory."""
    try:
        file = storage.open_file(source)
    except BadFileError:
        yield None
        return
    with file:
        try:
            archive = zipfile.ZipFile(file) if file.read(4) == ZIP_SIGNATURE else None
        except _DAMAGED_ARCHIVE_ERRORS:
            archive = None
        yield archive


def _is_extractable(name: str) -> bool:
    """Return whether to extract a member. Folders, dotfiles and path traversal names are excluded."""
    last_segment = name.rpartition("/")[2]
    return (
        is_safe_relative_path(name)
        and last_segment != ""
        and not last_segment.startswith(".")
    )


def _list_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    """Return the extractable members, deduplicated by name, keeping the last occurrence."""
    return list(
        {
            member.filename: member
            for member in archive.infolist()
            if _is_extractable(member.filename)
        }.values()
    )


def _copy_and_hash(source, target=None) -> str:
    digest = hashlib.sha1()
    for block in storage.blocks(source):
        digest.update(block)
        if target is not None:
            target.write(block)
    return digest.hexdigest()


def _safe_member_name(member: str) -> str:
    """Return a flat, sanitized file name that is unique within the archive."""
    sanitized_name = re.sub(r"[^\w.-]", "_", member.rpartition("/")[2], flags=re.ASCII)[
        -100:
    ]
    return f"{hashlib.sha1(member.encode()).hexdigest()[:20]}-{sanitized_name}"


def _plan_splits(members_per_task: int, path: str) -> Iterator[tuple[int, int]]:
    """Yield ``(part, parts)``, the split index and count, for each split of an archive, or ``(0, 0)`` for other files."""
    with _open_archive(path) as archive:
        if archive is None:
            yield 0, 0
            return
        members = _list_members(archive)
    estimated_splits = max(
        len(members) / members_per_task,
        sum(member.file_size for member in members) / BYTES_PER_TASK,
    )
    num_splits = min(math.ceil(estimated_splits), len(members))
    for split_index in range(num_splits):
        yield split_index, num_splits


class _StoredObject(NamedTuple):
    """An archive member or pass-through file, with its storage location."""

    member: str | None
    location: str | None
    size: int
    hash: str | None = None
    error: str | None = None


def _hash_file(path: str, length: int) -> _StoredObject:
    try:
        with storage.open_file(path) as file:
            return _StoredObject(None, path, length, _copy_and_hash(file))
    except BadFileError as error:
        return _StoredObject(None, path, length, error=str(error))


def _extract_member(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, folder: str
) -> _StoredObject:
    location = f"{folder}/{_safe_member_name(member.filename)}"
    try:
        with archive.open(member) as source, storage.create_file(location) as target:
            return _StoredObject(
                member.filename,
                location,
                member.file_size,
                _copy_and_hash(source, target),
            )
    except _DAMAGED_ARCHIVE_ERRORS:
        return _StoredObject(
            member.filename, None, member.file_size, error=DAMAGED_MEMBER_ERROR
        )


def _extract_split(
    path: str, split_index: int, num_splits: int, folder: str
) -> Iterator[_StoredObject]:
    with _open_archive(path) as archive:
        members = _list_members(archive)
        for member in members[
            len(members)
            * split_index
            // num_splits : len(members)
            * (split_index + 1)
            // num_splits
        ]:
            yield _extract_member(archive, member, folder)


def extract_archives(
    files: DataFrame,
    target: str,
    hash_other_files: bool = True,
    members_per_task: int = MEMBERS_PER_TASK,
) -> DataFrame:
    """Extract the listed archives into ``target`` and return a lineage row for every object.

    ``files`` has ``path``, ``modification_time`` and ``length``, and may be a streaming DataFrame. A member's
    ``path`` is ``<archive path>/<member name>``, and ``local_path`` is its extracted location. Other files pass
    through. Corrupt members still get a row, with ``error`` set.

    A first pass reads only each archive's central directory to plan splits, so that large archives are
    extracted in parallel. Only paths are shuffled, and members are copied in small blocks.
    """
    require_column(files, "path", "string")
    target = folders.qualify_path(files.sparkSession, target)

    def extract(path, length, archive_id, split_index, num_splits):
        if num_splits:
            yield from _extract_split(
                path, split_index, num_splits, f"{target}/{archive_id}"
            )
        else:
            yield (
                _hash_file(path, length)
                if hash_other_files
                else _StoredObject(None, path, length)
            )

    file_columns = ["path", "modification_time", "length"]
    splits = flat_map_rows(
        files,
        partial(_plan_splits, members_per_task),
        ["path"],
        "part int, parts int",
        file_columns,
    )
    # Include the length and modification time, so that an archive overwritten in place gets a new output folder.
    archive_id = F.expr(
        "sha1(concat_ws(':', path, length, unix_micros(modification_time)))"
    )
    extracted = flat_map_rows(
        splits.repartition(num_file_partitions(files), "path", "part"),
        extract,
        ["path", "length", archive_id, "part", "parts"],
        _OBJECT_SCHEMA,
        file_columns,
    )
    return extracted.select(
        F.concat_ws("/", "path", "member").alias("path"),
        F.col("path").alias("original_path"),
        "member",
        paths.local_path("location").alias("local_path"),
        F.col("size").alias("length"),
        "hash",
        F.col("length").alias("source_length"),
        "modification_time",
        "error",
    )


def unpack(files: DataFrame) -> DataFrame:
    """Return the ``path``, ``local_path`` and ``error`` of every object, for analyses that read objects repeatedly.

    Archives are extracted once into the shared scratch space, with large ones split across tasks. A corrupt
    member has an ``error`` and a null ``local_path``. Call this inside a ``workspace`` to clean up extracted files.
    """
    spark = files.sparkSession
    target = new_scratch_folder(spark, "members")

    def extract(source, path, split_index, num_splits):
        if num_splits:
            yield from _extract_split(
                source, split_index, num_splits, f"{target}/{hashed_file_name(path)}"
            )
        else:
            yield _StoredObject(None, source, 0)

    splits = map_files(
        stage_content(files),
        partial(_plan_splits, MEMBERS_PER_TASK),
        "part int, parts int",
    )
    repartitioned = splits.repartition(get_parallelism(spark), "path", "part")
    objects = map_files(
        repartitioned, extract, _OBJECT_SCHEMA, ["path", "part", "parts"], keep=["path"]
    )
    object_paths = objects.selectExpr(
        "concat_ws('/', path, member) AS path", "location AS local_path", "error"
    )
    return repartition_files(write_through(object_paths))


def iter_objects(
    source: bytes | str,
) -> Iterator[tuple[str | None, bytes | str | None]]:
    """Yield ``(name, content)`` for each archive member, or ``(None, source)`` if the source is not an archive.

    Intended to run inside a task. The content of a corrupt member is None.
    """
    with _open_archive(source) as archive:
        for member in [None] if archive is None else _list_members(archive):
            try:
                content = archive.read(member) if member else source
            except _DAMAGED_ARCHIVE_ERRORS:
                content = None
            yield member and member.filename, content


def _iter_skipped_members(source: bytes | str) -> Iterator[tuple[str, int, str]]:
    with _open_archive(source) as archive:
        extractable_members = set(_list_members(archive)) if archive else ()
        for member in archive.infolist() if archive else ():
            name, size = member.filename, member.file_size
            if not is_safe_relative_path(name):
                yield name, size, "name leads outside the archive"
            elif not _is_extractable(name):
                yield name, size, (
                    "entry is a folder" if name.endswith("/") else "name is hidden"
                )
            elif member not in extractable_members:
                yield name, size, "a later member has the same name"
            else:
                try:
                    with archive.open(member) as content:
                        _copy_and_hash(content)
                except _DAMAGED_ARCHIVE_ERRORS:
                    yield name, size, DAMAGED_MEMBER_ERROR


def list_skipped_members(files: DataFrame) -> DataFrame:
    """Return the archive ``path``, ``member``, ``length`` and ``reason`` for every entry that is not extracted."""
    return map_files(
        files,
        _iter_skipped_members,
        "member string, length bigint, reason string",
        keep=["path"],
    )
