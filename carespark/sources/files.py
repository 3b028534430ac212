"""Utilities for files referenced by DataFrame rows: read them on executors and write one file per row."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carespark.formats import BadFileError
from carespark.functions.signatures import SIGNATURE_BYTES, file_type
from carespark.operators.rowwise import flat_map_rows
from carespark.operators.sizing import repartition_files
from carespark.session import new_scratch_folder, write_through
from carespark.sources import folders, storage
from carespark.validation import require_column


def map_files(
    files: DataFrame,
    function: Callable[..., Iterable[tuple]],
    schema: StructType | str,
    inputs: Sequence[Column | str] = (),
    keep: Sequence[str] | None = None,
    setup: Callable[[], object] | None = None,
) -> DataFrame:
    """Call ``function(source, *inputs)`` for each file. Use the :mod:`storage` functions to open ``source``.

    ``source`` is the ``content`` column if present, otherwise the ``local_path`` to open inside the task.
    Prefer paths at scale: they can be joined and shuffled without moving file contents.
    """
    source_col = "content" if "content" in files.columns else "local_path"
    require_column(files, source_col, "binary" if source_col == "content" else "string")
    keep = (
        [name for name in files.columns if name != "content"] if keep is None else keep
    )
    return flat_map_rows(files, function, [source_col, *inputs], schema, keep, setup)


def hashed_file_name(key: str) -> str:
    """Hash a string into a safe relative file name, sharded across 256 folders."""
    digest = hashlib.sha1(key.encode()).hexdigest()
    return f"{digest[:2]}/{digest}"


def stage_content(files: DataFrame) -> DataFrame:
    """Write each row's ``content`` to shared scratch storage and replace the column with ``local_path``.

    Use this before a join to avoid shuffling file contents. A DataFrame without ``content`` is returned
    unchanged. Call it inside a ``workspace``, which cleans up the staged files.
    """
    if "content" not in files.columns:
        return files
    staging_folder = new_scratch_folder(files.sparkSession, "files")

    def stage_file(content, path):
        staged_path = (
            None if content is None else f"{staging_folder}/{hashed_file_name(path)}"
        )
        if staged_path:
            storage.write_bytes(staged_path, content)
        yield (staged_path,)

    return repartition_files(
        write_through(map_files(files, stage_file, "local_path string", ["path"]))
    )


def with_content(
    df: DataFrame,
    path: str = "local_path",
    name: str = "content",
    size: int | None = None,
) -> DataFrame:
    """Add a column with each file's contents, or only its first ``size`` bytes. Missing files yield null."""
    require_column(df, path, "string")

    def read_content(file_path):
        try:
            with storage.open_file(file_path) as file:
                yield (file.read(size),)
        except BadFileError:
            yield (None,)

    return flat_map_rows(df, read_content, [path], f"`{name}` binary", df.columns)


def with_file_type(df: DataFrame, path: str = "local_path") -> DataFrame:
    """Add a ``file_type`` column detected from each file's signature (magic bytes)."""
    signatures_df = with_content(df, path, "_signature", SIGNATURE_BYTES)
    return signatures_df.withColumn("file_type", file_type("_signature")).drop(
        "_signature"
    )


def with_fingerprints(df: DataFrame, path: str = "local_path") -> DataFrame:
    """Add ``file_type``, ``file_size``, ``sha1`` and ``md5`` columns for each file. Missing files yield nulls.

    Files can be of any size, because they are hashed in blocks and only their signature bytes leave the task.
    """
    require_column(df, path, "string")

    def compute_fingerprint(file_path):
        try:
            with storage.open_file(file_path) as file:
                signature = file.read(SIGNATURE_BYTES)
                sha1 = hashlib.sha1(signature)
                md5 = hashlib.md5(signature)
                for block in storage.blocks(file):
                    sha1.update(block)
                    md5.update(block)
                yield signature, file.tell(), sha1.hexdigest(), md5.hexdigest()
        except BadFileError:
            yield None, None, None, None

    schema = "file_type binary, file_size bigint, sha1 string, md5 string"
    fingerprints_df = flat_map_rows(df, compute_fingerprint, [path], schema, df.columns)
    return fingerprints_df.withColumn("file_type", file_type("file_type"))


def with_file_status(df: DataFrame, path: str = "local_path") -> DataFrame:
    """Add ``modification_time`` and ``length`` columns for each file. Missing files yield nulls."""

    def get_status(file_path):
        info = storage.file_info(file_path)
        yield (info.mtime, info.size) if info else (None, None)

    return flat_map_rows(
        df, get_status, [path], "modification_time timestamp, length bigint", df.columns
    )


def is_safe_relative_path(name: str) -> bool:
    """Return whether the path is relative and has no ``..`` segments, which prevents path traversal."""
    return not name.startswith("/") and ".." not in name.split("/")


def export_files(
    df: DataFrame,
    folder: str,
    name: Column | str,
    content: Column | str,
    keep: Sequence[str],
) -> DataFrame:
    """Write each row's ``content`` to ``folder/name`` and return the ``keep`` columns plus ``local_path``.

    Rows with null content produce no file and a null path. Writes are lazy and idempotent: they run when
    the result is evaluated, and recomputing it writes the same files.
    """
    folder = folders.qualify_path(df.sparkSession, folder)
    folders.create(df.sparkSession, folder)

    def write_file(file_name, data):
        if data is None:
            yield (None,)
            return
        if not file_name or not is_safe_relative_path(file_name):
            raise ValueError(f"Not a file name inside the export folder: {file_name!r}")
        storage.write_bytes(f"{folder}/{file_name}", data)
        yield (f"{folder}/{file_name}",)

    content = F.col(content) if isinstance(content, str) else content
    return flat_map_rows(
        df, write_file, [name, content.cast("binary")], "local_path string", keep
    )
