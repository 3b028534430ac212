"""Column expressions for file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CATALOG_TAG_COUNT = 5


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def relative_path(path: Column | str, base: str) -> Column:
    """Strip the ``base`` prefix from a path. Paths without that prefix are returned unchanged."""
    path = _to_column(path)
    return (
        F.when(path.startswith(base), F.substr(path, F.lit(len(base) + 1))).otherwise(
            path
        )
        if base
        else path
    )


def local_path(path: Column | str) -> Column:
    """Strip the ``file:`` scheme so that programs outside Spark can open a path on mounted storage."""
    return F.regexp_replace(path, r"^file:/*", "/")


def parent_folder(path: Column | str) -> Column:
    """Return the part of the path before the last slash, or ``''`` if there is no slash."""
    return F.regexp_extract(path, r"(?s)^(.*)/", 1)


def extension(path: Column | str) -> Column:
    """Return the suffix after the last dot if it has only ASCII letters, digits and underscores, else ``''``."""
    return F.regexp_extract(path, r"\.(\w+)\z", 1)


def split_path_tags(path: Column | str, separators: str = "_./:") -> Column:
    """Split a path at every comma and at each separator that follows a letter or digit."""
    return F.split(path, f",|(?<=[A-Za-z0-9])[{separators}]")


def catalog_tags(path: Column | str, count: int = CATALOG_TAG_COUNT) -> Column:
    """Return the last ``count`` path tokens as search tags, treating ``@`` as an additional separator."""
    return F.reverse(F.slice(F.reverse(split_path_tags(path, "_./:@")), 1, count))


def encode_file_stem(key: Column | str) -> Column:
    """Reversibly encode a key as a file stem that is safe from path traversal and is not treated as a hidden file."""
    stem = F.url_encode(_to_column(key).cast("string"))
    for pattern, escape in (
        (r"\*", "%2A"),
        (r"^\.", "%2E"),
        ("^_", "%5F"),
        ("^$", "~"),
    ):
        stem = F.regexp_replace(stem, pattern, escape)
    return stem


def decode_file_key(path: Column | str) -> Column:
    """Decode the key from a file named by :func:`encode_file_stem`. For other files, return the name without extension."""
    stem = F.regexp_replace(F.substring_index(path, "/", -1), r"^~\.\w+\z|\.\w+\z", "")
    return F.coalesce(F.try_url_decode(stem), stem)
