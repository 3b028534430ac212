"""Partition pruning for load tables: read the rows for one folder without scanning the full history.

A load ID is prefixed with its *scope*: a short hash of each path segment of its files' common parent folder.
A folder's files can only appear in loads scoped to that folder, an ancestor or a descendant. Load IDs are
partition values, so Spark prunes all other loads without opening their files.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.sources.tables import LOAD_ID

# Partition folder names are limited to 255 bytes. Dropping deeper segments is safe, as it only widens the scope.
_MAX_SCOPE_SEGMENTS = 24


def _scope_prefix(folder: str) -> str:
    segments = folder.split("/")[:-1][:_MAX_SCOPE_SEGMENTS]
    return "".join(
        f"{hashlib.sha1(segment.encode()).hexdigest()[:6]}-" for segment in segments
    )


def find_common_folder(df: DataFrame, path: str = "path") -> str:
    """Return the deepest common parent folder of all paths, with a trailing slash, or ``''`` if there is none."""
    min_path, max_path = df.agg(F.min(path), F.max(path)).first()
    common_prefix = os.path.commonprefix([min_path or "", max_path or ""])
    return common_prefix[: common_prefix.rfind("/") + 1]


def scoped_load_id(folder: str, load_id: str) -> str:
    """Prefix ``load_id`` with the scope of ``folder``, which must end in a slash and contain all the load's files."""
    return f"{_scope_prefix(folder)}_{load_id}" if folder else load_id


def read_rows_under_folder(
    loads: DataFrame, folder: str, path: str = "path"
) -> DataFrame:
    """Return the rows of a load table whose ``path`` is under ``folder``. Unscoped loads are always scanned."""
    folder_scope = F.lit(_scope_prefix(folder))
    load_scope = F.regexp_extract(LOAD_ID, "^((?:[0-9a-f]{6}-)+)_", 1)
    return loads.filter(
        (load_scope.startswith(folder_scope) | folder_scope.startswith(load_scope))
        & F.col(path).startswith(folder)
    )
