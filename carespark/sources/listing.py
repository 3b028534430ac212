"""List the files in a folder tree.

:func:`scan_folder` uses Spark's file source, which can read contents and stream new files, but holds the
entire listing on the driver and skips empty files and names that start with ``.`` or ``_``.
:func:`walk_folder` lists folders and globs on the executors and can include those files. Both return
``path``, ``modification_time`` and ``length`` in the same format.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carespark.functions import paths
from carespark.operators.rowwise import flat_map_rows
from carespark.operators.sizing import repartition_files
from carespark.session import get_parallelism, temporary_settings, write_through
from carespark.sources import folders, globs, storage
from carespark.sources.files import with_content
from carespark.validation import require_positive

FILES_PER_TRIGGER = 1000
MAX_FOLDERS_PER_TASK = 512
# By default, a file stream skips files more than a week older than the newest file it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}
# On mounted storage, Hadoop looks for a checksum file next to each file, which fails for names containing a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _split_glob(
    spark: SparkSession, location: str
) -> tuple[str, list[globs.GlobSegments]]:
    """Return the qualified base path and glob routes. Existing folders match literally; a single file has no routes."""
    base_path, routes = (
        (location, [()])
        if folders.is_folder(spark, location)
        else globs.split(str(location))
    )
    return folders.qualify_path(spark, base_path), routes


def get_base_folder(spark: SparkSession, location: str) -> str:
    """Return the qualified path of a folder, or of a glob's base folder, with a trailing slash."""
    return _split_glob(spark, location)[0] + "/"


def small_file_settings(spark: SparkSession, location: str) -> AbstractContextManager:
    """Temporarily tune Spark for listing and reading many small files, without overriding user settings."""
    settings = {
        # The default open cost of 4 MiB limits each task to 32 files.
        "spark.sql.files.openCostInBytes": 32 << 10,
        # By default, Spark launches one listing task per folder and per file in a micro-batch.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_parallelism(
            spark
        ),
        # By default, log compaction rewrites the stream's entire file history every ten micro-batches.
        "spark.sql.streaming.fileSource.log.compactInterval": 1000,
    }
    if folders.is_mounted(spark, location):
        # The file source keeps its listing on the driver. A parallel listing job collects it in one result, which can
        # exceed spark.driver.maxResultSize for a large tree, and mounted storage is fast to list from the driver.
        settings["spark.sql.sources.parallelPartitionDiscovery.threshold"] = 2**31 - 1
        # Mounted storage has no data locality, so block locations aren't needed.
        settings["spark.sql.sources.ignoreDataLocality"] = True
    return temporary_settings(spark, settings)


def scan_folder(
    spark: SparkSession,
    location: str,
    pattern: str = "*",
    recurse: bool = True,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Return one row, including ``content``, for each file in a folder or glob whose name matches ``pattern``.

    If ``files_per_trigger`` is set, the result is a streaming DataFrame. Files are opened only if
    ``content`` is used.
    """
    reader = spark.read
    if files_per_trigger is not None:
        reader = spark.readStream.options(
            maxFilesPerTrigger=files_per_trigger, **NO_FILE_AGE_LIMIT_OPTIONS
        )
    reader = reader.options(
        pathGlobFilter=pattern, recursiveFileLookup=recurse, **_NO_CHECKSUM_OPTIONS
    )
    with small_file_settings(spark, location):
        files_df = reader.load(str(location), "binaryFile", _BINARY_FILE_SCHEMA)
    return files_df.withColumnRenamed("modificationTime", "modification_time")


@dataclass(frozen=True)
class _FileFilter:
    """Criteria for including files in a listing."""

    pattern: str
    recurse: bool
    hidden: bool
    empty: bool

    def entries(
        self, folder: str, routes: Sequence[globs.GlobSegments], may_be_gone: bool
    ) -> Iterator[tuple]:
        """Yield a folder's matching files, and the subfolders to traverse along with their remaining routes.

        An empty route means the glob has fully matched the folder, so all of its files are candidates.
        """
        is_folder_matched = not all(routes)
        name_regex = globs.matcher(self.pattern)
        if not is_folder_matched and all(
            globs.is_literal(route[0]) for route in routes
        ):
            entries = storage.stat_files(folder, {route[0] for route in routes})
        else:
            entries = storage.list_folder(folder, may_be_gone)
        for entry in entries:
            name = entry.base_name
            is_visible = self.hidden or not name.startswith((".", "_"))
            matching_routes = (
                route
                for route in routes
                if route and globs.matcher(route[0]).match(name)
            )
            next_routes = {
                tuple(route[1:])
                for route in matching_routes
                if is_visible or route[0][0] == name[0]
            }
            if is_folder_matched and is_visible and (entry.is_file or self.recurse):
                next_routes.add(())
            if (
                entry.is_file
                and () in next_routes
                and (entry.size or self.empty)
                and name_regex.match(name)
            ):
                yield f"{folder}/{name}", entry.mtime_ns // 1_000_000, entry.size, None
            elif next_routes and storage.is_folder(entry):
                yield f"{folder}/{name}", None, None, sorted(next_routes)


def _walk(
    choice: _FileFilter,
    most_folders: int,
    start: str,
    routes: Sequence[globs.GlobSegments],
) -> Iterator[tuple]:
    """List up to ``most_folders`` folders in a task, yielding their files and any unvisited folders with routes."""
    queue = deque([(start, routes)])
    remaining_folders = most_folders - 1
    while queue:
        folder, routes = queue.popleft()
        # The start folder must exist, so an executor that can't reach storage fails instead of listing nothing.
        for path, mtime_ms, length, next_routes in choice.entries(
            folder, routes, may_be_gone=folder != start
        ):
            if next_routes and remaining_folders:
                queue.append((path, next_routes))
                remaining_folders -= 1
            else:
                yield path, mtime_ms, length, next_routes


def walk_folder(
    spark: SparkSession,
    location: str,
    pattern: str = "*",
    recurse: bool = True,
    folders_per_walk: int = MAX_FOLDERS_PER_TASK,
    hidden: bool = False,
    empty: bool = False,
    may_match_nothing: bool = False,
) -> DataFrame:
    """List the files in a folder or glob whose names match ``pattern``, on the executors and without opening them.

    Each task traverses breadth-first and stops after ``folders_per_walk`` folders. Unvisited folders are
    repartitioned for the next pass, so even a skewed tree is spread across all tasks after a few passes. Each pass
    is materialized, so files that arrive later never change the result. Folders that can't match the glob are pruned.

    ``hidden`` includes names that start with ``.`` or ``_``, which a glob must otherwise match explicitly, and
    ``empty`` includes zero-byte files. A glob that matches no files is most likely a typo, so it raises
    FileNotFoundError unless ``may_match_nothing`` is set.
    """
    require_positive(folders_per_walk=folders_per_walk)
    base_path, routes = _split_glob(spark, location)
    if not routes:
        return scan_folder(spark, location, pattern, recurse).drop("content")

    walk = partial(
        _walk, _FileFilter(pattern, recurse, hidden, empty), folders_per_walk
    )
    schema = "path string, millis bigint, length bigint, routes array<array<string>>"
    listing_df = flat_map_rows(
        spark.range(1, numPartitions=1),
        lambda _: walk(base_path, routes),
        ["id"],
        schema,
        keep=[],
    )
    pass_dfs = []
    while True:
        observation = Observation()
        pass_dfs.append(
            write_through(
                listing_df.observe(observation, F.count("routes").alias("unlisted"))
            )
        )
        if not observation.get["unlisted"]:
            break
        listing_df = flat_map_rows(
            repartition_files(pass_dfs[-1].dropna(subset="routes")),
            walk,
            ["path", "routes"],
            schema,
            [],
        )
    files_df = reduce(DataFrame.union, pass_dfs).filter("routes IS NULL")
    if routes != [()] and not may_match_nothing and files_df.isEmpty():
        raise FileNotFoundError(f"No file matches {location}")
    return files_df.select(
        "path", F.timestamp_millis("millis").alias("modification_time"), "length"
    )


def read_text_files(
    spark: SparkSession,
    location: str,
    pattern: str = "*",
    files_per_trigger: int | None = None,
    walk: bool = True,
) -> DataFrame:
    """Read whole UTF-8 files into rows of relative ``path``, ``modification_time`` and ``content``.

    By default, executors list the files and open them by path. Spark's file source is used instead if ``walk`` is
    false (for storage that only Spark can access) or ``files_per_trigger`` is set (returns a streaming DataFrame).
    """
    if walk and files_per_trigger is None:
        files_df = with_content(
            repartition_files(walk_folder(spark, location, pattern)), "path"
        )
    else:
        files_df = scan_folder(
            spark, location, pattern, files_per_trigger=files_per_trigger
        )
    return files_df.select(
        paths.relative_path("path", get_base_folder(spark, location)).alias("path"),
        "modification_time",
        F.col("content").cast("string"),
    )
