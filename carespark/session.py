"""Spark session utilities: shared scratch space, checkpointing and shipping this package to the workers."""

from __future__ import annotations

import io
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from pathlib import Path
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from carespark.sources import folders, storage

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries reuse the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Disable the web UI by default: query plans expose paths and filter values that may identify patients.
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column costs more than running a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_contexts_with_package = weakref.WeakSet()
_ship_package_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("carespark").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use when input size does not reflect processing cost.

    Autoscaling clusters start with few cores, so outside local mode the shuffle partition count is a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, object], override: bool = False
) -> Iterator[None]:
    """Temporarily apply Spark settings. Keys that are already set are left unchanged unless ``override`` is true."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    changed_keys = [key for key in values if override or previous_values[key] is None]
    for key in changed_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if previous_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_values[key])


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's checkpoint folder. If none is configured, only local mode falls back to a temp folder."""
    current_dir = spark.sparkContext.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if root is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="carespark-")
    root = folders.qualify_path(spark, root)
    if not f"{current_dir}/".startswith(f"{root}/"):
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_persistent_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path under the shared checkpoint folder. Workspace cleanup does not delete it."""
    return f"{_get_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


class Workspace:
    """Scratch space owned by a single job; see :func:`workspace`. The folder is created lazily."""

    def __init__(self, spark: SparkSession):
        self._spark, self._outside = spark, copy_context()
        self._folder: folders.UniqueFolder | None = None
        self._opening = Lock()

    @property
    def path(self) -> str:
        with self._opening:
            if self._folder is None:
                self._folder = folders.UniqueFolder(
                    self._spark,
                    _get_checkpoint_root(self._spark),
                    storage.WORKSPACE_LABEL,
                )
                folders.write_file(
                    self._spark, f"{self._folder.path}/{storage.OPEN_MARK}"
                )
        return self._folder.path

    def keep(self, result: DataFrame) -> DataFrame:
        """Materialize a result outside this workspace, so that it stays readable after the workspace is released."""
        return self._outside.copy().run(write_through, result)

    def release(self) -> None:
        if self._folder is not None:
            # Delete the marker first: tasks of a failed job may still be running, and roll back writes once it is gone.
            self._folder.discard(storage.OPEN_MARK)
            self._folder.discard()


_current_workspace: ContextVar[Workspace | None] = ContextVar("workspace", default=None)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Write all scratch data in the block to a new folder, and delete that folder on exit, even on failure.

    This applies to :func:`new_scratch_folder`, :func:`write_through` and :func:`cut_lineage`, and therefore to all
    intermediate operator data. DataFrames built on it are unreadable afterwards, so publish or ``keep`` results.
    """
    job_workspace = Workspace(spark)
    token = _current_workspace.set(job_workspace)
    try:
        yield job_workspace
    finally:
        _current_workspace.reset(token)
        job_workspace.release()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path under the active workspace, or the shared checkpoint folder if none is active."""
    active_workspace = _current_workspace.get()
    return (
        f"{active_workspace.path}/{label}-{uuid.uuid4().hex}"
        if active_workspace
        else new_persistent_folder(spark, label)
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df`` by materializing it in the shared checkpoint folder, safe from executor loss."""
    if _current_workspace.get():
        return write_through(df)
    _get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block, leaving no files behind. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def write_through(df: DataFrame) -> DataFrame:
    """Like :func:`cut_lineage`, but always uses Parquet, giving later steps accurate sizes and column pruning."""
    folder = new_scratch_folder(df.sparkSession, "stage")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def run_for_side_effects(df: DataFrame) -> None:
    """Evaluate every row of ``df`` to trigger its side effects, such as writing files."""
    df.write.format("noop").mode("append").save()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the Python workers, once per application."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_package_lock:
        # A package imported from an archive was submitted with --py-files and is already on the workers.
        if context in _contexts_with_package or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        zip_path = new_persistent_folder(spark, package_dir.name) + ".zip"
        folders.write_file(spark, zip_path, buffer.getvalue())
        context.addPyFile(zip_path.removeprefix("file:"))
        _contexts_with_package.add(context)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    actions = [
        inheritable_thread_target(spark)(partial(copy_context().run, action))
        for action in actions
    ]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        return [
            future.result() for future in [pool.submit(action) for action in actions]
        ]
