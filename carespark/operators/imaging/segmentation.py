"""Run a user-supplied segmentation model on the catalog's axial series, one call per series."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from functools import partial

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.formats import BadFileError, tags
from carespark.functions import headers
from carespark.functions.signatures import ZIP_SIGNATURE
from carespark.operators.imaging.reading import is_axial, read_header
from carespark.operators.joins import lookup_join
from carespark.operators.models import ModelCaller, ModelLoader, RetryPolicy, call_model
from carespark.operators.rowwise import flat_map_rows
from carespark.session import get_parallelism
from carespark.sources.archives import DAMAGED_MEMBER_ERROR, iter_objects
from carespark.sources.files import map_files
from carespark.validation import require_column, require_positive

CALL_TIMEOUT_SECONDS = 300.0
# Attempt each service call up to four times, but don't retry if the series doesn't fit in GPU memory.
SERVICE_RETRY_POLICY = RetryPolicy(
    attempts=4, fatal=("CUDA out of memory",), time_limit=CALL_TIMEOUT_SECONDS
)


@dataclass(frozen=True)
class SegmentationParams:
    """Request parameters sent with each series: mask output directory, segmentation prompts and export options."""

    dest_dir: str | None = None
    label_prompt: Sequence[int] | None = None
    points: Sequence[Sequence[float]] | None = None
    point_labels: Sequence[int] | None = None
    export_metrics: bool = False
    export_overlays: bool = False


DEFAULT_PARAMS = SegmentationParams()


def axial_slices(catalog: DataFrame, header: str = "meta") -> DataFrame:
    """Return the rows whose image type contains ``AXIAL``, with their ``series_uid`` added."""
    require_column(catalog, header, "string")
    df = headers.with_header_fields(
        catalog, header, series_uid=headers.SERIES_UID, _is_axial=headers.IS_AXIAL
    )
    return df.filter("_is_axial AND series_uid IS NOT NULL").drop("_is_axial")


def axial_series(catalog: DataFrame, header: str = "meta") -> DataFrame:
    """Return the distinct ``series_uid`` values of the series eligible for segmentation."""
    return axial_slices(catalog, header).select("series_uid").distinct()


def _prefilter_axial_files(files: DataFrame) -> DataFrame:
    """If there is a ``content`` column, keep only archives and files that contain the bytes ``AXIAL``.

    Every supported character set encodes that string as ASCII, so no axial image is dropped. The substring
    search is much cheaper than serializing a file to Python and parsing its header.
    """
    if "content" not in files.columns:
        return files
    require_column(files, "content", "binary")
    return files.filter(
        F.startswith("content", F.lit(ZIP_SIGNATURE))
        | F.contains("content", F.lit(b"AXIAL"))
    )


def scan_for_axial_series(files: DataFrame) -> DataFrame:
    """Scan files and archives and return one row with the ``series_uid`` of each axial series.

    Each corrupt archive member also produces a row, with its ``path`` and a ``reason``. File content is not shuffled.
    """

    def scan_file(source, path):
        series_uids = set()
        for member, member_source in iter_objects(source):
            if member and member_source is None:
                yield None, f"{path}/{member}", DAMAGED_MEMBER_ERROR
            with suppress(BadFileError):
                if is_axial(file := read_header(member_source)):
                    series_uids.add(file.value(tags.SERIES_UID))
        yield from ((series_uid, None, None) for series_uid in series_uids - {None})

    schema = "series_uid string, path string, reason string"
    return map_files(
        _prefilter_axial_files(files), scan_file, schema, ["path"], keep=[]
    ).distinct()


def axial_series_in_files(files: DataFrame) -> DataFrame:
    """Like :func:`axial_series`, but read directly from files and archives."""
    return scan_for_axial_series(files).select("series_uid").dropna()


def _calls_to_results(calls: DataFrame) -> DataFrame:
    return calls.withColumnRenamed("reply", "result").fillna("", ["result", "error"])


def segment_with_service(
    series: DataFrame,
    load_client: ModelLoader,
    params: SegmentationParams = DEFAULT_PARAMS,
    response_field: str | None = None,
    concurrency: int | None = None,
    retries: RetryPolicy = SERVICE_RETRY_POLICY,
) -> DataFrame:
    """Call ``client(series_uid, params)`` per series and return ``series_uid``, ``result``, ``error``, ``attempts``.

    ``result`` is the raw response or, if ``response_field`` is set, that field of a JSON response. Whichever of
    ``result`` and ``error`` is unused is ``''``. Timed-out calls are terminated, so at most ``concurrency`` run at once.
    """

    def call_service(client, series_uid):
        response = client(series_uid, asdict(params))
        return json.loads(response)[response_field] if response_field else response

    concurrency = (
        get_parallelism(series.sparkSession) if concurrency is None else concurrency
    )
    return _calls_to_results(
        call_model(
            series,
            load_client,
            call_service,
            ["series_uid"],
            ["series_uid"],
            retries,
            concurrency,
        )
    )


def _get_task_device(devices: int) -> int:
    """Return the GPU that Spark assigned to this task, falling back to round-robin by partition ID."""
    context = TaskContext.get()
    gpu = context.resources().get("gpu")
    return (
        int(gpu.addresses[0])
        if gpu and gpu.addresses
        else context.partitionId() % devices
    )


def segment_on_workers(
    series: DataFrame,
    load_model: Callable[[int], Callable],
    params: SegmentationParams = DEFAULT_PARAMS,
    devices: int = 1,
    workers: int = 1,
    tasks_per_device: int = 1,
) -> DataFrame:
    """Run ``load_model(device)`` once per task, and ``model(series_uid, params)`` once per series.

    The series are repartitioned evenly into ``devices * workers * tasks_per_device`` partitions. Failed calls
    are not retried. Returns ``series_uid``, ``result``, ``error`` and ``device``.
    """
    require_positive(
        devices=devices, workers=workers, tasks_per_device=tasks_per_device
    )

    def init_task():
        device = _get_task_device(devices)
        return device, ModelCaller(partial(load_model, device), operator.call)

    def segment(task_state, series_uid):
        device, caller = task_state
        response, error, _ = caller.call(series_uid, asdict(params))
        yield response, error, device

    partitioned_df = series.repartition(devices * workers * tasks_per_device)
    return _calls_to_results(
        flat_map_rows(
            partitioned_df,
            segment,
            ["series_uid"],
            "reply string, error string, device int",
            ["series_uid"],
            init_task,
        )
    )


def select_mask_per_series(results: DataFrame, masks: DataFrame) -> DataFrame:
    """Return, per series, the minimum ``path`` among the usable ``masks`` referenced by its results."""
    result_paths = results.selectExpr("series_uid", "result AS path").distinct()
    return (
        lookup_join(result_paths, masks.select("path"), ["path"])
        .groupBy("series_uid")
        .agg(F.min("path").alias("path"))
    )


def segmentation_status(
    series: DataFrame, results: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each series' ``state``: ``done`` if its mask is in ``files``, else ``mask_lost``, ``failed`` or ``pending``."""
    existing_paths = files.selectExpr("path AS result", "path AS mask_path")
    summary_df = (
        lookup_join(results, existing_paths, ["result"], "left")
        .groupBy("series_uid")
        .agg(
            F.expr("count(*) AS log_rows"),
            F.expr("count_if(error != '') AS failures"),
            F.expr("min(mask_path) AS mask_path"),
            F.expr("bool_or(result != '') AS has_result"),
        )
    )
    return series.join(summary_df, "series_uid", "left").selectExpr(
        "series_uid",
        "coalesce(log_rows, 0) AS log_rows",
        "coalesce(failures, 0) AS failures",
        "mask_path",
        "CASE WHEN mask_path IS NOT NULL THEN 'done' WHEN has_result THEN 'mask_lost'"
        " WHEN failures > 0 THEN 'failed' ELSE 'pending' END AS state",
    )
