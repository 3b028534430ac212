"""Streaming jobs that update the image catalog, run inference on new series and X-rays, and catalog masks."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carespark.functions import headers, paths
from carespark.operators.imaging import browse, describe, segmentation, written_reports
from carespark.operators.imaging.reading import Decoder
from carespark.operators.joins import lookup_join
from carespark.operators.models import ModelLoader, RetryPolicy
from carespark.operators.sizing import repartition_files
from carespark.plans.imaging.jobs import catalog_objects
from carespark.session import cached, run_concurrently
from carespark.sources import tables
from carespark.sources.archives import extract_archives
from carespark.sources.catalog import ImageCatalog, with_path_columns
from carespark.sources.files import with_file_status, with_file_type
from carespark.sources.listing import get_base_folder, small_file_settings, scan_folder
from carespark.streaming.arrivals import read_arrivals_stream
from carespark.streaming.runner import (
    AVAILABLE_NOW,
    Schedule,
    append_stream,
    run_batches,
    read_table_stream,
)
from carespark.streaming.sending import send_once

LINEAGE_ROWS_PER_FILE = 102_400
# DICOM modality codes for computed and digital radiography.
XRAY_MODALITIES = ("CR", "DX")
_REPORT_SCHEMA = "path string, relative_path string, study_uid string, report string, error string, attempts int"


def _read_file_stream(
    spark: SparkSession,
    folder: str,
    pattern: str,
    schedule: Schedule,
    recurse: bool,
    manifest: str | None,
) -> DataFrame:
    if manifest is None:
        return scan_folder(spark, folder, pattern, recurse, schedule.batch_files).drop(
            "content"
        )
    if pattern != "*" or not recurse:
        raise ValueError(
            "With a manifest, the job that keeps it chooses the pattern and the recursion"
        )
    is_under_folder = F.col("path").startswith(get_base_folder(spark, folder))
    return repartition_files(
        read_arrivals_stream(spark, manifest, schedule).filter(is_under_folder)
    )


def catalog_arrivals(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint_folder: str,
    pattern: str = "*",
    schedule: Schedule = AVAILABLE_NOW,
    recurse: bool = True,
    detect_type: bool = False,
    manifest: str | None = None,
) -> StreamingQuery:
    """Append a row to the table for each new file whose name matches ``pattern``.

    Files are opened only if ``detect_type`` is set. If a ``manifest`` table is given, new files are read from
    it instead of by listing the folder. Don't change this setting between restarts.
    """
    base_folder = get_base_folder(spark, folder)
    with small_file_settings(spark, folder):
        files_df = with_path_columns(
            _read_file_stream(spark, folder, pattern, schedule, recurse, manifest),
            base_folder,
        )
        return append_stream(
            with_file_type(files_df) if detect_type else files_df,
            table,
            checkpoint_folder,
            schedule,
        )


def expand_arrivals(
    spark: SparkSession,
    folder: str,
    table: str,
    storage_folder: str,
    pattern: str = "*",
    schedule: Schedule = AVAILABLE_NOW,
    recurse: bool = True,
    manifest: str | None = None,
) -> StreamingQuery:
    """Extract incoming archives into the storage folder, and record every object in the catalog's lineage table."""
    catalog = ImageCatalog(spark, table, storage_folder).create()
    options = {"maxRecordsPerFile": LINEAGE_ROWS_PER_FILE}
    base_folder = get_base_folder(spark, folder)
    with small_file_settings(spark, folder):
        files_df = _read_file_stream(
            spark, folder, pattern, schedule, recurse, manifest
        )
        objects_df = extract_archives(
            files_df, catalog.unzipped_folder, hash_other_files=False
        )
        return append_stream(
            objects_df,
            catalog.lineage_table,
            catalog.checkpoint_folder,
            schedule,
            options,
            base_folder,
        )


def ingest_arrivals(
    spark: SparkSession,
    folder: str,
    table: str,
    storage_folder: str,
    pattern: str = "*",
    schedule: Schedule = AVAILABLE_NOW,
    recurse: bool = True,
    detect_type: bool = False,
    extract_zips: bool = True,
    manifest: str | None = None,
) -> list[StreamingQuery]:
    """Catalog incoming images and archives with their headers and, if ``detect_type`` is set, detected file types.

    One stream extracts archives and writes the lineage table, and a second loads that table into the catalog,
    so the members of a large archive are distributed across the cluster like any other files. If
    ``extract_zips`` is False, a single stream catalogs the files without extraction. If a ``manifest`` table
    is given, new files are read from it. Don't change either setting between restarts.
    """
    catalog = ImageCatalog(spark, table, storage_folder)
    base_folder = get_base_folder(spark, folder)
    if not extract_zips:
        with small_file_settings(spark, folder):
            files_df = _read_file_stream(
                spark, folder, pattern, schedule, recurse, manifest
            )
            catalog_df = catalog_objects(files_df, base_folder, detect_type)
            return [
                append_stream(
                    catalog_df, table, catalog.create().checkpoint_folder, schedule
                )
            ]
    extraction_query = expand_arrivals(
        spark, folder, table, storage_folder, pattern, schedule, recurse, manifest
    )
    catalog_df = catalog_objects(
        read_table_stream(spark, catalog.lineage_table, schedule),
        base_folder,
        detect_type,
    )
    return [
        extraction_query,
        append_stream(catalog_df, table, catalog.checkpoint_folder, schedule),
    ]


def segment_new_series(
    spark: SparkSession,
    table: str,
    storage_folder: str,
    load_client: ModelLoader,
    params: segmentation.SegmentationParams = segmentation.DEFAULT_PARAMS,
    concurrency: int | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    retries: int = segmentation.SERVICE_RETRY_POLICY.attempts - 1,
    time_limit: float = segmentation.CALL_TIMEOUT_SECONDS,
) -> StreamingQuery:
    """Send each new axial series in the catalog to a model once, and record the resulting ``file_path`` or error.

    A call that fails or times out after ``time_limit`` seconds is retried up to ``retries`` times. A recorded
    series is never resent, even after a late slice, an error, a restart or checkpoint loss.
    Masks in the catalog are excluded.
    """
    retry_policy = replace(
        segmentation.SERVICE_RETRY_POLICY, attempts=retries + 1, time_limit=time_limit
    )
    catalog = ImageCatalog(spark, table, storage_folder).create()
    slices_df = segmentation.axial_slices(
        read_table_stream(spark, table, schedule).filter("derived IS NOT TRUE")
    )

    def segment_batch(series_df: DataFrame) -> DataFrame:
        return segmentation.segment_with_service(
            series_df, load_client, params, "file_path", concurrency, retry_policy
        )

    requests_df = slices_df.select("series_uid")
    return send_once(
        requests_df,
        "series_uid",
        catalog.result_table,
        catalog.checkpoint_folder,
        segment_batch,
        schedule,
    )


def report_on_xrays(
    spark: SparkSession,
    folder: str,
    table: str,
    storage_folder: str,
    load_model: ModelLoader,
    retries: int = 3,
    time_limit: float = segmentation.CALL_TIMEOUT_SECONDS,
    concurrency: int | None = None,
    recurse: bool = True,
    detect_type: bool = False,
    manifest: str | None = None,
    decoder: Decoder | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Catalog incoming files, and write a model-generated report for each X-ray to ``<table>_reports``.

    X-rays are identified by modality, not file name, and zip archives aren't extracted. A call that fails or
    times out after ``time_limit`` seconds is retried up to ``retries`` times. At most ``concurrency`` calls run
    at once. A recorded file is never resent, even after checkpoint loss. With an available-now trigger and no
    explicit batch size, ingestion micro-batches are sized to use the whole cluster.
    """
    retry_policy = RetryPolicy(attempts=retries + 1, time_limit=time_limit)
    catalog = ImageCatalog(spark, table, storage_folder)
    tables.create_load_table(spark, catalog.report_table, _REPORT_SCHEMA)
    ingest_options = {
        "recurse": recurse,
        "detect_type": detect_type,
        "extract_zips": False,
        "manifest": manifest,
    }
    ingest_queries = ingest_arrivals(
        spark,
        folder,
        table,
        storage_folder,
        schedule=schedule.for_backlog(spark),
        **ingest_options,
    )

    def generate_batch_reports(files_df: DataFrame) -> DataFrame:
        reports_df = written_reports.generate_reports(
            files_df, load_model, retry_policy, concurrency, decoder
        )
        return reports_df.drop("local_path", "hash")

    catalog_df = read_table_stream(spark, table, schedule)
    xrays_df = (
        headers.with_header_fields(
            catalog_df, modality=headers.MODALITY, study_uid=headers.STUDY_UID
        )
        .filter(F.col("modality").isin(*XRAY_MODALITIES))
        .select("path", "relative_path", "study_uid", "local_path", "hash")
    )
    return [
        *ingest_queries,
        send_once(
            xrays_df,
            "path",
            catalog.report_table,
            catalog.checkpoint_folder,
            generate_batch_reports,
            schedule,
        ),
    ]


def _resolve_result_files(results_df: DataFrame, base_folder: str) -> DataFrame:
    """Resolve each result to a file path. ``local_path`` is null if the path could escape the base folder."""
    path = F.concat(F.lit(base_folder), "result")
    has_path_traversal = F.lit(bool(base_folder)) & F.array_contains(
        F.split("result", "/"), ".."
    )
    return results_df.select(
        path.alias("path"),
        F.when(~has_path_traversal, paths.local_path(path)).alias("local_path"),
    )


def _build_mask_rows(paths_df: DataFrame, base_folder: str) -> DataFrame:
    """Build a catalog row, including any ``error``, per file. Paths are deduplicated so each file is opened once."""
    files_df = describe.with_headers(
        with_file_status(
            with_path_columns(repartition_files(paths_df.distinct()), base_folder)
        )
    )
    return (
        browse.with_content_time(files_df)
        .withColumns(
            {"modification_time": F.col("content_time"), "derived": F.lit(True)}
        )
        .drop("content_time", "from_header")
    )


def catalog_masks(
    spark: SparkSession,
    table: str,
    storage_folder: str,
    mask_folder: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append segmentation output files to the catalog as ``derived`` rows, timestamped with their content time.

    If ``mask_folder`` is given, result paths are relative to it. Files that are missing, unreadable or outside
    that folder go to the quarantine table instead.
    """
    catalog = ImageCatalog(spark, table, storage_folder).create()
    tables.create_load_table(
        spark,
        catalog.quarantine_table,
        "path string, relative_path string, error string",
    )
    base_folder = get_base_folder(spark, mask_folder) if mask_folder else ""

    def append_masks(batch_df: DataFrame, load_id: str) -> None:
        paths_df = _resolve_result_files(batch_df, base_folder)
        with cached(_build_mask_rows(paths_df, base_folder)) as files_df:
            masks_df = lookup_join(paths_df.select("path"), files_df, ["path"])
            quarantine_df = masks_df.filter("error IS NOT NULL").select(
                "path", "relative_path", "error"
            )
            run_concurrently(
                batch_df.sparkSession,
                [
                    partial(
                        tables.append_load,
                        masks_df.filter("error IS NULL"),
                        table,
                        load_id,
                    ),
                    partial(
                        tables.append_load,
                        quarantine_df,
                        catalog.quarantine_table,
                        load_id,
                    ),
                ],
            )

    results_df = (
        read_table_stream(spark, catalog.result_table, schedule)
        .filter("result != ''")
        .select("result")
    )
    return run_batches(
        results_df,
        table,
        catalog.checkpoint_folder,
        append_masks,
        schedule,
        writer="masks",
    )


def segmentation_loop(
    spark: SparkSession,
    folder: str,
    table: str,
    storage_folder: str,
    load_client: ModelLoader,
    mask_folder: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Ingest new images, segment their axial series, then add the masks to the same catalog.

    With an available-now trigger and no explicit batch size, ingestion micro-batches are sized to use the whole cluster.
    """
    return [
        *ingest_arrivals(
            spark, folder, table, storage_folder, schedule=schedule.for_backlog(spark)
        ),
        segment_new_series(
            spark, table, storage_folder, load_client, schedule=schedule
        ),
        catalog_masks(spark, table, storage_folder, mask_folder, schedule),
    ]
