"""Batch jobs that process folders of medical images."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.formats import png
from carespark.functions import paths
from carespark.functions.pseudonyms import PseudonymKey
from carespark.operators.imaging import (
    deidentify,
    describe,
    redaction,
    render,
    segmentation,
)
from carespark.operators.imaging.reading import Decoder
from carespark.operators.joins import lookup_join
from carespark.operators.models import ModelLoader
from carespark.operators.sizing import repartition_files
from carespark.session import (
    cut_lineage,
    run_for_side_effects,
    run_concurrently,
    workspace,
    write_through,
)
from carespark.sources import folders, scopes, storage, tables
from carespark.sources.archives import LINEAGE_SCHEMA, extract_archives
from carespark.sources.catalog import RESULT_SCHEMA, ImageCatalog, with_path_columns
from carespark.sources.files import map_files, stage_content, with_file_type
from carespark.sources.listing import get_base_folder, walk_folder
from carespark.validation import require_choice

# Thumbnails use four bytes per pixel, so full-size ones would make the catalog larger than the source images.
CATALOG_THUMBNAIL_SIZE = (128, 128)
DEIDENTIFY_MODES = ("METADATA", "COMPLETE")
_SOURCE_FILE_COLUMNS = ["original_path", "modification_time", "source_length"]


def expand_archives(
    files: DataFrame,
    lineage_table: str,
    output_folder: str,
    hash_other_files: bool = True,
) -> DataFrame:
    """Extract archives into ``output_folder``, record every object in the lineage table, and return their rows.

    Extraction is incremental: files already recorded with the same modification time and size are not reopened.
    Lineage reads are pruned to the loads that can contain files under the input folder.
    """
    spark = files.sparkSession
    folder = scopes.find_common_folder(files)
    tables.create_load_table(spark, lineage_table, LINEAGE_SCHEMA)
    source_files = files.select("path", "modification_time", "length").toDF(
        *_SOURCE_FILE_COLUMNS
    )

    def read_lineage() -> DataFrame:
        return scopes.read_rows_under_folder(
            tables.load_table(spark, lineage_table), folder, "original_path"
        ).drop(tables.LOAD_ID)

    processed_files = read_lineage().select(*_SOURCE_FILE_COLUMNS).distinct()
    new_files = repartition_files(
        source_files.join(processed_files, _SOURCE_FILE_COLUMNS, "left_anti").toDF(
            "path", "modification_time", "length"
        )
    )
    # Sort by path so that later subfolder lookups can also skip most pages within this load.
    objects = extract_archives(
        new_files, output_folder, hash_other_files
    ).sortWithinPartitions("original_path")
    tables.append_load(
        objects, lineage_table, scopes.scoped_load_id(folder, tables.new_load_id())
    )
    lineage = read_lineage()
    return lookup_join(lineage, source_files, _SOURCE_FILE_COLUMNS, "left_semi").select(
        *lineage.columns
    )


def catalog_objects(
    objects: DataFrame, base: str, detect_type: bool = False, **read_options
) -> DataFrame:
    """Build catalog rows from a file listing or lineage rows; ``read_options`` go to :func:`describe.with_headers`."""
    listing_columns = (
        "path",
        "modification_time",
        "length",
        "original_path",
        "local_path",
    )
    upstream_error = (
        F.col("error") if "error" in objects.columns else F.lit(None).cast("string")
    )
    files = objects.select(
        *[name for name in listing_columns if name in objects.columns],
        upstream_error.alias("_lost"),
    )
    files = with_path_columns(repartition_files(files), base)
    catalog_rows = describe.with_headers(
        with_file_type(files) if detect_type else files, **read_options
    )
    return catalog_rows.withColumns(
        {"error": F.coalesce("_lost", "error"), "derived": F.lit(False)}
    ).drop("_lost")


def ingest_folder(
    spark: SparkSession,
    folder: str,
    table: str,
    storage_folder: str,
    mode: str = "append",
    pattern: str = "*",
    extract_zips: bool = True,
    detect_type: bool = False,
    statistics: bool = True,
    thumbnail_size: tuple[int, int] | None = CATALOG_THUMBNAIL_SIZE,
    decoder: Decoder | None = None,
    hidden: bool = False,
    empty: bool = False,
) -> DataFrame:
    """Ingest a folder tree or glob of images and archives into the catalog, and return the reloaded table.

    Archives are extracted into ``storage_folder``. Each object is then opened once to get its header,
    image statistics and thumbnail. Objects that aren't readable DICOM are kept, with ``error`` set.
    Compressed pixel data is read only if the caller supplies a ``decoder``. Set ``hidden`` to include
    files whose names start with ``.`` or ``_``, and ``empty`` to include zero-byte files.
    """
    require_choice("mode", mode, tables.WRITE_MODES)
    catalog = ImageCatalog(spark, table, storage_folder).create()
    read_options = {
        "statistics": statistics,
        "thumbnail_size": thumbnail_size,
        "decoder": decoder,
    }
    with workspace(spark):
        objects = walk_folder(spark, folder, pattern, hidden=hidden, empty=empty)
        if extract_zips:
            objects = expand_archives(
                objects,
                catalog.lineage_table,
                catalog.unzipped_folder,
                hash_other_files=False,
            )
        catalog.save(
            catalog_objects(
                objects, get_base_folder(spark, folder), detect_type, **read_options
            ),
            mode,
        )
    return catalog.load()


def query_catalog(catalog: DataFrame, query: str) -> DataFrame:
    """Run SQL against the temp view ``catalog``, with ``meta`` parsed as a VARIANT to support path expressions.

    For example: ``SELECT path, meta:['00100010'].Value[0].Alphabetic::string FROM catalog``.
    """
    catalog.withColumn("meta", F.try_parse_json("meta")).createOrReplaceTempView(
        "catalog"
    )
    return catalog.sparkSession.sql(query)


def segment_catalog(
    catalog: DataFrame,
    load_client: ModelLoader,
    params: segmentation.SegmentationParams = segmentation.DEFAULT_PARAMS,
    reply_field: str | None = None,
    concurrency: int | None = None,
) -> DataFrame:
    """Send every axial series in a catalog to a segmentation service, with retries, and return the results.

    The results are checkpointed, so reusing the DataFrame does not repeat the service calls.
    """
    series = segmentation.axial_series(catalog)
    return cut_lineage(
        segmentation.segment_with_service(
            series, load_client, params, reply_field, concurrency
        )
    )


def retry_backlog(
    files: DataFrame,
    result_table: str,
    load_client: ModelLoader,
    time_limit: float = segmentation.CALL_TIMEOUT_SECONDS,
    concurrency: int | None = None,
    params: segmentation.SegmentationParams = segmentation.DEFAULT_PARAMS,
    reply_field: str | None = None,
) -> DataFrame:
    """Submit series that failed, are missing their mask or were never sent, and append to the result table.

    A series is skipped as done if any of its results matches a ``path`` in ``files``. Each attempt times
    out after ``time_limit`` seconds. Returns the new results, reloaded from the table, with the
    ``previous_state`` of each series. Corrupt archive members are listed in ``<result_table>_left_out``.
    """
    spark = files.sparkSession
    load_id = tables.new_load_id()
    retry_policy = replace(segmentation.SERVICE_RETRY_POLICY, time_limit=time_limit)
    tables.create_load_table(spark, result_table, RESULT_SCHEMA)
    with workspace(spark) as ws:
        scan_results = write_through(segmentation.scan_for_axial_series(files))
        tables.publish_table(
            scan_results.dropna(subset="reason"), f"{result_table}_left_out"
        )
        series = scan_results.select("series_uid").dropna()
        states = segmentation.segmentation_status(
            series, tables.load_table(spark, result_table), files
        )
        pending_series = ws.keep(
            states.filter("state != 'done'").selectExpr(
                "series_uid", "state AS previous_state"
            )
        )
    results = segmentation.segment_with_service(
        pending_series, load_client, params, reply_field, concurrency, retry_policy
    )
    tables.append_load(results, result_table, load_id)
    appended_rows = tables.load_table(spark, result_table).filter(
        F.col(tables.LOAD_ID) == load_id
    )
    return pending_series.join(appended_rows.select(*results.columns), "series_uid")


def deidentify_files(
    files: DataFrame,
    output_folder: str,
    table: str,
    key: PseudonymKey,
    policy: deidentify.TagPolicy = deidentify.DEFAULT_POLICY,
    mode: str = "METADATA",
    findings: DataFrame | None = None,
) -> DataFrame:
    """Write de-identified copies to ``<study>/<series>/<instance>.dcm``, and publish and return their catalog.

    Files are deduplicated on these three UIDs, keeping the lexicographically smallest path. The catalog is
    built only from the written copies. ``<table>_skipped`` records why each other file was skipped, identified
    by a keyed token of its path. Staged copies of source files are removed whether the job succeeds or fails.

    Mode ``METADATA`` changes headers only. ``COMPLETE`` also redacts the bounding boxes in the PII analyzer's
    ``findings``, which reference files by relative ``path``, and skips files that can't be decoded.
    """
    require_choice("mode", mode, DEIDENTIFY_MODES)
    redact = mode == "COMPLETE"
    if redact != (findings is not None):
        raise ValueError(
            "The mode COMPLETE needs findings, and no other mode uses them"
        )
    spark = files.sparkSession
    output_folder = folders.qualify_path(spark, output_folder)
    with workspace(spark):
        files = stage_content(files)
        copy_plan = write_through(
            deidentify.plan_deidentified_copies(files, key, redact)
        )
        deduplicated = (
            copy_plan.filter("skipped IS NULL")
            .groupBy("copy_name")
            .agg(F.min("path").alias("path"))
        )
        skipped = copy_plan.join(deduplicated, "path", "left_anti").selectExpr(
            "source_token",
            "coalesce(skipped, 'another file has the same UIDs') AS reason",
        )
        source_files = files.join(deduplicated, "path")
        if redact:
            source_files = source_files.join(
                redaction.group_boxes_by_image(files, findings), "path", "left"
            )
        copies = deidentify.write_deidentified_copies(
            repartition_files(source_files), output_folder, key, policy, redact
        )
        catalog = describe.with_headers(
            with_path_columns(copies, f"{output_folder}/"), statistics=True
        )
        publish_tasks = [
            partial(tables.publish_table, catalog, table),
            partial(tables.publish_table, skipped, f"{table}_skipped"),
        ]
        return run_concurrently(spark, publish_tasks)[0]


def redact_images(
    files: DataFrame, findings: DataFrame, output_folder: str, table: str
) -> DataFrame:
    """Write copies with burned-in PII redacted, and publish and return a per-file report.

    ``path`` must be relative, as in the findings. Files with a ``withheld`` reason were not copied.
    """
    with workspace(files.sparkSession):
        return tables.publish_table(
            redaction.redact_files(stage_content(files), findings, output_folder), table
        )


def build_gallery(
    files: DataFrame,
    gallery_folder: str,
    below: int = 1000,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Render the ``.dcm`` images whose maximum pixel value is under ``below``, and return each with its ``plot``.

    Previews are named by pixel hash, so duplicate images are rendered once and previews that already
    exist in the folder are skipped.
    """
    folder = folders.qualify_path(files.sparkSession, gallery_folder)

    def write_preview(source, plot):
        if storage.file_info(f"{folder}/{plot}") is None:
            frame, _ = render.read_first_frame(source, decoder)
            storage.write_bytes(
                f"{folder}/{plot}", png.encode(render.make_preview(frame))
            )
            yield (plot,)

    with workspace(files.sparkSession) as ws:
        candidates = stage_content(files.filter("path ILIKE '%.dcm'"))
        gallery_images = ws.keep(
            describe.pixel_statistics(candidates, decoder)
            .filter(F.col("img_max") < below)
            .selectExpr("path", "pixel_hash", "concat(pixel_hash, '.png') AS plot")
        )
        unique_images = candidates.join(
            gallery_images.groupBy("plot").agg(F.min("path").alias("path")), "path"
        )
        run_for_side_effects(
            map_files(
                repartition_files(unique_images),
                write_preview,
                "plot string",
                ["plot"],
                keep=[],
            )
        )
    return gallery_images.withColumn("path_tags", paths.catalog_tags("path"))
