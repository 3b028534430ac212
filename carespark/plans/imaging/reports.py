"""Named imaging reports. Each takes a SparkSession and a dataset directory, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.functions import headers
from carespark.functions.holdout import is_held_out
from carespark.operators.imaging import (
    browse,
    burned_in,
    describe,
    inventory,
    masks,
    overlays,
    patches,
    pictures,
    render,
    segmentation,
    word_classifier,
)
from carespark.operators.sizing import spread
from carespark.plans.imaging import jobs, volume_jobs
from carespark.session import new_scratch_folder, workspace, write_through
from carespark.sources import datasets, tables
from carespark.sources.archives import list_skipped_members, unpack


def _load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.load_repartitioned(spark, data_dir, "catalog_entries")


def _load_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.load_repartitioned(spark, data_dir, "image_files").select(
        "path", "content"
    )


def dicom_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's DICOM header as JSON with selected parsed fields, or the error if it is unreadable."""
    metadata = headers.with_header_fields(
        describe.with_headers(_load_image_files(spark, data_dir)),
        patient_name=headers.PATIENT_NAME,
        image_type=headers.IMAGE_TYPE,
        instance_number=headers.INSTANCE_NUMBER,
        anatomic_region=headers.ANATOMIC_REGION,
        hash=headers.HASH,
        file_size=headers.metadata_field("file_size", "bigint"),
    )
    return metadata.selectExpr(
        "path",
        "error IS NULL AS readable",
        "meta",
        "sort_array(array_except(json_object_keys(meta), array('hash', 'file_size'))) AS tags",
        "patient_name",
        "image_type",
        "instance_number",
        "anatomic_region",
        "hash",
        "file_size",
        "error",
    )


def pixel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intensity range, mean and shape of each readable image."""
    return describe.pixel_statistics(_load_image_files(spark, data_dir)).drop(
        "pixel_hash"
    )


def thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a four-channel thumbnail of each file and return its image struct fields."""
    previews = render.with_thumbnails(_load_image_files(spark, data_dir))
    return previews.select("path", "thumbnail.*").withColumnRenamed(
        "nChannels", "n_channels"
    )


def thumbnails_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each image as a 256x256 PNG."""
    return render.render_fixed_size_pngs(_load_image_files(spark, data_dir))


def image_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each image into large non-overlapping tiles and small overlapping tiles."""
    tilings = [
        patches.Tiling(),
        patches.Tiling(size_x=32, size_y=32, stride_x=24, stride_y=24),
    ]
    tiles = patches.image_patches(_load_image_files(spark, data_dir), tilings)
    return tiles.withColumnRenamed("size_x", "tile_size").drop("size_y")


def _load_request_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        datasets.load(spark, data_dir, "report_requests")
        .select("image_id", "image")
        .distinct()
    )


def image_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each report request's PNG to four channels and return its image struct fields."""
    decoded = pictures.decode_png_images(_load_request_images(spark, data_dir), "image")
    return decoded.select("image_id", "image.*").withColumnRenamed(
        "nChannels", "n_channels"
    )


def picture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout and defects of each report request's PNG, with the error if it can't be decoded."""
    return pictures.audit_pngs(_load_request_images(spark, data_dir), "image")


def image_gallery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a new gallery of the low-intensity images and return their tags and preview file names."""
    return jobs.build_gallery(
        _load_image_files(spark, data_dir), new_scratch_folder(spark, "gallery")
    )


def segmentation_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the voxel count and volume of each segment in each mask."""
    return describe.segment_volumes(_load_image_files(spark, data_dir))


def segmentation_overlays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay each series' mask on its most segmented slice, for visual inspection of the model output."""
    segmentation_log = datasets.load(spark, data_dir, "segmentation_log")
    with workspace(spark) as ws:
        return ws.keep(
            overlays.draw_overlays(
                unpack(_load_image_files(spark, data_dir)), segmentation_log
            )
        )


def segment_intensities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range, mean, dispersion and median of source intensities per segment of each series' mask."""
    table = f"{tables.create_scratch_namespace(spark, 'segments')}.intensities"
    segmentation_log = datasets.load(spark, data_dir, "segmentation_log")
    return volume_jobs.measure_segments(
        _load_image_files(spark, data_dir), segmentation_log, table
    )


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive members that jobs skip because they are corrupt, unsafe, hidden or not regular files."""
    return list_skipped_members(_load_image_files(spark, data_dir))


def segmentation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each axial series: segmented, missing its mask, failed or never sent."""
    series = segmentation.axial_series_in_files(_load_image_files(spark, data_dir))
    segmentation_log, listing = (
        datasets.load(spark, data_dir, name)
        for name in ("segmentation_log", "image_files")
    )
    return segmentation.segmentation_status(series, segmentation_log, listing)


def segmentation_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new voxel model on the masks and evaluate it on each training and held-out series."""
    table = f"{tables.create_scratch_namespace(spark, 'models')}.voxel_model"
    segmentation_log = datasets.load(spark, data_dir, "segmentation_log")
    return volume_jobs.train_segmentation_model(
        _load_image_files(spark, data_dir), segmentation_log, table
    )


def segmentation_next_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the series without a mask by how much annotating them would improve the model (active learning)."""
    table = f"{tables.create_scratch_namespace(spark, 'models')}.ranking"
    segmentation_log = datasets.load(spark, data_dir, "segmentation_log")
    return volume_jobs.rank_unlabelled_series(
        _load_image_files(spark, data_dir), segmentation_log, table
    )


def segmentation_model_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a new voxel model and predict masks for non-training series, with Dice scores for held-out ones."""
    namespace = tables.create_scratch_namespace(spark, "models")
    folder = new_scratch_folder(spark, "masks")
    files = _load_image_files(spark, data_dir)
    segmentation_log = datasets.load(spark, data_dir, "segmentation_log")
    predictions = volume_jobs.segment_with_model(
        files,
        segmentation_log,
        f"{namespace}.voxel_model",
        folder,
        f"{namespace}.masks",
    )
    return masks.with_mask_bytes(predictions).select(
        "series_uid", "state", "mask", "voxels", "dice"
    )


def series_stack_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each axial series as a volume and return its shape and hash, or the reason it can't be stacked."""
    table = f"{tables.create_scratch_namespace(spark, 'volumes')}.series"
    volumes = volume_jobs.export_volumes(
        _load_image_files(spark, data_dir), new_scratch_folder(spark, "volumes"), table
    )
    return volumes.select(
        "series_uid",
        "slices",
        "state",
        "frames",
        "image_rows",
        "image_columns",
        "stack_hash",
    )


def burned_in_text_findings(
    spark: SparkSession, data_dir: str, use_header: bool = True
) -> DataFrame:
    """Return each burned-in OCR token and whether the analyzer or the image's header identifies it as PII."""
    tokens, findings = (
        datasets.load_repartitioned(spark, data_dir, name)
        for name in ("ocr_tokens", "pii_findings")
    )
    catalog = datasets.load(spark, data_dir, "catalog_entries") if use_header else None
    return burned_in.flag_pii_tokens(tokens, findings, catalog)


def burned_in_text_by_image(
    spark: SparkSession, data_dir: str, use_header: bool = True
) -> DataFrame:
    """Return one row per image with its classified OCR tokens in reading order, and whether any is PII."""
    images = burned_in.group_tokens_by_image(
        burned_in_text_findings(spark, data_dir, use_header)
    )
    has_pii = F.exists(
        "tokens", lambda token: token["is_pii"] | token["analyzer_is_pii"]
    )
    return images.select("path", has_pii.alias("has_pii"), "tokens")


def burned_in_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write copies with burned-in PII redacted and report what was redacted in each file."""
    findings = datasets.load(spark, data_dir, "pii_findings")
    table = f"{tables.create_scratch_namespace(spark, 'redaction')}.report"
    report = jobs.redact_images(
        _load_image_files(spark, data_dir),
        findings,
        new_scratch_folder(spark, "redacted"),
        table,
    )
    return report.filter("withheld IS NULL").drop("withheld")


def burned_in_pii_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the OCR tokens of a 25% holdout of the images with a PII classifier trained on the rest."""
    tokens, findings = (
        datasets.load_repartitioned(spark, data_dir, name)
        for name in ("ocr_tokens", "pii_findings")
    )
    examples = write_through(word_classifier.labelled_examples(tokens, findings))
    held_out = is_held_out("path")
    return word_classifier.predict(
        word_classifier.train(examples.filter(~held_out)), examples.filter(held_out)
    )


def path_tags(spark: SparkSession, data_dir: str, base: str = "vault/") -> DataFrame:
    """Return the relative path, extension and search tags of each distinct catalog path."""
    return browse.with_tags(
        datasets.load(spark, data_dir, "catalog_entries").select("path").distinct(),
        base=base,
    )


def dicom_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient name, anatomic region, descriptions and projection of each catalog row."""
    return browse.with_attributes(
        _load_catalog(spark, data_dir).select("path", "meta")
    ).drop("meta")


def dicom_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog row's content time from its header, falling back to the file modification time."""
    return browse.with_content_time(_load_catalog(spark, data_dir)).select(
        "path", "content_time", "from_header"
    )


def catalog_tag_filter(
    spark: SparkSession, data_dir: str, tag: str = "patient5397", piece: str = "IMG"
) -> DataFrame:
    """Search path tags for exact matches of ``tag`` and substring matches of ``piece``, sorted by patient name."""
    predicates = {
        "exact": browse.has_tag(tag),
        "contains": browse.has_tag_containing(piece),
    }
    return browse.search(datasets.load(spark, data_dir, "catalog_entries"), predicates)


def catalog_pixel_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of low-intensity DICOM files for the image browser."""
    return browse.find_dark_images(_load_catalog(spark, data_dir))


def tag_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent path tags, for use as search facets."""
    return browse.tag_facets(datasets.load(spark, data_dir, "catalog_entries"))


def axial_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series eligible for segmentation, with their axial file counts."""
    slices = segmentation.axial_slices(_load_catalog(spark, data_dir))
    return slices.groupBy("series_uid").agg(
        F.count_distinct("path").alias("axial_files")
    )


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's patient count, DICOM file count and storage size."""
    return inventory.summarize_catalog(_load_catalog(spark, data_dir))


def catalog_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate patient, study and series counts by modality and month, with totals."""
    return inventory.monthly_estimates(_load_catalog(spark, data_dir))


def series_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series with its size and whether it has missing or duplicate slices."""
    return inventory.series_inventory(_load_catalog(spark, data_dir))


def study_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an image viewer worklist: each study with its patient, date, modalities and size."""
    return inventory.study_list(_load_catalog(spark, data_dir))


def duplicate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of files with identical content and the storage used by the duplicates."""
    return inventory.find_duplicate_groups(_load_catalog(spark, data_dir))


def duplicate_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each duplicate file that can be removed, with the path of the copy to keep."""
    return inventory.find_duplicate_files(_load_catalog(spark, data_dir))


def dicom_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which DICOM tags each modality uses and how often they are populated."""
    return inventory.profile_tags(_load_catalog(spark, data_dir))
