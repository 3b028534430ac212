"""Audit reports for the imaging jobs: flat views of their output tables, for checking a run without parsing JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.formats import tags
from carespark.functions import headers
from carespark.functions.signatures import DICOM_TYPE, ZIP_TYPE
from carespark.operators.joins import lookup_join


def describe_catalog_objects(catalog: DataFrame) -> DataFrame:
    """Flatten catalog rows into identifiers, pixel statistics, and flags for readability, pixel data and thumbnail."""
    flattened = headers.with_header_fields(
        catalog,
        patient_name=headers.PATIENT_NAME,
        patient_id=headers.PATIENT_ID,
        series_uid=headers.SERIES_UID,
        instance_uid=headers.INSTANCE_UID,
        modality=headers.MODALITY,
        has_pixel=headers.metadata_field("has_pixel", "boolean"),
        img_min=headers.metadata_field("img_min", "int"),
        img_max=headers.metadata_field("img_max", "int"),
    )
    flags = {
        "readable": F.isnull("error"),
        "has_pixel": F.expr("has_pixel IS TRUE"),
        "has_thumbnail": F.expr("(thumbnail.height > 0) IS TRUE"),
    }
    return flattened.withColumns(flags).drop("meta", "thumbnail")


def summarize_intake_by_sender(catalog: DataFrame) -> DataFrame:
    """Aggregate ingested files by sender and detected file type. Requires a catalog built with type detection.

    The sender is the first two directories of a file's relative path. A file is ``misnamed`` if its detected
    type and its extension (case-insensitive) disagree on whether it is DICOM or on whether it is a zip.
    """
    path_parts = F.split("relative_path", "/")
    sender = F.array_join(
        F.slice(path_parts, 1, F.least(F.size(path_parts) - 1, F.lit(2))), "/"
    )
    is_dicom = F.col("file_type") == DICOM_TYPE
    is_zip = F.col("file_type") == ZIP_TYPE
    path = F.lower("relative_path")
    return catalog.groupBy(sender.alias("sender"), "file_type").agg(
        F.count("*").alias("files"),
        F.sum("length").alias("total_bytes"),
        F.count_if(
            (is_dicom != path.endswith(".dcm")) | (is_zip != path.endswith(".zip"))
        ).alias("misnamed"),
        F.count_if(is_dicom & F.col("error").isNotNull()).alias("unreadable"),
        F.max("modification_time").alias("last_arrival"),
    )


def describe_catalog_masks(catalog: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return one row per mask referenced by a segmentation result, with its catalog values or nulls if quarantined."""
    path = F.col("relative_path").alias("path")
    masks = describe_catalog_objects(catalog.filter("derived")).select(
        path,
        "readable",
        "series_uid",
        "modality",
        "length",
        "hash",
        "modification_time",
    )
    return masks.unionByName(
        quarantine.select(path, F.lit(False).alias("readable")),
        allowMissingColumns=True,
    )


def series_outcomes(catalog: DataFrame, results: DataFrame) -> DataFrame:
    """Return each submitted series with its count of catalogued ``slices``, model ``error`` and mask instance UID."""
    instances = headers.with_header_fields(
        catalog, series_uid=headers.SERIES_UID, instance_uid=headers.INSTANCE_UID
    )
    slice_counts = (
        instances.filter("derived IS NOT TRUE")
        .groupBy("series_uid")
        .agg(F.count("*").alias("slices"))
    )
    masks = (
        instances.filter("derived")
        .groupBy(F.col("relative_path").alias("result"))
        .agg(F.min("instance_uid").alias("mask_instance_uid"))
    )
    outcomes = lookup_join(results, masks, ["result"], "left").join(
        slice_counts, "series_uid", "left"
    )
    return outcomes.selectExpr(
        "series_uid", "coalesce(slices, 0) AS slices", "error", "mask_instance_uid"
    )


def describe_deidentified_copies(catalog: DataFrame) -> DataFrame:
    """Extract the header fields of each de-identified copy. Identifiers too short to encrypt appear as ``''``."""
    return headers.with_header_fields(
        catalog.select(F.col("relative_path").alias("path"), "meta"),
        study_uid=headers.STUDY_UID,
        series_uid=headers.SERIES_UID,
        instance_uid=headers.INSTANCE_UID,
        patient_id=headers.text_or_empty_field(tags.PATIENT_ID),
        accession_number=headers.text_or_empty_field(tags.ACCESSION_NUMBER),
        study_date=headers.STUDY_DATE,
        study_time=headers.STUDY_TIME,
        series_date=headers.SERIES_DATE,
        modality=headers.MODALITY,
        pixel_hash=headers.metadata_field("pixel_hash"),
    ).drop("meta")
