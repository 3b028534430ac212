"""Segmentation masks of stacked volumes: matching the given ones, writing predicted ones, and comparing the two."""

from __future__ import annotations

import math
import struct
import uuid
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.formats import dicom, tags
from carespark.operators.imaging.reading import Decoder, read_and_decode
from carespark.operators.imaging.segmentation import select_mask_per_series
from carespark.operators.joins import lookup_join
from carespark.operators.rowwise import flat_map_rows
from carespark.session import get_parallelism
from carespark.sources import storage

# From the DICOM standard: the class of segmentation objects.
_SEGMENTATION_SOP_CLASS_UID = "1.2.840.10008.5.1.4.1.1.66.4"


def with_ground_truth_masks(
    volumes: DataFrame, results: DataFrame, files: DataFrame, images: DataFrame
) -> DataFrame:
    """Add each series' ``mask_path``: the least of its ``results`` that is among the ``files``.

    If the series is stacked and that mask fits it voxel for voxel, ``labels_path`` says where to open
    the mask. Otherwise ``unlabelled`` gives the reason.
    """
    shapes = images.selectExpr("path", "struct(local_path, frames, layout.*) AS mask")
    given = lookup_join(
        select_mask_per_series(results, files), shapes, ["path"], "left"
    ).withColumnRenamed("path", "mask_path")
    reason = F.expr(
        "CASE WHEN state != 'ok' THEN 'slices are ' || state"
        " WHEN mask_path IS NULL THEN 'series has no mask'"
        " WHEN mask.frames IS NULL THEN 'mask is undecodable'"
        " WHEN mask.channels != 1 THEN 'mask has several channels'"
        " WHEN mask.frames != frames OR mask.image_rows != image_rows OR mask.image_columns != image_columns"
        " THEN 'mask and volume differ in shape' END"
    )
    matched = volumes.join(given, "series_uid", "left").withColumn("unlabelled", reason)
    return matched.withColumn(
        "labels_path", F.expr("if(unlabelled IS NULL, mask.local_path, NULL)")
    ).drop("mask")


def _derive_uid(series_uid: str, role: str) -> dicom.Element:
    return dicom.make_text_element(
        "UI", f"2.25.{uuid.uuid5(uuid.NAMESPACE_OID, f'{series_uid}/{role}').int}"
    )


def write_mask(
    path: str,
    series_uid: str,
    shape: tuple[int, int, int],
    spacing: str | None,
    thickness: str | None,
    frames: Iterable[np.ndarray],
) -> None:
    """Inside a task: write a DICOM mask with a byte per voxel, frame by frame. Equal arguments give equal bytes."""
    numbers = {
        tags.SAMPLES_PER_PIXEL: 1,
        tags.ROWS: shape[1],
        tags.COLUMNS: shape[2],
        tags.BITS_ALLOCATED: 8,
    }
    sizes = {tags.PIXEL_SPACING: spacing, tags.SLICE_THICKNESS: thickness}
    elements = {
        tags.SOP_CLASS_UID: dicom.make_text_element("UI", _SEGMENTATION_SOP_CLASS_UID),
        tags.SOP_INSTANCE_UID: _derive_uid(series_uid, "mask"),
        tags.SERIES_UID: _derive_uid(series_uid, "mask series"),
        tags.MODALITY: dicom.make_text_element("CS", "SEG"),
        tags.REFERENCED_SERIES: dicom.Element(
            "SQ", [{tags.SERIES_UID: dicom.make_text_element("UI", series_uid)}]
        ),
        tags.FRAME_COUNT: dicom.make_text_element("IS", str(shape[0])),
        tags.PIXEL_REPRESENTATION: dicom.Element("US", bytes(2)),
        **{
            tag: dicom.Element("US", struct.pack("<H", number))
            for tag, number in numbers.items()
        },
        **{
            tag: dicom.make_text_element("DS", size)
            for tag, size in sizes.items()
            if size
        },
    }
    padding = math.prod(shape) % 2
    with storage.create_file(path) as file:
        file.write(
            dicom.encode(
                elements,
                dicom.EXPLICIT_SYNTAX,
                dicom.encode_pixel_data_header(math.prod(shape) + padding),
            )
        )
        for frame in frames:
            file.write(frame.astype(np.uint8).tobytes())
        file.write(bytes(padding))


def with_dice_score(series: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Add the foreground ``voxels`` in ``predicted_path``, and its ``dice`` with the mask in ``labels_path``.

    Each is null without the files that it needs. Two empty masks agree fully.
    """

    def compare(predicted_path, labels_path):
        (_, predicted), (_, given) = read_and_decode(predicted_path), read_and_decode(
            labels_path, decoder
        )
        voxels = None if predicted is None else int(np.count_nonzero(predicted))
        if voxels is None or given is None:
            yield voxels, None
        else:
            both = voxels + np.count_nonzero(given)
            yield voxels, (
                2 * np.count_nonzero(np.logical_and(predicted, given)) / both
                if both
                else 1.0
            )

    inputs = ["predicted_path", "labels_path"]
    return flat_map_rows(
        series, compare, inputs, "voxels bigint, dice double", series.columns
    )


def with_mask_bytes(series: DataFrame) -> DataFrame:
    """Add the samples of the file in ``predicted_path`` as ``mask``; null where there is no file."""

    def read(path):
        _, samples = read_and_decode(path)
        yield (None if samples is None else samples.tobytes(),)

    dealt = series.repartition(get_parallelism(series.sparkSession), "series_uid")
    return flat_map_rows(dealt, read, ["predicted_path"], "mask binary", series.columns)
