"""Render segmentation previews: the slice of each series with the largest segmented area, overlaid with its labels.

Frame n of a mask corresponds to the slice with instance number n. Only the selected frame of each mask is
shuffled, in compressed form. For all other slices, only the header is read.
"""

from __future__ import annotations

import colorsys
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.formats import png, tags
from carespark.functions import headers
from carespark.operators.imaging.describe import with_headers
from carespark.operators.imaging.reading import Decoder, read_and_decode
from carespark.operators.imaging.render import to_8_bits
from carespark.operators.imaging.segmentation import select_mask_per_series
from carespark.operators.joins import lookup_join
from carespark.operators.sizing import repartition_files
from carespark.session import write_through
from carespark.sources.files import map_files, stage_content

OPACITY = 0.4
_SLICE_KEY = ["series_uid", "number", "height", "width"]
# Step the hue by the golden ratio so that consecutive labels get clearly distinct colours.
_LABEL_COLOURS = 255 * np.array(
    [colorsys.hsv_to_rgb((label - 1) * 0.618034 % 1, 1, 1) for label in range(256)]
)


def _select_key_frames(masks: DataFrame, decoder: Decoder | None) -> DataFrame:
    """Return the ``number`` and ``labels`` of the first frame with the most ``segmented`` voxels per decodable mask."""

    def select_frame(source):
        _, samples = read_and_decode(source, decoder)
        if samples is not None and samples.dtype == np.uint8:
            frames = samples[..., 0]
            areas = np.count_nonzero(frames, axis=(1, 2))
            index = int(areas.argmax())
            yield index + 1, *frames.shape[1:], int(areas[index]), zlib.compress(
                frames[index].tobytes()
            )

    return map_files(
        masks,
        select_frame,
        "number int, height int, width int, segmented int, labels binary",
        keep=["path"],
    )


def _blend_labels(frame: np.ndarray, labels: np.ndarray, opacity: float) -> np.ndarray:
    alpha = np.where(labels > 0, opacity, 0)[..., None]
    return np.rint(
        to_8_bits(frame) * (1 - alpha) + _LABEL_COLOURS[labels] * alpha
    ).astype(np.uint8)


def draw_overlays(
    files: DataFrame,
    results: DataFrame,
    opacity: float = OPACITY,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Return one row with a ``png`` overlay per series for which ``results`` references a decodable mask in ``files``.

    ``slice_path`` is null if no slice in the series matches the frame's number and size. ``png`` is null
    if the slice is missing or can't be decoded.
    """

    def render_overlay(source, labels):
        _, samples = read_and_decode(source, decoder)
        if samples is not None:
            labels = np.frombuffer(zlib.decompress(labels), np.uint8).reshape(
                samples.shape[1:3]
            )
            yield (png.encode(_blend_labels(samples[0], labels, opacity)),)

    files = stage_content(files)
    headers_df = headers.with_header_fields(
        with_headers(files, hashed=False),
        modality=headers.MODALITY,
        series_uid=headers.SERIES_UID,
        number=headers.INSTANCE_NUMBER,
        height=headers.integer_field(tags.ROWS),
        width=headers.integer_field(tags.COLUMNS),
    )
    index_df = write_through(headers_df.select("path", "modality", *_SLICE_KEY))
    masks_df = repartition_files(
        files.join(index_df.filter("modality = 'SEG'"), "path", "left_semi")
    )
    key_frames_df = write_through(_select_key_frames(masks_df, decoder))
    slices_df = (
        index_df.filter("modality IS DISTINCT FROM 'SEG'")
        .groupBy(*_SLICE_KEY)
        .agg(F.min("path").alias("path"))
    )
    key_slices_df = write_through(
        lookup_join(
            select_mask_per_series(results, key_frames_df), key_frames_df, ["path"]
        )
        .withColumnRenamed("path", "mask_path")
        .join(slices_df, _SLICE_KEY, "left")
    )
    sources_df = repartition_files(
        files.join(key_slices_df.select("path", "labels"), "path")
    )
    overlays_df = map_files(
        sources_df, render_overlay, "png binary", ["labels"], keep=["path"]
    )
    # Use a sort-merge join to avoid a broadcast: the images are far larger than Spark estimates from their paths.
    rendered_df = key_slices_df.filter("path IS NOT NULL").join(
        overlays_df.hint("merge"), "path", "left"
    )
    return rendered_df.unionByName(
        key_slices_df.filter("path IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "series_uid", "mask_path", "number", "segmented", "path AS slice_path", "png"
    )
