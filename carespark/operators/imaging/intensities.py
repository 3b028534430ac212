"""Compute source image intensity statistics for each segment of a series' mask.

Volumes are never stacked. Each slice is paired with its mask frames, which are read by offset, to produce a
histogram per label. Histograms are additive, so a series of any length can be split across tasks while every
statistic, including the median, stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carespark.operators.imaging.reading import Decoder, open_image
from carespark.operators.joins import lookup_join
from carespark.operators.ordering import with_group_row_number
from carespark.operators.rowwise import flat_map_rows
from carespark.session import get_parallelism

FRAMES_PER_CHUNK = 64
_SEGMENT_KEY = ["series_uid", "label", "mask_path"]


def _pieces(slices: DataFrame, series: DataFrame, frames_per_chunk: int) -> DataFrame:
    """Split the slices of labelled series into chunks, each with its first ``frame`` and stack index (``place``)."""
    labelled_df = series.filter("unlabelled IS NULL").select(
        "series_uid", "mask_path", "labels_path"
    )
    frames_df = lookup_join(slices, labelled_df, ["series_uid"]).selectExpr(
        *labelled_df.columns,
        "number",
        "path",
        "local_path",
        "explode(sequence(0, frames - 1)) AS frame",
    )
    indexed_df = with_group_row_number(
        frames_df,
        ["series_uid"],
        [F.asc_nulls_last("number"), "path", "frame"],
        "place",
    )
    return indexed_df.filter(F.col("frame") % frames_per_chunk == 0).withColumn(
        "place", F.col("place") - 1
    )


def _intensity_histograms(
    chunks: DataFrame, decoder: Decoder | None, frames_per_chunk: int
) -> DataFrame:
    """Count ``samples`` per segment and intensity ``value``, keeping the series' number of ``channels``."""

    def make_cached_decoder() -> Decoder | None:
        # A compressed mask is decoded in full, so cache it for reuse across the slices of its series.
        return decoder and lru_cache(maxsize=2)(decoder)

    def compute_histograms(
        decode: Decoder | None,
        slice_path: str,
        start_frame: int,
        labels_path: str,
        mask_offset: int,
    ) -> Iterator[tuple]:
        with open_image(slice_path, decode) as image, open_image(
            labels_path, decode
        ) as mask:
            for samples, labels in zip(
                image.frames(start_frame, start_frame + frames_per_chunk),
                mask.frames(mask_offset),
            ):
                for label in np.unique(labels[labels != 0]).tolist():
                    values, counts = np.unique(
                        samples[labels[..., 0] == label], return_counts=True
                    )
                    yield label, samples.shape[2], values.astype(np.int32), counts

    partitioned_df = chunks.repartition(
        get_parallelism(chunks.sparkSession),
        "series_uid",
        F.expr(f"place div {frames_per_chunk}"),
    )
    histograms_df = flat_map_rows(
        partitioned_df.sortWithinPartitions("series_uid", "place"),
        compute_histograms,
        ["local_path", "frame", "labels_path", "place"],
        "label int, channels int, value array<int>, samples array<bigint>",
        ["series_uid", "mask_path"],
        make_cached_decoder,
    )
    bins_df = histograms_df.selectExpr(
        *_SEGMENT_KEY, "channels", "inline(arrays_zip(value, samples))"
    )
    return bins_df.groupBy(*_SEGMENT_KEY, "channels", "value").agg(
        F.sum("samples").alias("samples")
    )


def segment_intensities(
    slices: DataFrame,
    series: DataFrame,
    decoder: Decoder | None = None,
    frames_per_chunk: int = FRAMES_PER_CHUNK,
) -> DataFrame:
    """Compute the voxel count and stored-value intensity statistics per labelled series and foreground label.

    ``slices`` comes from :func:`stacks.plan_stacks`, and ``series`` from :func:`masks.with_ground_truth_masks`.
    All colour channels are included. ``intensity_stddev`` is the population standard deviation.
    """
    segment_window = Window.partitionBy(*_SEGMENT_KEY)
    bins_df = _intensity_histograms(
        _pieces(slices, series, frames_per_chunk), decoder, frames_per_chunk
    ).withColumns(
        {
            "total": F.sum("samples").over(segment_window),
            "up_to": F.sum("samples").over(segment_window.orderBy("value")),
            "mean": F.sum(F.col("samples") * F.col("value")).over(segment_window)
            / F.sum("samples").over(segment_window),
        }
    )
    median_bound_expr = "double(min(if(2 * up_to {} total, value, NULL)))".format
    return bins_df.groupBy(*_SEGMENT_KEY).agg(
        F.expr("sum(samples) div max(channels) AS voxels"),
        F.min("value").alias("intensity_min"),
        F.max("value").alias("intensity_max"),
        F.max("mean").alias("intensity_mean"),
        F.expr(
            "sqrt(sum(samples * pow(value - mean, 2)) / sum(samples)) AS intensity_stddev"
        ),
        F.expr(
            f"({median_bound_expr('>=')} + {median_bound_expr('>')}) / 2 AS intensity_median"
        ),
    )
