"""Stack the slices of each axial series into a single volume file in NumPy's ``.npy`` format.

Slices are deduplicated, validated and sorted using only their metadata. The task that writes a volume streams
its slices one at a time, so no pixel data is shuffled and memory use doesn't grow with the length of a series.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from contextlib import suppress
from itertools import chain

import numpy as np
from numpy.lib import format as npy
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.formats import BadFileError, dicom, tags
from carespark.operators.imaging.reading import (
    UNDECODABLE_ERROR,
    Decoder,
    is_axial,
    open_image,
)
from carespark.operators.joins import lookup_join
from carespark.operators.rowwise import map_sorted_groups
from carespark.session import write_through
from carespark.sources import folders, storage
from carespark.sources.files import hashed_file_name, map_files

_IMAGE_SCHEMA = (
    "is_axial boolean, series_uid string, instance_uid string, number double, modality string, spacing string, "
    "thickness string, frames bigint, layout struct<image_rows:int,image_columns:int,channels:int,sample_type:string>"
)


def _raw_decimal_string(file: dicom.DicomFile, tag: str) -> str | None:
    vr, value = file.elements.get(tag, (None, None))
    return value.decode("latin-1").strip(" \0") or None if vr == "DS" else None


def describe_images(objects: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Materialize one row of series and slice metadata per readable object. ``layout`` is null if it is undecodable."""

    def extract_metadata(source):
        with suppress(BadFileError), open_image(source, decoder) as (
            file,
            shape,
            sample_type,
            _,
        ):
            instance_number = file.value(tags.INSTANCE_NUMBER, int)
            yield (
                is_axial(file),
                file.value(tags.SERIES_UID),
                file.value(tags.SOP_INSTANCE_UID),
                None if instance_number is None else float(instance_number),
                file.value(tags.MODALITY),
                _raw_decimal_string(file, tags.PIXEL_SPACING),
                _raw_decimal_string(file, tags.SLICE_THICKNESS),
                shape and shape[0],
                shape and (*shape[1:], sample_type.str),
            )

    return write_through(
        map_files(objects, extract_metadata, _IMAGE_SCHEMA, keep=["path", "local_path"])
    )


def _filter_axial_slices(images: DataFrame) -> DataFrame:
    return images.filter("is_axial AND series_uid IS NOT NULL")


def _deduplicate_slices(images: DataFrame) -> DataFrame:
    """Keep one axial slice per series and instance UID, preferring decodable slices and breaking ties by path."""
    sort_key = F.struct(F.isnull("layout"), "path")
    grouped = _filter_axial_slices(images).groupBy(
        "series_uid", "instance_uid", F.expr("if(instance_uid IS NULL, path, NULL)")
    )
    return grouped.agg(
        F.min_by(F.struct(*images.columns), sort_key).alias("chosen")
    ).select("chosen.*")


def _summarize_series(slices: DataFrame) -> DataFrame:
    def first_non_null(column: str):
        return F.expr(
            f"min_by({column}, struct({column} IS NULL, number IS NULL, number, path)) AS {column}"
        )

    return slices.groupBy("series_uid").agg(
        F.count("*").alias("slices"),
        F.expr(
            "CASE WHEN count(layout) < count(*) THEN 'undecodable' WHEN min(layout) != max(layout) THEN 'mixed'"
            " ELSE 'ok' END AS state"
        ),
        F.sum("frames").alias("frames"),
        F.min("layout").alias("layout"),
        *map(first_non_null, ("modality", "spacing", "thickness")),
    )


def plan_stacks(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the deduplicated axial slices and a per-series summary with ``state``, ``frames`` and ``layout``."""
    slices = write_through(_deduplicate_slices(images))
    return slices, write_through(_summarize_series(slices))


def read_frames(volume_path: str) -> Iterator[np.ndarray]:
    """Yield the frames of a volume file, each of shape (rows, columns, channels). Runs on executors."""
    with storage.open_file(volume_path) as file:
        npy.read_magic(file)
        (num_frames, *shape), _, sample_type = npy.read_array_header_1_0(file)
        for _ in range(num_frames):
            yield np.frombuffer(
                file.read(math.prod(shape) * sample_type.itemsize), sample_type
            ).reshape(shape)


def write_volumes(
    images: DataFrame,
    output_dir: str,
    decoder: Decoder | None = None,
    hashed: bool = True,
) -> DataFrame:
    """Write a volume for each ``ok`` axial series and return one row per axial series with its ``state``.

    ``images`` is the output of :func:`describe_images`. A series is ``undecodable`` if any of its slices is,
    and ``mixed`` if they differ in size or sample type. Slices are sorted by instance number (nulls last) and
    then by path; gaps are not filled. If ``hashed``, ``stack_hash`` is the SHA-1 of the samples as read back
    from ``volume_path``. File names are derived from the series UID, so a rerun writes the same files.
    """
    output_dir = folders.qualify_path(images.sparkSession, output_dir)

    def write_volume(series_uid: str, rows: Iterator[dict]) -> tuple[str, str | None]:
        first_row = next(rows)
        path = f"{output_dir}/{hashed_file_name(series_uid)}.npy"
        *shape, sample_type = first_row["layout"].values()
        with storage.create_file(path) as file:
            header = {
                "descr": sample_type,
                "fortran_order": False,
                "shape": (first_row["frames"], *shape),
            }
            npy.write_array_header_1_0(file, header)
            for row in chain([first_row], rows):
                with open_image(row["local_path"], decoder) as image:
                    file.writelines(frame.tobytes() for frame in image.frames())
        if not hashed:
            return path, None
        digest = hashlib.sha1()
        for frame in read_frames(path):
            digest.update(frame)
        return path, digest.hexdigest()

    slices, series = plan_stacks(images)
    valid_series = series.filter("state = 'ok'")
    valid_slices = lookup_join(
        slices.select("series_uid", "number", "path", "local_path"),
        valid_series,
        ["series_uid"],
    )
    sort_order = [F.asc_nulls_last("number"), "path"]
    written_df = map_sorted_groups(
        valid_slices,
        "series_uid",
        sort_order,
        write_volume,
        "volume_path string, stack_hash string",
    )
    rejected_series = series.filter("state != 'ok'").drop("frames", "layout")
    volumes = valid_series.join(written_df, "series_uid").unionByName(
        rejected_series, allowMissingColumns=True
    )
    return volumes.select("*", "layout.*").drop("layout")


def find_unusable_objects(objects: DataFrame, images: DataFrame) -> DataFrame:
    """Return ``series_uid``, ``path`` and ``reason`` for each undecodable axial slice and corrupt archive member."""
    undecodable_slices = (
        _filter_axial_slices(images)
        .filter("layout IS NULL")
        .select("series_uid", "path", F.lit(UNDECODABLE_ERROR).alias("reason"))
    )
    corrupt_members = objects.filter("error IS NOT NULL").selectExpr(
        "path", "error AS reason"
    )
    return undecodable_slices.unionByName(corrupt_members, allowMissingColumns=True)
