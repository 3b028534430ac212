"""What DICOM files contain: headers, intensity statistics and segment volumes."""

from __future__ import annotations

import hashlib
import json
import math
from collections import Counter
from contextlib import suppress
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from carespark.formats import BadFileError, dicom, tags
from carespark.operators.imaging import reading, render
from carespark.operators.imaging.reading import Decoder, Image, open_image
from carespark.sources import storage
from carespark.sources.catalog import IMAGE_TYPE
from carespark.sources.files import map_files

_STATISTIC_TYPES = {
    "has_pixel": "boolean",
    "img_min": "int",
    "img_max": "int",
    "img_avg": "double",
    "img_shape_x": "int",
    "img_shape_y": "int",
    "frames": "int",
    "image_rows": "int",
    "image_columns": "int",
    "pixel_hash": "string",
}


@dataclass(frozen=True)
class IntensityStats:
    """The range, sum and number of some samples. Adding two gives those of all their samples."""

    least: float = math.inf
    greatest: float = -math.inf
    total: int = 0
    count: int = 0

    @classmethod
    def of(cls, samples: np.ndarray) -> IntensityStats:
        return cls(
            int(samples.min()),
            int(samples.max()),
            int(samples.sum(dtype=np.int64)),
            samples.size,
        )

    def __add__(self, other: IntensityStats) -> IntensityStats:
        least = min(self.least, other.least)
        greatest = max(self.greatest, other.greatest)
        return IntensityStats(
            least, greatest, self.total + other.total, self.count + other.count
        )


def image_statistics(image: Image) -> dict:
    """Inside a task: the values of :func:`pixel_statistics`, gathered frame by frame."""
    if image.shape is None:
        return {"has_pixel": False}
    seen, digest = IntensityStats(), hashlib.sha1()
    for frame in image.frames():
        seen += IntensityStats.of(frame)
        digest.update(np.ascontiguousarray(frame))
    frames, rows, columns, _ = image.shape
    # The shape is that of the array a viewer gets, which has a frame axis only for several frames.
    shape_x, shape_y = (frames, rows) if frames > 1 else (rows, columns)
    return {
        "has_pixel": True,
        "img_min": seen.least,
        "img_max": seen.greatest,
        "img_avg": seen.total / seen.count,
        "img_shape_x": shape_x,
        "img_shape_y": shape_y,
        "frames": frames,
        "image_rows": rows,
        "image_columns": columns,
        "pixel_hash": digest.hexdigest(),
    }


def with_headers(
    files: DataFrame,
    name: str = "meta",
    statistics: bool = False,
    thumbnail_size: tuple[int, int] | None = None,
    decoder: Decoder | None = None,
    hashed: bool = True,
) -> DataFrame:
    """Add each file's header as DICOM JSON, its SHA-1 ``hash``, and an ``error`` if it is not readable DICOM.

    The JSON also has the keys ``hash`` and ``file_size``. With ``statistics`` it gains the values of
    :func:`pixel_statistics` as keys. With a ``thumbnail_size`` of width and height, a ``thumbnail``
    column is made in the same pass.

    A large file is read in blocks and frames, unless it needs the ``decoder``. Without those two options and
    without ``hashed``, which adds the hash and size, little more than each header is fetched from storage.
    """
    needs_pixels = statistics or thumbnail_size is not None

    def describe(source):
        meta = error = first = None
        added = {}
        try:
            if needs_pixels:
                source = storage.prefetch_if_small(source)
            if hashed:
                added["hash"], added["file_size"] = reading.file_hash(source)
            with open_image(source, decoder if needs_pixels else None) as image:
                added |= image_statistics(image) if statistics else {}
                first = next(image.frames(), None) if thumbnail_size else None
                meta = json.dumps(image.header.header() | added, separators=(",", ":"))
        except BadFileError as problem:
            error = str(problem)
        pictures = (
            [render.thumbnail_value(first, error, *thumbnail_size)]
            if thumbnail_size
            else []
        )
        yield meta, added.get("hash"), error, *pictures

    schema = f"`{name}` string, hash string, error string" + (
        f", thumbnail {IMAGE_TYPE}" if thumbnail_size else ""
    )
    return map_files(files, describe, schema)


def pixel_statistics(files: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """The intensity range, mean, size and sample hash of each readable file, on the samples as stored.

    A file whose pixel data can't be decoded has ``has_pixel`` false and nulls. A task holds one frame at a
    time, however many a file has.
    """

    def measure(source):
        with suppress(BadFileError), open_image(source, decoder) as image:
            measured = image_statistics(image)
            yield tuple(measured.get(name) for name in _STATISTIC_TYPES)

    return map_files(
        files,
        measure,
        ", ".join(f"{name} {kind}" for name, kind in _STATISTIC_TYPES.items()),
    )


def _voxel_mm3(mask: dicom.DicomFile) -> float | None:
    sides = [
        *mask.values(tags.PIXEL_SPACING)[:2],
        *mask.values(tags.SLICE_THICKNESS)[:1],
    ]
    return (
        math.prod(sides)
        if len(sides) == 3 and all(isinstance(side, float) for side in sides)
        else None
    )


def segment_volumes(files: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """For each label but the background in each segmentation mask: its voxels, frames and volume in cm³.

    Of files that aren't masks, only the header is read. Compressed masks need a ``decoder``.
    """

    def measure(source):
        try:
            is_mask = reading.read_header(source).value(tags.MODALITY) == "SEG"
        except BadFileError:
            return
        if not is_mask:
            return
        voxels, frames = Counter(), Counter()
        with open_image(source, decoder) as image:
            for frame in image.frames():
                present, counts = np.unique(frame[frame != 0], return_counts=True)
                voxels.update(dict(zip(present.tolist(), counts.tolist())))
                frames.update(present.tolist())
        mask = image.header
        source_series = mask.value(
            tags.SERIES_UID, item=mask.value(tags.REFERENCED_SERIES, dict) or {}
        )
        voxel_mm3 = _voxel_mm3(mask)
        for label, count in voxels.items():
            yield label, source_series, count, frames[label], (
                None if voxel_mm3 is None else count * voxel_mm3 / 1000
            )

    schema = "label int, source_series_uid string, voxels bigint, frames int, volume_cm3 double"
    return map_files(files, measure, schema)
