"""Render DICOM images as thumbnails, fixed-size PNGs and Spark's four-channel image struct."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame

from carespark.formats import BadFileError, png
from carespark.operators.imaging.reading import UNDECODABLE_ERROR, Decoder, open_image
from carespark.sources.catalog import IMAGE_TYPE
from carespark.sources.files import map_files
from carespark.validation import require_positive

THUMBNAIL_WIDTH, THUMBNAIL_HEIGHT = 640, 480
# The ``mode`` value for four 8-bit channels in Spark's image schema.
BGRA_MODE = 24


def to_8_bits(frame: np.ndarray) -> np.ndarray:
    """Convert a frame to 8-bit grey or RGB. 8-bit colour is unchanged; anything else is min-max scaled to 0-255."""
    frame = frame[..., :3] if frame.shape[2] >= 3 else frame[..., :1]
    if frame.shape[2] == 3 and frame.dtype == np.uint8:
        return frame
    low, high = float(frame.min()), float(frame.max())
    return np.rint((frame.astype(np.float32) - low) * 255 / max(high - low, 1)).astype(
        np.uint8
    )


def resize_nearest(image: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize an image using nearest-neighbour sampling at pixel centres."""
    row_indices = (2 * np.arange(height) + 1) * image.shape[0] // (2 * height)
    column_indices = (2 * np.arange(width) + 1) * image.shape[1] // (2 * width)
    return image.take(column_indices, axis=1).take(row_indices, axis=0)


def make_preview(
    frame: np.ndarray, width: int = THUMBNAIL_WIDTH, height: int = THUMBNAIL_HEIGHT
) -> np.ndarray:
    """Convert a frame to 8 bits and downscale it to fit the bounds if needed, preserving its aspect ratio."""
    rows, columns = frame.shape[:2]
    if rows <= height and columns <= width:
        return to_8_bits(frame)
    # Round the short side first and derive the long side from it to minimize aspect ratio distortion.
    short_side = min(rows, columns)
    scale = (
        max(1, min(short_side * height // rows, short_side * width // columns))
        / short_side
    )
    return resize_nearest(
        to_8_bits(frame),
        min(height, round(rows * scale)),
        min(width, round(columns * scale)),
    )


def read_first_frame(
    source: bytes | str, decoder: Decoder | None = None
) -> tuple[np.ndarray | None, str | None]:
    """Return a file's first frame (None if undecodable) and an error (None unless unreadable). Runs on executors."""
    try:
        with open_image(source, decoder) as image:
            return next(image.frames(), None), None
    except BadFileError as exc:
        return None, str(exc)


def thumbnail_value(
    frame: np.ndarray | None, error: str | None, width: int, height: int
) -> tuple:
    """Build a frame's thumbnail image struct or, if there is no frame, a placeholder with the error as its origin."""
    if frame is None:
        return error or UNDECODABLE_ERROR, -1, -1, -1, -1, b""
    preview = make_preview(frame, width, height)
    bgra = np.full((*preview.shape[:2], 4), 255, np.uint8)
    bgra[..., :3] = preview[..., ::-1]
    data = bgra.tobytes()
    return f"thumbnail-{hashlib.md5(data).hexdigest()}", *bgra.shape, BGRA_MODE, data


def with_thumbnails(
    files: DataFrame,
    output_column: str = "thumbnail",
    width: int = THUMBNAIL_WIDTH,
    height: int = THUMBNAIL_HEIGHT,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Add a thumbnail of each file's first frame as a Spark image struct, at most ``width`` by ``height``."""
    require_positive(width=width, height=height)

    def render(source):
        yield (thumbnail_value(*read_first_frame(source, decoder), width, height),)

    return map_files(files, render, f"`{output_column}` {IMAGE_TYPE}")


def render_fixed_size_pngs(
    files: DataFrame,
    width: int = 256,
    height: int = 256,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Render each decodable file's first frame as a PNG, resized to exactly ``width`` by ``height``."""
    require_positive(width=width, height=height)

    def render(source):
        frame, _ = read_first_frame(source, decoder)
        if frame is not None:
            yield *frame.shape[:2], width, height, png.encode(
                resize_nearest(to_8_bits(frame), height, width)
            )

    return map_files(
        files,
        render,
        "source_rows int, source_columns int, width int, height int, png binary",
    )
