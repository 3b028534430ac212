"""Decode compressed PNG scanlines and encode arrays as PNG images."""

from __future__ import annotations

import struct
import zlib

import numpy as np

from carespark.formats import BadFileError
from carespark.functions.signatures import PNG_SIGNATURE


def _unfilter_rows(filter_types: np.ndarray, pixels: np.ndarray) -> np.ndarray:
    """Reverse the Sub and Up filters, vectorized by row."""
    pixels = pixels.copy()
    pixels[filter_types == 1] = pixels[filter_types == 1].cumsum(axis=1, dtype=np.uint8)
    for row in np.flatnonzero(filter_types[1:] == 2) + 1:
        pixels[row] += pixels[row - 1]
    return pixels


def _unfilter_diagonals(filter_types: np.ndarray, pixels: np.ndarray) -> np.ndarray:
    """Reverse any filter type, vectorized by anti-diagonal, since each depends only on the previous two."""
    height, width, depth = pixels.shape
    padded = np.pad(pixels, ((1, 0), (1, 0), (0, 0)))
    flat = padded.reshape(-1, depth)
    for diagonal in range(height + width - 1):
        rows = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        idx = (rows + 1) * (width + 1) + diagonal - rows + 1
        left, up, up_left = (
            flat.take(idx - offset, axis=0).astype(np.int16)
            for offset in (1, width + 1, width + 2)
        )
        dist_left = abs(up - up_left)
        dist_up = abs(left - up_left)
        dist_up_left = abs(left + up - 2 * up_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left),
            left,
            np.where(dist_up <= dist_up_left, up, up_left),
        )
        flat[idx] += np.choose(
            filter_types[rows, None], [0, left, up, (left + up) >> 1, paeth]
        ).astype(np.uint8)
    return padded[1:, 1:]


def _unfilter(filter_types: np.ndarray, pixels: np.ndarray) -> np.ndarray:
    """Reverse the scanline filters, which store each byte as a delta from a value predicted from its neighbours."""
    if filter_types.max() > 4:
        raise ValueError("unknown filter")
    return (
        _unfilter_diagonals(filter_types, pixels)
        if filter_types.max() > 2
        else _unfilter_rows(filter_types, pixels)
    )


def decode_pixel_data(
    compressed: bytes, height: int, width: int, bytes_per_pixel: int, levels: int = 256
) -> bytes:
    """Return pixel bytes in row-major order. Raises BadFileError on corrupt data or any value >= ``levels``."""
    scanline_bytes = 1 + width * bytes_per_pixel
    try:
        raw = zlib.decompressobj().decompress(compressed, height * scanline_bytes)
        scanlines = np.frombuffer(raw, np.uint8).reshape(height, scanline_bytes)
        pixels = _unfilter(
            scanlines[:, 0], scanlines[:, 1:].reshape(height, width, bytes_per_pixel)
        )
    except (zlib.error, ValueError, OverflowError):
        raise BadFileError("PNG image data is damaged") from None
    if int(pixels.max()) >= levels:
        raise BadFileError("PNG image uses a colour that its palette lacks")
    return pixels.tobytes()


def encode(image: np.ndarray) -> bytes:
    """Encode an 8-bit greyscale or RGB image as a PNG."""
    height, width, channels = image.shape
    # Filter type 2 (Up) stores each row as a delta from the row above, which compresses smooth images well.
    scanlines = np.full((height, 1 + width * channels), 2, np.uint8)
    scanlines[:, 1:] = np.diff(image.reshape(height, -1), axis=0, prepend=np.uint8(0))
    header = struct.pack(
        ">IIBBBBB", width, height, 8, 0 if channels == 1 else 2, 0, 0, 0
    )
    chunks = (
        b"IHDR" + header,
        b"IDAT" + zlib.compress(scanlines.tobytes(), 3),
        b"IEND",
    )
    framed = [
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    ]
    return PNG_SIGNATURE + b"".join(framed)
