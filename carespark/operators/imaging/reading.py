"""Executor-side helpers for reading one DICOM file. ``source`` is the bytes or path passed by :func:`files.map_files`."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from typing import NamedTuple

import numpy as np

from carespark.formats import BadFileError, dicom, tags
from carespark.sources import storage

# Decodes the bytes of a file with compressed pixel data into an integer array of shape (frames, rows, columns, channels).
# If the decoder raises or returns None, the file is treated as undecodable.
Decoder = Callable[[bytes], np.ndarray | None]

UNDECODABLE_ERROR = "pixel data is absent, compressed or cut short"


def read_header(source: bytes | str) -> dicom.DicomFile:
    """Read a file's header without fetching its pixel data. Raises BadFileError if the file isn't readable DICOM."""
    with storage.open_file(source) as file:
        return dicom.parse_header(file)


def read_file(source: bytes | str) -> dicom.DicomFile:
    """Read and parse an entire file. Raises BadFileError if it isn't readable DICOM."""
    return dicom.parse(storage.read_bytes(source))


def is_axial(file: dicom.DicomFile) -> bool:
    return any("AXIAL" in str(value) for value in file.values(tags.IMAGE_TYPE))


def decode_samples(
    file: dicom.DicomFile, decoder: Decoder | None = None
) -> np.ndarray | None:
    """Return a file's stored samples, falling back to ``decoder`` for pixel data that the library can't read."""
    samples = file.samples()
    if samples is None and decoder is not None:
        with suppress(Exception):
            samples = decoder(file.data)
    return samples


def read_and_decode(
    source: bytes | str, decoder: Decoder | None = None
) -> tuple[dicom.DicomFile | None, np.ndarray | None]:
    """Return ``(file, samples)``. Both are None if the file is unreadable; only ``samples`` is if it is undecodable."""
    try:
        file = read_file(source)
    except BadFileError:
        return None, None
    return file, decode_samples(file, decoder)


class Image(NamedTuple):
    """An open DICOM image. ``shape`` is (frames, rows, columns, channels), or None if the file is undecodable."""

    header: dicom.DicomFile
    shape: tuple[int, ...] | None = None
    sample_type: np.dtype | None = None
    frame: Callable[[int], np.ndarray] | None = None

    def frames(self, start: int = 0, stop: int | None = None) -> Iterator[np.ndarray]:
        """Iterate over the frames in ``[start, stop)``, clamped to the file's frame count."""
        return map(self.frame, range(self.shape[0] if self.shape else 0)[start:stop])


@contextmanager
def open_image(source: bytes | str, decoder: Decoder | None = None) -> Iterator[Image]:
    """Read a file's header and load its frames lazily by offset, so only one frame is in memory at a time.

    The file is read in full only if it needs the ``decoder``. Raises BadFileError if it isn't readable DICOM.
    """
    with storage.open_file(source) as file:
        header = dicom.parse_header(file)
        layout = header.layout(file.size())

        def read_frame(index: int) -> np.ndarray:
            return layout.frames_in(
                file.read_at(
                    layout.frame_bytes, layout.start + index * layout.frame_bytes
                )
            )[0]

        if layout:
            yield Image(header, layout.shape, layout.sample_type, read_frame)
        elif (
            decoder
            and (samples := decode_samples(read_file(source), decoder)) is not None
        ):
            yield Image(header, samples.shape, samples.dtype, samples.__getitem__)
        else:
            yield Image(header)


def file_hash(source: bytes | str) -> tuple[str, int]:
    """Return a file's SHA-1 and size, reading it in blocks."""
    digest = hashlib.sha1()
    with storage.open_file(source) as file:
        for block in storage.blocks(file):
            digest.update(block)
        return digest.hexdigest(), file.tell()


def pixel_hash(samples: np.ndarray | None) -> str | None:
    """Return the SHA-1 of the sample bytes, so identical images match regardless of their headers."""
    return (
        None
        if samples is None
        else hashlib.sha1(np.ascontiguousarray(samples)).hexdigest()
    )
